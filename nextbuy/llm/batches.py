"""Split Arrow batches of text into size-bounded slices and dictionary-encoded segments."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextbuy.functions.arrays import lengths_to_offsets, unpack_lists

SLICE_BYTES = 4 << 20

_BYTES_PER_LOOKUP = 1 << 16


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive `[start, stop)` ranges that exceed `limit` by at most one item."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(sizes)], strict=False)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of about `limit` bytes of `text` to bound memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in split_ranges_by_size(sizes, limit):
            yield batch.slice(start, stop - start)
        # Python workers are reused, so release unused Arrow memory rather than hold it while idle.
        pa.default_memory_pool().release_unused()


class Segments(NamedTuple):
    """Texts split into deduplicated segments, so each distinct segment is encoded only once."""

    distinct: pa.LargeBinaryArray
    sequence: np.ndarray  # Indices into `distinct` that reconstruct all texts in order.
    text_offsets: np.ndarray  # Start offset of each text in `sequence`.

    @classmethod
    def cut(cls, texts: pa.Array, can_split: np.ndarray) -> "Segments":
        """Split non-null texts between all adjacent bytes `a, b` where `can_split[a, b]` is true."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]

        is_boundary = np.zeros(len(data) + 1, bool)
        for start in range(0, len(data), _BYTES_PER_LOOKUP):
            chunk = data[start : start + _BYTES_PER_LOOKUP + 1]
            byte_pairs = chunk[:-1].astype(np.uint16) << 8 | chunk[1:]
            is_boundary[start + 1 : start + len(chunk)] = can_split.take(byte_pairs)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def spell_out(self, ids_per_segment: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Expand the ids of each distinct segment along `sequence`, returning segment offsets and flat ids."""
        return unpack_lists(ids_per_segment.take(self.sequence))
