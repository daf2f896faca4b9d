"""Prefilter that flags the words that could belong to a passage repeated from any earlier document.

A near-duplicate passage consists mostly of shingles that occurred earlier. Finding those shingles
takes a single group-by, whose cost is independent of how many documents share a line. Ambiguous
shingles are treated as already seen, so the filter has no false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from nextbuy.functions.arrays import lengths_to_offsets, find_run_boundaries
from nextbuy.functions.parcels import (
    downcast_unsigned,
    packed_block_schema,
    pack_blocks,
    unpack_column,
    unpack_downcast_column,
)
from nextbuy.llm.batches import slice_text_batches
from nextbuy.llm.compact_windows import (
    PassageMatchConfig,
    hash_to_block,
    mix_hashes,
    hash_text_shingles,
    sort_hashes,
)
from nextbuy.llm.workers import freeze_loaded_modules
from nextbuy.operators.skew import group_by_block

TEXT_BYTES_PER_BLOCK = 12 << 20

_SLICE_BYTES = 2 << 20
_ROUNDING_SLACK = 1e-3
_SEEN_ALREADY = 0
_WORDS = pa.schema(
    {"doc_id": pa.int64(), "repeatable": pa.binary(), "shared": pa.binary()}
)


def estimate_block_count(texts_df: DataFrame) -> int:
    """Estimate how many blocks to partition the derived data into so that each fits in one task."""
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    return total_bytes // TEXT_BYTES_PER_BLOCK + 1


def flag_repeatable_words(
    texts_df: DataFrame, rule: PassageMatchConfig, blocks: int
) -> DataFrame:
    """Return `(doc_id, repeatable, shared)` per-word bitmaps for documents with any bit set.

    `shared` marks words that could belong to either a repeated passage or the source passage that
    a later document repeats.
    """

    def flag_seen_shingles(shingles: pa.Table) -> pa.Table:
        keys = unpack_column(shingles["keys"], np.uint32)
        ids, positions, is_slice_duplicate = _unpack_positions(shingles)
        duplicate_rows, bounds = _find_duplicate_hashes(keys.astype(np.uint64) << 32)
        duplicate_ids = ids[duplicate_rows]
        is_seen = keys == _SEEN_ALREADY
        keep_mask = is_slice_duplicate.copy()
        min_ids = np.minimum.reduceat(duplicate_ids, bounds[:-1]).repeat(
            np.diff(bounds)
        )
        is_seen[duplicate_rows[duplicate_ids > min_ids]] = keep_mask[duplicate_rows] = (
            True
        )
        output_rows = np.flatnonzero(keep_mask)
        block = hash_to_block(mix_hashes(ids[output_rows].view(np.uint64)), blocks)
        return _pack_positions(
            block, ids[output_rows], positions[output_rows], is_seen[output_rows]
        )

    def build_bitmaps(duplicates: pa.Table) -> pa.Table:
        return _build_document_bitmaps(duplicates, rule)

    shingles_df = texts_df.mapInArrow(
        partial(_generate_shingle_batches, rule=rule, blocks=blocks),
        _packed_positions_schema("keys"),
    )
    duplicates_df = group_by_block(shingles_df, blocks).applyInArrow(
        flag_seen_shingles, _packed_positions_schema()
    )
    return group_by_block(duplicates_df, blocks).applyInArrow(
        build_bitmaps, from_arrow_schema(_WORDS)
    )


def _generate_shingle_batches(
    batches: Iterator[pa.RecordBatch], rule: PassageMatchConfig, blocks: int
) -> Iterator[pa.RecordBatch]:
    """Yield packed shingle hashes and positions, partitioned into blocks.

    To avoid skew, only a shingle's first occurrence in a slice is routed by its hash. Later
    occurrences are marked as seen and routed by document id.
    """
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        batch = batch.sort_by("doc_id")
        texts = batch["text"].cast(pa.binary()).to_pylist()
        hashes, offsets = hash_text_shingles(texts, rule.shingle_words)
        lengths = np.diff(offsets)
        positions = (np.arange(len(hashes)) - offsets[:-1].repeat(lengths)).astype(
            np.int32
        )
        is_complete = positions + rule.shingle_words <= lengths.repeat(lengths)
        hashes = hashes[is_complete]
        ids = batch["doc_id"].to_numpy().repeat(lengths)[is_complete]
        duplicate_rows, bounds = _find_duplicate_hashes(hashes)
        is_duplicate = np.zeros(len(hashes), bool)
        later_rows = np.delete(duplicate_rows, bounds[:-1])
        keys = hashes.astype(np.uint32)
        block = hash_to_block(hashes, blocks)
        is_duplicate[duplicate_rows], keys[later_rows] = True, _SEEN_ALREADY
        block[later_rows] = hash_to_block(
            mix_hashes(ids[later_rows].view(np.uint64)), blocks
        )
        yield from _pack_positions(
            block, ids, positions[is_complete], is_duplicate, keys=keys
        ).to_batches()
    freeze_loaded_modules()


def _packed_positions_schema(*extra_columns: str) -> str:
    return f"{packed_block_schema('ids', 'places', 'flags', *extra_columns)}, least_id long"


def _pack_positions(
    block: np.ndarray,
    ids: np.ndarray,
    places: np.ndarray,
    flags: np.ndarray,
    **extra_columns: np.ndarray,
) -> pa.Table:
    """Pack document ids, word positions and flags by block, downcasting the ids and positions.

    As the block count grows, fewer ids and positions repeat within a packed row. With compression
    alone, disk usage per shingle would therefore grow with the size of the corpus.
    """
    min_id = ids.min(initial=np.iinfo(np.int64).max)
    packed = pack_blocks(
        block,
        ids=downcast_unsigned(ids - min_id),
        places=downcast_unsigned(places),
        flags=flags,
        **extra_columns,
    )
    return packed.append_column("least_id", pa.array(np.full(len(packed), min_id)))


def _unpack_positions(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack the document ids, word positions and flags written by `_pack_positions`."""
    counts = pc.binary_length(packed["flags"]).to_numpy()
    ids = unpack_downcast_column(packed["ids"], counts) + packed[
        "least_id"
    ].to_numpy().repeat(counts)
    return (
        ids,
        unpack_downcast_column(packed["places"], counts, np.int32),
        unpack_column(packed["flags"], bool),
    )


def _find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate hashes, sorted by hash then index, and the group offsets."""
    order, sorted_hashes = sort_hashes(hashes)
    equals_previous = np.zeros(len(order) + 1, bool)
    equals_previous[1:-1] = sorted_hashes[1:] == sorted_hashes[:-1]
    duplicate_indices = np.flatnonzero(equals_previous[:-1] | equals_previous[1:])
    return order[duplicate_indices], find_run_boundaries(
        sorted_hashes[duplicate_indices]
    )


def _build_document_bitmaps(duplicates: pa.Table, rule: PassageMatchConfig) -> pa.Table:
    """Build bitmaps for all documents in a block at once, concatenated and byte-aligned."""
    ids, positions, is_seen = _unpack_positions(duplicates)
    run_bounds = find_run_boundaries(ids)
    ids, doc_indices = np.unique(ids[run_bounds[:-1]], return_inverse=True)
    max_positions = np.zeros(len(ids), np.int64)
    np.maximum.at(
        max_positions,
        doc_indices,
        np.maximum.reduceat(positions, run_bounds[:-1]).astype(np.int64),
    )
    offsets = lengths_to_offsets((max_positions + rule.shingle_words + 7) // 8)
    positions = positions + 8 * offsets[doc_indices].repeat(np.diff(run_bounds))
    shared = np.packbits(_covered(positions, 8 * offsets, rule, np.inf))
    # Unlike its source, a repeated passage never spans a passage-length gap of unseen text.
    repeatable = np.packbits(
        _covered(positions[is_seen], 8 * offsets, rule, rule.length)
    )

    def split_by_document(bits: np.ndarray) -> pa.Array:
        buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(bits)]
        return pa.Array.from_buffers(pa.binary(), len(ids), buffers)

    bitmaps = pa.table(
        [ids, split_by_document(repeatable), split_by_document(shared)], schema=_WORDS
    )
    return bitmaps.filter(np.maximum.reduceat(shared, offsets[:-1]) > 0)


def _covered(
    places: np.ndarray,
    text_offsets: np.ndarray,
    rule: PassageMatchConfig,
    barring_gap: float,
) -> np.ndarray:
    """Return a boolean mask of the words covered by candidate passages.

    A candidate starts and ends at a shingle position in `places` and contains enough of those
    positions to meet the similarity threshold.
    """
    is_seen = np.zeros(text_offsets[-1], bool)
    is_seen[places] = True
    seen_positions = np.flatnonzero(is_seen)
    if not len(seen_positions):
        return is_seen
    gaps = np.diff(seen_positions) - 1
    boundaries = np.union1d(
        seen_positions.searchsorted(text_offsets),
        np.flatnonzero(gaps >= barring_gap) + 1,
    )
    # The penalty for crossing a boundary exceeds the maximum score of the two adjacent segments.
    penalties = np.zeros(len(seen_positions), np.int64)
    penalties[boundaries[1:-1]] = boundaries[2:] - boundaries[:-2] + 1
    cumulative_costs = rule.similarity * lengths_to_offsets(gaps) + penalties.cumsum()
    prefix_scores = (1 - rule.similarity) * np.arange(
        len(seen_positions)
    ) - cumulative_costs
    suffix_max = np.maximum.accumulate(prefix_scores[::-1])
    thresholds = prefix_scores - (1 - rule.similarity) - _ROUNDING_SLACK
    # Only check the first shingle of each run, since a passage starting there extends the farthest.
    run_starts = np.union1d(boundaries[:-1], np.flatnonzero(gaps) + 1)
    starts = seen_positions[run_starts]
    max_ends = seen_positions[::-1][suffix_max.searchsorted(thresholds[run_starts])]
    is_long_enough = max_ends - starts + 1 >= rule.length
    starts = starts[is_long_enough]
    stops = np.maximum.accumulate(max_ends[is_long_enough]) + rule.shingle_words
    stops[:-1] = np.minimum(stops[:-1], starts[1:])
    run_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(is_seen)
    )
    return (np.arange(len(run_lengths)) % 2 == 1).repeat(run_lengths)
