"""Pack numeric columns into one binary row per destination block for bulk shuffling."""

import math

import numpy as np
import pyarrow as pa

from nextbuy.functions.arrays import lengths_to_offsets


def packed_block_schema(*columns: str) -> str:
    """Return the Spark DDL schema of the `pack_blocks` output for these columns."""
    return ", ".join(["block int", *(f"{name} binary" for name in columns)])


def pack_blocks(blocks: np.ndarray, /, **columns: np.ndarray) -> pa.Table:
    """Pack `columns` into one row per distinct value of `blocks`, preserving order within each."""
    sort_indices = np.argsort(
        blocks.astype(np.min_scalar_type(blocks.max(initial=0))), kind="stable"
    )
    counts = np.bincount(blocks)
    block_ids = np.flatnonzero(counts)
    offsets = lengths_to_offsets(counts[block_ids])

    def pack_column(values: np.ndarray) -> pa.Array:
        byte_offsets = pa.array(
            offsets * values.itemsize * math.prod(values.shape[1:]), pa.int32()
        )
        buffers = [
            None,
            byte_offsets.buffers()[1],
            pa.py_buffer(values.take(sort_indices, axis=0).ravel()),
        ]
        return pa.Array.from_buffers(pa.binary(), len(block_ids), buffers)

    packed = {name: pack_column(values) for name, values in columns.items()}
    return pa.table({"block": block_ids.astype(np.int32), **packed})


def unpack_column(column: pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """Decode a packed binary column into a single flat array."""
    return np.frombuffer(b"".join(cell.as_buffer() for cell in column), dtype)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Reinterpret integers as unsigned and downcast to the smallest dtype that fits them."""
    values = values.view(f"u{values.itemsize}")
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def unpack_downcast_column(
    column: pa.ChunkedArray, counts: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Decode a packed column of `downcast_unsigned` values, given each cell's value count."""
    cells = zip((cell.as_buffer() for cell in column), counts.tolist(), strict=True)
    parts = [np.frombuffer(cell, f"u{cell.size // count}") for cell, count in cells]
    return np.concatenate(parts, dtype=dtype, casting="unsafe")
