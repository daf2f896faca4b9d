"""Find collisions (compact windows whose signature occurred earlier) and their overlap ranges.

Most windows have a unique signature. Windows are computed once and shuffled once in packed form;
collisions also stay packed, and are exploded into rows only where a join requires it.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from nextbuy.functions.arrays import as_lists, find_run_boundaries
from nextbuy.functions.parcels import packed_block_schema, pack_blocks, unpack_column
from nextbuy.llm.batches import slice_text_batches
from nextbuy.llm.compact_windows import (
    PassageMatchConfig,
    hash_to_block,
    build_compact_windows,
    mix_hashes,
    sort_hashes,
)
from nextbuy.operators.skew import group_by_block, skew_join
from nextbuy.sources.scratch import materialize

PACKED_COLLISION_DTYPE = np.dtype(
    [("origin", "i8"), ("signature", "i8"), ("first", "i4"), ("last", "i4")]
)

# Windows per signature and batch slice that are routed to the signature's block. Must be at least 2.
_LARGE_GROUP_THRESHOLD = 8
_SIGN_BIT = 1 << 63
_WINDOW_DTYPES = {
    "doc_id": np.int64,
    "signature": np.int64,
    "centre": np.int32,
    "first": np.int32,
    "last": np.int32,
}
_SOURCE_DTYPES = {"origin": np.int64, "origin_centre": np.int32, "second_id": np.int64}
_COLLISION_DTYPES = _WINDOW_DTYPES | _SOURCE_DTYPES
_PACKED_COLUMN_NAMES = {name: f"packed_{name}" for name in _COLLISION_DTYPES}
_MATCHED_SCHEMA = pa.schema(
    {name: pa.from_numpy_dtype(dtype) for name, dtype in _COLLISION_DTYPES.items()}
    | {"in_crowd": pa.bool_(), "leads_crowd": pa.bool_(), "block": pa.int32()}
    | dict.fromkeys(_PACKED_COLUMN_NAMES.values(), pa.binary())
)
_RANGE_TYPE = pa.struct(
    dict.fromkeys(
        ("source_id", "first", "last", "least_shift", "most_shift"), pa.int64()
    )
)
_OVERLAPS_SCHEMA = pa.schema(
    {"doc_id": pa.int64()}
    | dict.fromkeys(("attributed", "contested", "voted"), pa.list_(_RANGE_TYPE))
    | {"rivalled": pa.binary()}
)

ColumnArrays = dict[str, np.ndarray]


def find_window_collisions(
    texts: DataFrame, rule: PassageMatchConfig, blocks: int
) -> list[DataFrame]:
    """Return two materialized tables whose rows with a `block` hold collisions packed by document.

    The first window with a collision's signature is at `origin_centre` in the document `origin`,
    and the second is in `second_id`. A frequent line produces a hot signature that would overload
    its block, so the overflow windows (`in_crowd`) get these columns from a skew join instead.
    """

    def match_block(block_table: pa.Table) -> pa.Table:
        return _match_signatures(block_table, blocks)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            collisions = {name: batch[name].to_numpy() for name in _COLLISION_DTYPES}
            yield from _pack_by_document(collisions, blocks).to_batches()

    windows = texts.mapInArrow(
        partial(_generate_window_batches, rule=rule, blocks=blocks),
        packed_block_schema(*_WINDOW_DTYPES, "in_crowd"),
    )
    matched = group_by_block(windows, blocks).applyInArrow(
        match_block, from_arrow_schema(_MATCHED_SCHEMA)
    )
    matched = materialize(matched)
    hot_signatures = matched.where("leads_crowd").select("signature", *_SOURCE_DTYPES)
    overflow = skew_join(
        matched.where("in_crowd").select(*_WINDOW_DTYPES), hot_signatures, ["signature"]
    )
    return [
        matched,
        materialize(
            overflow.mapInArrow(
                pack_batches, packed_block_schema(*_PACKED_COLUMN_NAMES.values())
            )
        ),
    ]


def explode_collisions(collisions: DataFrame) -> DataFrame:
    """Return one `(doc_id, origin, signature, first, last)` row per packed collision."""
    names = ["doc_id", *PACKED_COLLISION_DTYPE.names]
    schema = pa.schema(map(_MATCHED_SCHEMA.field, names))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(_unpack_collisions(batch, names), schema=schema)

    return collisions.select(*map(_PACKED_COLUMN_NAMES.get, names)).mapInArrow(
        unpack, from_arrow_schema(schema)
    )


def find_overlap_ranges(
    collisions: DataFrame, rule: PassageMatchConfig, blocks: int
) -> DataFrame:
    """Return, per document, the ranges of passage starts where enough collisions overlap.

    A range is `attributed` if a single other document reaches the vote threshold, `voted` if the
    other documents reach it together, and `contested` if too few signatures originate in the
    passage for it to reach the threshold itself. `rivalled` holds the packed collisions whose
    signature also has a collision in an earlier document.
    """

    def compute_overlaps(block_table: pa.Table) -> pa.Table:
        return _compute_document_overlaps(
            _unpack_collisions(block_table, _COLLISION_DTYPES), rule
        )

    return group_by_block(collisions, blocks).applyInArrow(
        compute_overlaps, from_arrow_schema(_OVERLAPS_SCHEMA)
    )


def _generate_window_batches(
    batches: Iterator[pa.RecordBatch], rule: PassageMatchConfig, blocks: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        windows = build_compact_windows(
            batch["text"].cast(pa.binary()).to_pylist(), rule
        )
        windows["doc_id"] = batch["doc_id"].to_numpy()[windows["text"]]
        windows = {
            name: windows[name].astype(dtype) for name, dtype in _WINDOW_DTYPES.items()
        }
        order, ranks, _ = _rank_by_signature(windows)
        is_overflow = np.zeros(len(windows["doc_id"]), bool)
        is_overflow[order[ranks >= _LARGE_GROUP_THRESHOLD]] = True
        partition_key = np.where(
            is_overflow, windows["doc_id"], windows["signature"]
        ).view(np.uint64)
        yield from pack_blocks(
            hash_to_block(mix_hashes(partition_key), blocks),
            **windows,
            in_crowd=is_overflow,
        ).to_batches()


def _rank_by_signature(
    windows: ColumnArrays,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank the windows of each non-unique signature by position.

    Returns the sorted row indices, their dense ranks, and the index of the earliest row with the
    same signature. Duplicate documents have windows at the same positions, which share a rank.
    """
    # Flip the sign bit so that the signatures sort in the same order as in `lexsort` below.
    order, signatures = sort_hashes(windows["signature"].view(np.uint64) ^ _SIGN_BIT)
    group_sizes = np.diff(find_run_boundaries(signatures))
    order, group_sizes = (
        order[(group_sizes > 1).repeat(group_sizes)],
        group_sizes[group_sizes > 1],
    )
    order = order[
        np.lexsort([windows[name][order] for name in ("centre", "doc_id", "signature")])
    ]
    position_ids = _flag_row_changes(
        windows["doc_id"][order], windows["centre"][order]
    ).cumsum()
    group_starts = (group_sizes.cumsum() - group_sizes).repeat(group_sizes)
    return order, position_ids - position_ids[group_starts], order[group_starts]


def _match_signatures(block_table: pa.Table, blocks: int) -> pa.Table:
    """Return a block's packed collisions, its overflow rows, and one lookup row per hot signature."""
    windows = _unpack_columns(block_table, _WINDOW_DTYPES)
    is_overflow = unpack_column(block_table["in_crowd"], bool)
    overflow = _rows(windows, is_overflow)
    windows = _rows(windows, ~is_overflow)
    order, ranks, origin_rows = _rank_by_signature(windows)
    collisions = _rows(windows, order[ranks > 0])
    origin_rows = origin_rows[ranks > 0]
    bounds = find_run_boundaries(origin_rows)
    ranks = ranks[ranks > 0]
    collisions |= {
        "origin": windows["doc_id"][origin_rows],
        "origin_centre": windows["centre"][origin_rows],
        "second_id": collisions["doc_id"][bounds[:-1]].repeat(np.diff(bounds)),
    }
    is_lookup_row = (ranks == _LARGE_GROUP_THRESHOLD - 1) & _flag_row_changes(
        origin_rows, ranks
    )
    tables = [
        pa.table(_rows(collisions | {"leads_crowd": is_lookup_row}, is_lookup_row)),
        pa.table(overflow | {"in_crowd": is_overflow[is_overflow]}),
        _pack_by_document(collisions, blocks),
    ]
    return pa.concat_tables(tables, promote_options="default").select(
        _MATCHED_SCHEMA.names
    )


def _pack_by_document(collisions: ColumnArrays, blocks: int) -> pa.Table:
    block_ids = hash_to_block(mix_hashes(collisions["doc_id"].view(np.uint64)), blocks)
    return pack_blocks(
        block_ids,
        **{
            packed_name: collisions[name]
            for name, packed_name in _PACKED_COLUMN_NAMES.items()
        },
    )


def _unpack_collisions(
    packed: pa.Table | pa.RecordBatch, names: Iterable[str]
) -> ColumnArrays:
    return {
        name: unpack_column(packed[_PACKED_COLUMN_NAMES[name]], _COLLISION_DTYPES[name])
        for name in names
    }


def _compute_document_overlaps(
    collisions: ColumnArrays, rule: PassageMatchConfig
) -> pa.Table:
    span_keys = collisions["first"].astype(np.int64) << 32 | collisions["last"]
    order, _ = sort_hashes(
        mix_hashes(span_keys.view(np.uint64)) ^ collisions["signature"].view(np.uint64)
    )
    collisions = _rows(
        collisions,
        order[np.lexsort((collisions["origin"][order], collisions["doc_id"][order]))],
    )
    doc_ids = collisions["doc_id"][find_run_boundaries(collisions["doc_id"])[:-1]]
    cross_doc = _rows(collisions, collisions["origin"] != collisions["doc_id"])
    source_bounds = np.union1d(
        find_run_boundaries(cross_doc["doc_id"]),
        find_run_boundaries(cross_doc["origin"]),
    )

    def compute_offsets(row_doc_ids: np.ndarray) -> np.ndarray:
        return np.append(np.searchsorted(row_doc_ids, doc_ids), len(row_doc_ids))

    def to_list_array(ranges: ColumnArrays) -> pa.ListArray:
        fields = [pa.array(ranges[field.name], field.type) for field in _RANGE_TYPE]
        return as_lists(
            compute_offsets(ranges["doc_id"]),
            pa.StructArray.from_arrays(fields, type=_RANGE_TYPE),
        )

    contested_depth = rule.hashes - rule.votes + 1
    attributed = _sweep_overlaps(cross_doc, source_bounds, rule.votes, rule.length)
    contested = _sweep_overlaps(
        collisions,
        find_run_boundaries(collisions["doc_id"]),
        contested_depth,
        rule.length,
    )
    cross_doc = _rows(
        cross_doc,
        _flag_row_changes(
            *(cross_doc[name] for name in ("doc_id", *PACKED_COLLISION_DTYPE.names))
        ),
    )
    voted = _sweep_overlaps(
        cross_doc, find_run_boundaries(cross_doc["doc_id"]), rule.votes, None
    )

    repeat_collisions = _rows(cross_doc, cross_doc["second_id"] < cross_doc["doc_id"])
    packed = np.rec.fromarrays(
        [repeat_collisions[name] for name in PACKED_COLLISION_DTYPE.names],
        PACKED_COLLISION_DTYPE,
    )
    byte_offsets = (
        compute_offsets(repeat_collisions["doc_id"]) * PACKED_COLLISION_DTYPE.itemsize
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(packed.tobytes())]
    packed = pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers)
    return pa.table(
        [doc_ids, *map(to_list_array, (attributed, contested, voted)), packed],
        schema=_OVERLAPS_SCHEMA,
    )


def _sweep_overlaps(
    windows: ColumnArrays, group_bounds: np.ndarray, min_depth: int, max_gap: int | None
) -> ColumnArrays:
    """Return the ranges of passage starts where at least `min_depth` windows of a group overlap.

    Windows from the same hash function never overlap, so this is an interval join across
    `min_depth` hash functions, implemented as a sweep line over the endpoints. If `max_gap` is set,
    ranges are merged unless separated by more than `max_gap` consecutive starts with no window.
    """
    group_offsets = np.arange(len(group_bounds) - 1).repeat(np.diff(group_bounds)) << 33
    open_events = (group_offsets + windows["first"]) * 2 + 1
    close_events = (group_offsets + windows["last"] + 1) * 2
    events = np.concatenate([open_events, close_events])
    order = np.argsort(events)
    positions = events[order] >> 1
    deltas = (events[order] & 1) * 2 - 1
    rows = np.where(deltas > 0, order, order - len(group_offsets))
    depth = deltas.cumsum()
    if max_gap is None:
        range_starts = np.flatnonzero((deltas > 0) & (depth == min_depth))
    else:
        range_starts = np.flatnonzero(
            (deltas > 0)
            & (depth == 1)
            & (np.diff(positions, prepend=-max_gap - 1) > max_gap)
        )
    positions = positions - group_offsets[rows]
    shifts = (windows["origin_centre"] - windows["centre"])[rows]
    ranges = {
        "doc_id": windows["doc_id"][rows[range_starts]],
        "source_id": windows["origin"][rows[range_starts]],
        "first": np.minimum.reduceat(
            np.where(depth >= min_depth, positions, 1 << 32), range_starts
        ),
        "last": np.maximum.reduceat(
            np.where(depth - deltas >= min_depth, positions - 1, -1), range_starts
        ),
        "least_shift": np.minimum.reduceat(shifts, range_starts),
        "most_shift": np.maximum.reduceat(shifts, range_starts),
    }
    return _rows(ranges, ranges["last"] >= 0)


def _flag_row_changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return changed


def _unpack_columns(packed: pa.Table, dtypes: dict[str, type]) -> ColumnArrays:
    return {name: unpack_column(packed[name], dtype) for name, dtype in dtypes.items()}


def _rows(columns: ColumnArrays, indexer: np.ndarray) -> ColumnArrays:
    return {name: values[indexer] for name, values in columns.items()}
