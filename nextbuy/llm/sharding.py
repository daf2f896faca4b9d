"""Partition documents into shards of equal byte size using histogram sort (Kale and Krishnan, 1993).

Each row gets a pseudo-random sort key. Histogram passes over just the keys and sizes compute the
exact byte count between candidate split keys (probes). Probes are added wherever a shard boundary
is not yet within tolerance, and only then are the full rows shuffled, once. Everything runs in
Spark SQL. Only the histogram is collected to the driver, and its size depends on the number of
shards and tasks, not on the number of rows.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from nextbuy.llm.expressions import constant_array, bind_once, text_or_empty
from nextbuy.session import get_shuffle_partitions
from nextbuy.sources.scratch import materialize, release

_KEY_DIGITS = 32
_PROBES_PER_PASS = 1 << 16
_PROBES_PER_SPLIT = range(4, 65)
_BINS_PER_TASK = 4


class _HistogramBin(NamedTuple):
    """Key range, byte size and row count of the rows between two adjacent probes."""

    first_key: str
    last_key: str
    size: int
    rows: int


class _BinRange(NamedTuple):
    """A range of consecutive bins within one shard, sorted by a single task."""

    first_key: str
    shard: int
    first_slot: int


def byte_size() -> Column:
    """Return the UTF-8 byte length of `text` (zero if null), plus one byte for the separator."""
    return (octet_length(text_or_empty()) + 1).cast("long")


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.001,
    group_by: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous 0-based index within the shard, replacing either if present.

    Each shard's byte size is within `tolerance` of an equal share, or as close as row boundaries
    allow. Rows with the same `group_by` values get adjacent slots, and a group is split across
    shards only when needed to meet the tolerance. Larger shards are sorted by multiple tasks.

    The result depends only on the rows and the seed, not on the input partitioning. Nulls are
    treated as regular values. Rows with the same id, text and group have the same sort key, so they
    share a shard and get consecutive slots. With fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("at least one shard is needed")
    sort_key = concat(_hex_hash(seed, *group_by), _hex_hash(seed, "doc_id", "text"))
    num_tasks = get_shuffle_partitions(docs.sparkSession)
    sizes_df = materialize(
        docs.select(sort_key.alias("key"), byte_size().alias("size"))
    )
    bin_ranges = _plan_bin_ranges(sizes_df, num_shards, tolerance, num_tasks)
    release(sizes_df)

    first_keys, shard_ids, first_slots = zip(*bin_ranges, strict=True)
    keyed_df = docs.select(struct("*").alias("document"), sort_key.alias("key"))
    keyed_df = keyed_df.withColumn("run", _binary_search_floor(first_keys, col("key")))
    row_index = row_number().over(Window.partitionBy("run").orderBy("key")) - 1
    assigned_document = (
        col("document")
        .withField("shard", constant_array(shard_ids, "int")[col("run")])
        .withField(
            "slot", constant_array(first_slots, "long")[col("run")] + col("place")
        )
    )
    keyed_df = keyed_df.repartitionById(len(bin_ranges), "run").withColumn(
        "place", row_index
    )
    return keyed_df.select(assigned_document.alias("document")).select("document.*")


def write_shards(
    docs: DataFrame, location: str, num_shards: int, **options
) -> DataFrame:
    """Write Parquet partitioned by `shard` to a new directory and return the data read back.

    Reading a shard's files in name order yields its rows in slot order. See `assign_shards` for
    `options`.
    """
    assigned_df = assign_shards(docs, num_shards, **options)
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(location)
    return docs.sparkSession.read.schema(assigned_df.schema).parquet(location)


def _plan_bin_ranges(
    sizes_df: DataFrame, num_shards: int, tolerance: float, num_tasks: int
) -> list[_BinRange]:
    min_key = "0" * _KEY_DIGITS
    max_key = "F" * _KEY_DIGITS
    bins = _build_histogram(
        sizes_df,
        [
            min_key,
            *_generate_probes(
                min_key, max_key, num_shards * _choose_probes_per_split(num_shards)
            ),
        ],
    )
    if not bins:
        return [_BinRange(min_key, 0, 0)]
    total_bytes = sum(bin.size for bin in bins)

    # A shard has two boundaries, so each one gets half of the tolerance.
    target_offsets = [
        total_bytes * shard / num_shards for shard in range(1, num_shards)
    ]
    while True:
        splitters, bins_to_refine = _find_nearest_splitters(
            bins, target_offsets, tolerance * total_bytes / num_shards / 2
        )
        if not bins_to_refine:
            break
        bins = _refine_histogram(sizes_df, bins, bins_to_refine)

    bytes_per_task = total_bytes / num_tasks
    while oversized_bins := [
        b
        for b in bins
        if b.size * _BINS_PER_TASK > bytes_per_task and _is_splittable(b)
    ]:
        bins = _refine_histogram(sizes_df, bins, oversized_bins)

    bin_ranges: list[_BinRange] = []
    shard = slot = range_bytes = 0
    for bin in bins:
        while shard < len(splitters) and splitters[shard] <= bin.first_key:
            shard, slot = shard + 1, 0
        if slot == 0 or range_bytes >= bytes_per_task:
            bin_ranges.append(_BinRange(bin.first_key, shard, slot))
            range_bytes = 0
        slot = slot + bin.rows
        range_bytes = range_bytes + bin.size
    return bin_ranges


def _find_nearest_splitters(
    bins: list[_HistogramBin], target_offsets: list[float], tolerance_bytes: float
) -> tuple[list[str], list[_HistogramBin]]:
    """Return the start key of each shard after the first, and the bins that need refining.

    A bin needs refining if it is splittable and contains a target offset that is more than
    `tolerance_bytes` from both of its edges.
    """
    end_offsets = list(accumulate(bin.size for bin in bins))
    splitters, bins_to_refine = [], []
    for target in target_offsets:
        index = bisect_left(end_offsets, target)
        overshoot = end_offsets[index] - target
        undershoot = target - (end_offsets[index] - bins[index].size)
        if min(overshoot, undershoot) > tolerance_bytes and _is_splittable(bins[index]):
            bins_to_refine.append(bins[index])
        if (split_index := index + (overshoot <= undershoot)) < len(bins):
            splitters.append(bins[split_index].first_key)
    return splitters, bins_to_refine


def _refine_histogram(
    sizes_df: DataFrame, bins: list[_HistogramBin], bins_to_refine: list[_HistogramBin]
) -> list[_HistogramBin]:
    probes = {bin.first_key for bin in bins}
    for bin in bins_to_refine:
        probes.update(
            _generate_probes(
                bin.first_key,
                bin.last_key,
                _choose_probes_per_split(len(bins_to_refine)),
            )
        )
    return _build_histogram(sizes_df, sorted(probes))


def _build_histogram(sizes_df: DataFrame, probes: list[str]) -> list[_HistogramBin]:
    histogram_df = sizes_df.groupBy(
        _binary_search_floor(probes, col("key")).alias("bin")
    ).agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
    return sorted(_HistogramBin(*row[1:]) for row in histogram_df.collect())


def _generate_probes(first_key: str, last_key: str, num_probes: int) -> list[str]:
    first = int(first_key, 16)
    last = int(last_key, 16)
    steps = range(1, num_probes + 1)
    return [
        f"{first + (last - first) * step // num_probes:0{_KEY_DIGITS}X}"
        for step in steps
    ]


def _choose_probes_per_split(num_splits: int) -> int:
    """Choose fewer probes as splits increase, trading extra passes for a smaller histogram."""
    return min(
        max(_PROBES_PER_PASS // num_splits, _PROBES_PER_SPLIT[0]), _PROBES_PER_SPLIT[-1]
    )


def _is_splittable(bin: _HistogramBin) -> bool:
    return bin.first_key != bin.last_key


def _binary_search_floor(bounds: Sequence[str], key: Column) -> Column:
    """Binary search the sorted `bounds` for the index of the last value at or below `key`."""
    bounds_array = constant_array(bounds, "string")
    steps = constant_array(
        (1 << bit for bit in reversed(range(len(bounds).bit_length()))), "int"
    )

    def search(search_key: Column) -> Column:
        return aggregate(
            steps,
            lit(0),
            lambda index, step: when(
                get(bounds_array, index + step) <= search_key, index + step
            ).otherwise(index),
        )

    return bind_once(key, search)


def _hex_hash(seed: int, *columns: str) -> Column:
    return lpad(F.hex(xxhash64(lit(seed), *columns)), _KEY_DIGITS // 2, "0")
