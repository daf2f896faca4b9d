"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002), using an exact tiled search.

The Hamming distance between two fingerprints is at least the difference in their popcounts. This
lower bound also holds per section of the fingerprint, and the bounds are additive. Fingerprints
with equal popcounts in every section are therefore grouped into tiles, tile pairs whose lower
bound exceeds the radius are pruned, and the rest are compared exhaustively with XOR and popcount.
Pruning introduces no false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    lit,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from nextbuy.functions.arrays import lengths_to_offsets, unpack_lists
from nextbuy.llm.batches import slice_text_batches
from nextbuy.llm.expressions import select_id_and_text
from nextbuy.operators.components import connected_components
from nextbuy.operators.skew import explode_salts, hash_salt, skew_join, top_n_per_group
from nextbuy.sources.scratch import materialize, materialize_and_measure, release

TILE_SIZE = 1024

_FINGERPRINT_BITS = 64
_COMPARISONS_PER_SHUFFLED_FINGERPRINT = 400


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Return `(doc_id, fingerprint)` for every row, with the 64 bits stored as a signed long.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles, including
    duplicates. Only A-Z are lowercased. A text with fewer than `shingle_words` words is treated as
    a single shingle, and a null or blank text has fingerprint zero.
    """
    fingerprint_fn = partial(_fingerprint_batches, width=shingle_words, seed=seed)
    return select_id_and_text(docs).mapInArrow(
        fingerprint_fn, "doc_id long, fingerprint long"
    )


def group_near_duplicates(
    docs: DataFrame, radius: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Group near-duplicates and return `(doc_id, fingerprint, component_id)` for every row.

    Documents are connected when their fingerprints differ in at most `radius` bits, and
    `component_id` is the smallest id in the connected component. Fingerprints are deduplicated
    before comparison, and all blank texts fall into one group. Duplicate rows are preserved. Rows
    with a null id are connected like any other but never supply the component id, so
    `component_id` is null only if every id in the group is null.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct_fingerprints, metrics = materialize_and_measure(
        distinct_fingerprints, prints=F.count("*")
    )
    edges = find_near_duplicate_pairs(
        distinct_fingerprints, radius, choose_section_count(metrics["prints"], radius)
    )
    roots = connected_components(edges).toDF("fingerprint", "root")

    members = roots.join(distinct_fingerprints, "fingerprint")
    min_ids = members.groupBy("root").agg(F.min("first_id").alias("smallest_id"))
    component_ids = distinct_fingerprints.join(
        skew_join(roots, min_ids, ["root"]), "fingerprint", "left"
    ).select("fingerprint", coalesce("smallest_id", "first_id").alias("component_id"))
    return skew_join(fingerprints, component_ids, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, radius: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    Rows with a null id are dropped. If several rows share the retained id, the lowest row hash
    breaks the tie.
    """
    groups = group_near_duplicates(docs, radius, shingle_words)
    retained_ids = groups.filter("doc_id = component_id").select("doc_id").distinct()
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("document"))
    rows = top_n_per_group(
        rows, ["doc_id"], [xxhash64(col("document").cast("string"))], 1
    )
    return rows.join(retained_ids, "doc_id", "left_semi").select("document.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, radius: int, sections: int = 1, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs `(a, b)` of the distinct `fingerprint` values within Hamming distance `radius`.

    Each tile pair emits only a spanning forest of its matches. `sections` and `tile_size` affect
    performance but not the connected components.
    """
    bucketed = fingerprints.select(
        "fingerprint", _population_counts(sections).alias("counts")
    )
    tile_counts = materialize(
        bucketed.groupBy("counts").agg(ceil(F.count("*") / tile_size).alias("parts"))
    )
    tiles = materialize(
        skew_join(bucketed, tile_counts, ["counts"])
        .groupBy("counts", hash_salt(["fingerprint"], col("parts")).alias("part"))
        .agg(sort_array(collect_list("fingerprint")).alias("prints"))
    )

    # Pair tiles by key first, so their fingerprint arrays are shuffled only where needed.
    tile_keys = tile_counts.select("counts", explode_salts(col("parts")).alias("part"))
    forward_shifts = [
        shift
        for shift in _enumerate_count_offsets(sections, radius)
        if shift >= [0] * sections
    ]
    shifted_keys = tile_keys.withColumn(
        "shift", explode(from_json(lit(str(forward_shifts)), "array<array<int>>"))
    ).withColumn(
        "other_counts", zip_with("counts", "shift", lambda count, delta: count + delta)
    )
    # Spark underestimates the fan-out from the shifts; merge hints prevent a broadcast join.
    other_keys = tile_keys.toDF("other_counts", "other_part").hint("merge")
    pairs = skew_join(shifted_keys, other_keys, ["other_counts"])
    pairs = pairs.filter("counts != other_counts or part <= other_part")
    pairs = skew_join(pairs, tiles.hint("merge"), ["counts", "part"])
    other_tiles = tiles.toDF("other_counts", "other_part", "other_prints").hint("merge")
    pairs = skew_join(pairs, other_tiles, ["other_counts", "other_part"])
    compare_fn = partial(_compare_tiles, radius=radius)
    edges = pairs.select("prints", "other_prints").mapInArrow(
        compare_fn, "a long, b long"
    )
    edges = materialize(edges)
    release(tile_counts, tiles)
    return edges


def choose_section_count(num_fingerprints: int, radius: int) -> int:
    """Return the section count with the lowest estimated cost, assuming random fingerprints.

    More sections prune more pairs, but replicate each tile to more neighbouring tiles.
    """

    def estimate_cost(sections: int) -> float:
        neighbour_count = sum(
            2**num_changed
            * math.comb(sections, num_changed)
            * math.comb(radius, num_changed)
            for num_changed in range(radius + 1)
        )
        collision_probability = (math.pi * _FINGERPRINT_BITS / sections) ** (
            -sections / 2
        )
        return neighbour_count * (
            _COMPARISONS_PER_SHUFFLED_FINGERPRINT
            + num_fingerprints * collision_probability
        )

    return min(range(1, 17), key=estimate_cost)


def _population_counts(sections: int) -> Column:
    masks = (
        sum(1 << bit for bit in range(section, _FINGERPRINT_BITS, sections))
        for section in range(sections)
    )
    signed_masks = np.array(list(masks), np.uint64).view(np.int64).tolist()
    return array(
        *(bit_count(col("fingerprint").bitwiseAND(mask)) for mask in signed_masks)
    )


def _enumerate_count_offsets(sections: int, radius: int) -> list[list[int]]:
    """Return all vectors of per-section popcount offsets with an L1 norm of at most `radius`."""
    if not sections:
        return [[]]
    return [
        [delta, *rest]
        for delta in range(-radius, radius + 1)
        for rest in _enumerate_count_offsets(sections - 1, radius - abs(delta))
    ]


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], width: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 1 << 20):
        # On bytes, `lower` and `split` only handle ASCII letters and ASCII whitespace.
        word_lists = [
            text.lower().split() for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        shingle_counts = [
            max(len(words) - width + 1, 1) if words else 0 for words in word_lists
        ]
        shingles = chain.from_iterable(
            zip(
                *(words[offset:] for offset in range(min(width, len(words)))),
                strict=False,
            )
            for words in word_lists
        )
        shingle_hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed)
        )
        hashes_by_doc = np.split(
            np.fromiter(shingle_hashes, np.uint64),
            lengths_to_offsets(shingle_counts)[1:-1],
        )
        fingerprints = np.array(
            [_majority_bits(doc_hashes) for doc_hashes in hashes_by_doc], np.int64
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})


def _majority_bits(hashes: np.ndarray) -> int:
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unpacked_columns = (unpack_lists(column) for column in batch.columns)
        left_tiles, right_tiles = (
            np.split(values, offsets[1:-1]) for offsets, values in unpacked_columns
        )
        edges = []
        for left, right in zip(left_tiles, right_tiles, strict=True):
            match_indices = np.flatnonzero(
                np.bitwise_count((left[:, None] ^ right).view("u8")) <= radius
            )
            a = left[match_indices // len(right)]
            b = right[match_indices % len(right)]
            edges += _find_spanning_edges(a[a != b].tolist(), b[a != b].tolist())
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": a, "b": b})


def _find_spanning_edges(a: list[int], b: list[int]) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest, using union-find to skip redundant edges."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for edge in zip(a, b, strict=True):
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
            yield edge
