"""Build a nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely a neighbour. Each pass compares the members of every node's
neighbourhood (its forward and reverse neighbours, the `circle` column) pairwise, and each member
keeps its top-scoring candidates. Similarity is the inner product.

Neighbourhoods are joined to their members' vectors block by block, so a vector is shuffled once to
each block that needs it, and all data sent from one block to another is packed into a single row.
Blocks are sized by memory, neighbourhoods are bounded, and identical vectors are deduplicated into
one node, so neither hub nodes nor duplicates can overload a task.
Every pass is materialized to a table on shared storage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    forall,
    get,
    lit,
    pmod,
    sort_array,
    xxhash64,
    zeroifnull,
)

from nextbuy.functions.arrays import (
    as_lists,
    vectors_to_matrix,
    lengths_to_offsets,
    find_run_boundaries,
    unpack_lists,
)
from nextbuy.functions.parcels import packed_block_schema, pack_blocks, unpack_column
from nextbuy.operators.ordered import add_row_number
from nextbuy.operators.skew import (
    compute_block_count,
    group_by_block,
    cogroup_blocks,
    explode_salts,
    skew_join,
    top_n_per_group,
)
from nextbuy.sources.scratch import materialize, materialize_and_measure, release

BLOCK_BYTES = 256 << 20
NODES_PER_BLOCK = 16_384

_SAMPLES_PER_NEIGHBOURHOOD = 4
_NEIGHBOURHOODS_PER_CHUNK = 16
_EDGE_COLUMNS = ("nodes", "ids", "scores")
_NEIGHBOUR_LIST_SCHEMA = (
    "ids array<long>, scores array<double>, is_new array<boolean>, new_ids array<long>"
)


@dataclass(frozen=True)
class NeighbourGraph:
    """A vector index with one node per distinct vector, numbered from 0 by smallest `vec_id`."""

    nodes: DataFrame  # (node, vector)
    members: DataFrame  # (vec_id, node)
    links: DataFrame  # (node, circle)
    degree: int
    dimension: int
    size: int


def select_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Return `(id_column, vector)` for each non-null id with a finite, non-zero `embedding`.

    Duplicate ids are resolved by keeping the first valid vector in lexicographic order.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = (
        col(id_column).isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    vectors = df.filter(is_valid).select(
        col(id_column).cast("long"), col("embedding").alias("vector")
    )
    return top_n_per_group(vectors, [id_column], ["vector"], 1)


def build_graph(
    embeddings: DataFrame, degree: int = 40, settled_share: float = 0.1, seed: int = 0
) -> NeighbourGraph:
    """Index all valid `(vec_id, embedding)` rows, with `degree` neighbours per node.

    NN-descent converges once a pass updates at most `settled_share` of the edges. Ids are
    deduplicated as in `select_valid_vectors`, and vectors shorter than the longest are treated as
    zero-padded.
    """
    vectors = materialize(select_valid_vectors(embeddings, "vec_id"))
    distinct_vectors = vectors.groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
    nodes, node_stats = materialize_and_measure(
        add_sequential_index(distinct_vectors, "vec_id", "node").select(
            "node", "vector"
        ),
        count=count("*"),
        dimension=coalesce(F.max(F.size("vector")), lit(1)),
    )
    members = materialize(
        skew_join(vectors, nodes, ["vector"]).select("vec_id", "node")
    )
    release(vectors)
    node_count = node_stats["count"]
    dimension = node_stats["dimension"]
    neighbourhood_bytes = 4 * 2 * degree * dimension
    max_block_nodes = min(math.ceil(BLOCK_BYTES / neighbourhood_bytes), NODES_PER_BLOCK)
    blocks = compute_block_count(embeddings.sparkSession, node_count, max_block_nodes)

    graph = nodes.select(
        "node",
        "vector",
        array().cast("array<long>").alias("ids"),
        array().cast("array<double>").alias("scores"),
    )
    neighbourhoods = _sample_random_neighbourhoods(nodes, node_count, degree, seed)
    while True:
        previous_dfs = graph, neighbourhoods
        graph, edge_counts = materialize_and_measure(
            _run_nn_descent_pass(graph, neighbourhoods, blocks, degree, dimension),
            renewed=zeroifnull(F.sum(F.size("new_ids"))),
            all=zeroifnull(F.sum(F.size("ids"))),
        )
        neighbourhoods = materialize(_build_neighbourhoods(graph, blocks, degree))
        release(*previous_dfs)
        if edge_counts["renewed"] <= settled_share * edge_counts["all"]:
            release(graph)
            return NeighbourGraph(
                nodes,
                members,
                neighbourhoods.drop("n_new"),
                degree,
                dimension,
                node_count,
            )


def add_sequential_index(df: DataFrame, key: str, index_column: str) -> DataFrame:
    """Add a zero-based `index_column`, ordered by the unique column `key`."""
    numbered = add_row_number(
        df.withColumn("_all", lit(0)), ["_all"], [key], index_column
    )
    return numbered.select((col(index_column) - 1).alias(index_column), *df.columns)


def _assign_blocks(df: DataFrame, blocks: int) -> DataFrame:
    """Add each node's `block`. In a block sorted by node, its row index is `node // blocks`."""
    return df.withColumn("block", pmod("node", lit(blocks)).cast("int"))


def _sample_random_neighbourhoods(
    nodes: DataFrame, node_count: int, degree: int, seed: int
) -> DataFrame:
    """Hash nodes into enough random neighbourhoods to fill every node's neighbour list."""
    draws = nodes.select(
        "node",
        explode_salts(math.ceil(degree / _SAMPLES_PER_NEIGHBOURHOOD)).alias("draw"),
    )
    bucket = pmod(
        xxhash64(lit(seed), "draw", "node"), lit(node_count // (2 * degree) + 1)
    )
    neighbourhoods = draws.groupBy("draw", bucket.alias("table")).agg(
        sort_array(collect_set("node")).alias("circle")
    )
    return neighbourhoods.select(
        xxhash64("draw", "table").alias("node"),
        "circle",
        F.size("circle").alias("n_new"),
    )


def _build_neighbourhoods(graph: DataFrame, blocks: int, degree: int) -> DataFrame:
    """Combine each node's forward and nearest reverse neighbours, the `n_new` new ones first."""

    def reverse_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, nodes = unpack_lists(batch["ids"])
            ids = batch["node"].to_numpy().repeat(np.diff(offsets))
            scores, is_new = (
                unpack_lists(batch[name])[1] for name in ("scores", "is_new")
            )
            top_k = _top_k_indices(nodes, ids, scores, degree)
            edges = {"nodes": nodes[top_k], "ids": ids[top_k], "scores": scores[top_k]}
            yield from pack_blocks(
                nodes[top_k] % blocks, **edges, is_new=is_new[top_k]
            ).to_batches()

    def add_reverse_neighbours(lists: pa.Table, edges: pa.Table) -> pa.Table:
        lists = lists.sort_by("node").drop_columns("block")
        owners = unpack_column(edges["nodes"]) // blocks
        ids = unpack_column(edges["ids"])
        top_k = _top_k_indices(
            owners, ids, unpack_column(edges["scores"], float), degree
        )
        new_top_k = top_k[unpack_column(edges["is_new"], bool)[top_k]]
        for name, indices in ("admirers", top_k), ("new", new_top_k):
            lists = lists.append_column(
                name, _group_by_owner(ids[indices], owners[indices], len(lists))
            )
        return lists

    edges = graph.select("node", "ids", "scores", "is_new")
    edges = edges.mapInArrow(
        reverse_edges, packed_block_schema(*_EDGE_COLUMNS, "is_new")
    )
    lists = graph.select("node", "ids", "new_ids")
    schema = f"{lists.schema.toDDL()}, admirers array<long>, new array<long>"
    new_neighbours = array_union("new_ids", "new")
    all_neighbours = concat("ids", "admirers")
    return cogroup_blocks(
        _assign_blocks(lists, blocks), edges, blocks, add_reverse_neighbours, schema
    ).select(
        "node",
        array_union(new_neighbours, all_neighbours).alias("circle"),
        F.size(new_neighbours).alias("n_new"),
    )


def _run_nn_descent_pass(
    graph: DataFrame,
    neighbourhoods: DataFrame,
    blocks: int,
    degree: int,
    dimension: int,
) -> DataFrame:
    """Run one NN-descent pass and return `(node, vector, ids, scores, is_new, new_ids)`."""
    vector_type = dict(graph.dtypes)["vector"]
    dtype = np.float32 if vector_type == "array<float>" else np.float64

    def request_vectors(block: pa.Table) -> pa.Table:
        nodes = np.sort(unpack_lists(block["circle"])[1])
        nodes = nodes[find_run_boundaries(nodes)[:-1]]
        requesting_blocks = np.full(len(nodes), block["block"][0].as_py())
        return pack_blocks(nodes % blocks, nodes=nodes, hosts=requesting_blocks)

    def fetch_vectors(block: pa.Table, requests: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        nodes = unpack_column(requests["nodes"])
        vectors = vectors_to_matrix(block["vector"], dimension).astype(dtype)[
            nodes // blocks
        ]
        thresholds = block["to_beat"].to_numpy()[nodes // blocks]
        return pack_blocks(
            unpack_column(requests["hosts"]),
            nodes=nodes,
            vectors=vectors,
            bars=thresholds,
        )

    def run_local_join(block: pa.Table, member_vectors: pa.Table) -> pa.Table:
        vectors = unpack_column(member_vectors["vectors"], dtype).reshape(-1, dimension)
        node_ids = unpack_column(member_vectors["nodes"])
        thresholds = unpack_column(member_vectors["bars"], float)
        nodes, ids, scores = _propose_neighbours(
            block, node_ids, vectors, thresholds, degree
        )
        return pack_blocks(nodes % blocks, nodes=nodes, ids=ids, scores=scores)

    neighbourhoods = _assign_blocks(neighbourhoods, blocks).drop("node")
    requests = group_by_block(neighbourhoods, blocks).applyInArrow(
        request_vectors, packed_block_schema("nodes", "hosts")
    )
    threshold = coalesce(get("scores", degree - 1), lit(-math.inf)).alias("to_beat")
    node_vectors = _assign_blocks(graph.select("node", "vector", threshold), blocks)
    schema = packed_block_schema("nodes", "vectors", "bars")
    member_vectors = cogroup_blocks(
        node_vectors, requests, blocks, fetch_vectors, schema
    )
    proposals = cogroup_blocks(
        neighbourhoods,
        member_vectors,
        blocks,
        run_local_join,
        packed_block_schema(*_EDGE_COLUMNS),
    )
    lists = graph.select("node", "vector", "ids", "scores")
    schema = f"node long, vector {vector_type}, {_NEIGHBOUR_LIST_SCHEMA}"
    merge = partial(_merge_proposals, blocks=blocks, degree=degree)
    return cogroup_blocks(
        _assign_blocks(lists, blocks), proposals, blocks, merge, schema
    )


def _propose_neighbours(
    neighbourhoods: pa.Table,
    node_ids: np.ndarray,
    vectors: np.ndarray,
    thresholds: np.ndarray,
    degree: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's top candidates in these neighbourhoods that score above its threshold."""
    id_order = np.argsort(node_ids)
    offsets, member_ids = unpack_lists(neighbourhoods["circle"])
    slots = np.arange(max(np.diff(offsets).max(), _SAMPLES_PER_NEIGHBOURHOOD))
    is_filled = slots < np.diff(offsets)[:, None]
    is_new = slots < neighbourhoods["n_new"].to_numpy()[:, None]
    vector_rows = np.zeros(is_filled.shape, np.int64)
    vector_rows[is_filled] = id_order[np.searchsorted(node_ids[id_order], member_ids)]

    proposals = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    active_indices = np.flatnonzero(is_new[:, 0])
    for start in range(0, len(active_indices), _NEIGHBOURHOODS_PER_CHUNK):
        chunk = active_indices[start : start + _NEIGHBOURHOODS_PER_CHUNK]
        rows = vector_rows[chunk]
        filled_mask = is_filled[chunk]
        new_mask = is_new[chunk]
        chunk_vectors = vectors[rows].astype(np.float64)
        scores = chunk_vectors @ chunk_vectors.transpose(0, 2, 1).copy()
        is_candidate = (
            (new_mask[:, :, None] | new_mask[:, None, :])
            & filled_mask[:, :, None]
            & filled_mask[:, None, :]
        )
        is_candidate &= (scores > thresholds[rows][:, :, None]) & (
            slots[:, None] != slots
        )
        neighbourhood, slot = np.nonzero(is_candidate.any(axis=2))
        candidate_scores = np.where(
            is_candidate[neighbourhood, slot], scores[neighbourhood, slot], -np.inf
        )
        for _ in range(_SAMPLES_PER_NEIGHBOURHOOD):
            best = np.arange(len(candidate_scores)), candidate_scores.argmax(axis=1)
            is_valid = candidate_scores[best] > -np.inf
            proposals.append(
                (
                    rows[neighbourhood, slot][is_valid],
                    rows[neighbourhood, best[1]][is_valid],
                    candidate_scores[best][is_valid],
                )
            )
            candidate_scores[best] = -np.inf

    owners, neighbours, scores = map(np.concatenate, zip(*proposals, strict=True))
    owners = node_ids[owners]
    neighbours = node_ids[neighbours]
    top_k = _top_k_indices(owners, neighbours, scores, degree)
    return owners[top_k], neighbours[top_k], scores[top_k]


def _merge_proposals(
    lists: pa.Table, proposals: pa.Table, blocks: int, degree: int
) -> pa.Table:
    """Merge the proposals into each node's neighbour list, keeping the top `degree`."""
    lists = lists.sort_by("node")
    offsets, ids = unpack_lists(lists["ids"])
    owners = np.arange(len(lists)).repeat(np.diff(offsets))
    owners = np.append(owners, unpack_column(proposals["nodes"]) // blocks)
    ids = np.append(ids, unpack_column(proposals["ids"]))
    scores = np.append(
        unpack_lists(lists["scores"])[1], unpack_column(proposals["scores"], float)
    )
    top_k = _top_k_indices(owners, ids, scores, degree)
    is_new = top_k >= offsets[-1]
    columns = {"ids": ids[top_k], "scores": scores[top_k], "is_new": is_new}
    columns = {
        name: _group_by_owner(values, owners[top_k], len(lists))
        for name, values in columns.items()
    }
    new_ids = _group_by_owner(ids[top_k[is_new]], owners[top_k[is_new]], len(lists))
    return pa.table(
        {
            "node": lists["node"],
            "vector": lists["vector"],
            **columns,
            "new_ids": new_ids,
        }
    )


def _group_by_owner(
    values: np.ndarray, owners: np.ndarray, owner_count: int
) -> pa.ListArray:
    return as_lists(
        lengths_to_offsets(np.bincount(owners, minlength=owner_count)), pa.array(values)
    )


def _top_k_indices(
    owners: np.ndarray, neighbours: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each owner's top `k` neighbours, by owner and descending score.

    Duplicate `(owner, neighbour)` pairs keep their first occurrence.
    """
    pair_keys = owners * (neighbours.max(initial=0) + 1) + neighbours
    order = np.argsort(pair_keys)
    first_indices = np.minimum.reduceat(
        order, find_run_boundaries(pair_keys[order])[:-1]
    )
    # Complex numbers sort by their real part first (the owner), which is already in order.
    ranked = first_indices[
        np.argsort(
            owners[first_indices] - 1j * np.nan_to_num(scores[first_indices]),
            kind="stable",
        )
    ]
    bounds = find_run_boundaries(owners[ranked])
    return ranked[np.arange(len(ranked)) - bounds[:-1].repeat(np.diff(bounds)) < k]
