"""Run one hop of a batch of beam searches, shuffling ids to the vectors rather than the reverse.

Queries are partitioned into `bands` and nodes into `shelves`, and each task processes one tile: a
query partition paired with a node partition. Every (query, node) pair, whether a node to visit or
a neighbour to score, is encoded as a single integer key of their positions within the tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, coalesce, col, expr, get, lit

from nextbuy.functions.arrays import (
    as_lists,
    vectors_to_matrix,
    lengths_to_offsets,
    find_run_boundaries,
    unpack_lists,
)
from nextbuy.functions.parcels import packed_block_schema, pack_blocks, unpack_column
from nextbuy.llm.neighbour_graph import NeighbourGraph
from nextbuy.operators.skew import compute_block_count, cogroup_blocks, explode_salts

COMPARISONS_PER_TILE = 4_000_000
COMPONENTS_PER_TILE = 8_000_000


def expand_beams(
    graph: NeighbourGraph,
    beams: DataFrame,
    beam: int,
    width: int,
    queries: int,
    visits: int,
) -> DataFrame:
    """Advance each beam by scoring the neighbourhoods of its first `width` frontier nodes.

    Each beam's `number` must be less than `queries`. `visits` is the total number of frontier
    nodes to expand across all beams.
    """
    component_count = (graph.size + queries) * max(graph.dimension, 2 * graph.degree)
    tiles = max(
        compute_block_count(
            beams.sparkSession, visits * 2 * graph.degree, COMPARISONS_PER_TILE
        ),
        compute_block_count(beams.sparkSession, component_count, COMPONENTS_PER_TILE),
    )
    # Nodes are replicated to every query partition, and queries to every node partition.
    query_partitions = min(
        max(round(math.sqrt(tiles * queries / graph.size / 2)), 1), tiles
    )
    node_partitions = math.ceil(tiles / query_partitions)
    nodes_per_partition = math.ceil(graph.size / node_partitions)
    key_type = (
        np.uint32
        if math.ceil(queries / query_partitions) * nodes_per_partition < 2**32
        else np.int64
    )
    expansion = _BeamExpansion(
        query_partitions,
        node_partitions,
        nodes_per_partition,
        key_type,
        graph.dimension,
        beam,
        width,
    )
    return expansion.run(graph, beams)


@dataclass(frozen=True)
class _BeamExpansion:
    bands: int
    shelves: int
    shelf_size: int
    key_type: type
    dimension: int
    beam: int
    width: int

    def run(self, graph: NeighbourGraph, beams: DataFrame) -> DataFrame:
        tiles = self.bands * self.shelves
        tile = expr(f"int(band * {self.shelves} + shelf) as block")
        node_tile_columns = {
            "band": explode_salts(self.bands),
            "shelf": col("node") % self.shelves,
        }
        query_tile_columns = {
            "band": col("number") % self.bands,
            "shelf": explode_salts(self.shelves),
        }
        active_beams = beams.filter("size(frontier) > 0")

        visits = active_beams.select(
            "number", F.slice("frontier", 1, self.width).alias("nodes")
        )
        visits = visits.mapInArrow(self.visit, packed_block_schema("keys"))
        neighbourhood = array_append("circle", col("node")).alias("circle")
        links = graph.links.withColumns(node_tile_columns).select(
            tile, "node", neighbourhood
        )
        candidate_pairs = cogroup_blocks(
            visits, links, tiles, self.meet, packed_block_schema("keys")
        )

        threshold = coalesce(get("scores", self.beam - 1), lit(-math.inf))
        node_vectors = graph.nodes.withColumns(node_tile_columns).select(
            tile, "node", "vector", lit(0.0)
        )
        query_vectors = active_beams.withColumns(query_tile_columns).select(
            tile, "number", "query", threshold
        )
        points = node_vectors.select("*", lit(False)).union(
            query_vectors.select("*", lit(True))
        )
        points = points.toDF("block", "number", "vector", "bar", "is_query")
        schema = packed_block_schema("numbers", "nodes", "scores")
        scored_pairs = cogroup_blocks(
            candidate_pairs, points, tiles, self.score, schema
        )

        active_beams = active_beams.withColumn(
            "block", (col("number") % tiles).cast("int")
        )
        updated_beams = cogroup_blocks(
            active_beams, scored_pairs, tiles, self.advance, beams.schema
        )
        return updated_beams.union(beams.filter("size(frontier) = 0"))

    def visit(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, nodes = unpack_lists(batch["nodes"])
            query_numbers = batch["number"].to_numpy().repeat(np.diff(offsets))
            query_positions, query_partition_ids = np.divmod(query_numbers, self.bands)
            yield from self._addressed(
                query_partition_ids, query_positions, nodes
            ).to_batches()

    def meet(self, visits: pa.Table, links: pa.Table) -> pa.Table:
        query_positions, node_positions = np.divmod(
            unpack_column(visits["keys"], self.key_type), self.shelf_size
        )
        offsets, nodes = unpack_lists(
            links.sort_by("node")["circle"].take(node_positions)
        )
        query_partition_id = (
            visits["block"][0].as_py() // self.shelves if len(visits) else 0
        )
        return self._addressed(
            query_partition_id, query_positions.repeat(np.diff(offsets)), nodes
        )

    def score(self, candidate_pairs: pa.Table, points: pa.Table) -> pa.Table:
        """Deduplicate and score the pairs, keeping those at or above their query's threshold."""
        points = points.sort_by([("is_query", "ascending"), ("number", "ascending")])
        numbers = points["number"].to_numpy()
        thresholds = points["bar"].to_numpy()
        vectors = vectors_to_matrix(points["vector"], self.dimension).astype(float)
        node_count = np.count_nonzero(~points["is_query"].to_numpy())
        keys = np.sort(unpack_column(candidate_pairs["keys"], self.key_type))
        query_positions, node_positions = np.divmod(
            keys[find_run_boundaries(keys)[:-1]], self.shelf_size
        )
        bounds, node_positions, scores = (
            find_run_boundaries(query_positions),
            node_positions.astype(int),
            np.empty(len(node_positions)),
        )
        query_rows = node_count + np.searchsorted(
            numbers[node_count:] // self.bands, query_positions[bounds[:-1]]
        )
        for row, (start, stop) in zip(
            query_rows.tolist(), pairwise(bounds.tolist()), strict=True
        ):
            np.dot(
                vectors.take(node_positions[start:stop], axis=0),
                vectors[row],
                out=scores[start:stop],
            )
        query_rows = query_rows.repeat(np.diff(bounds))
        selected = np.flatnonzero(scores >= thresholds[query_rows])
        query_numbers = numbers[query_rows[selected]]
        nodes = numbers[node_positions[selected]]
        blocks = query_numbers % (self.bands * self.shelves)
        return pack_blocks(
            blocks, numbers=query_numbers, nodes=nodes, scores=scores[selected]
        )

    def advance(self, beams: pa.Table, scored_pairs: pa.Table) -> pa.Table:
        """Keep the top `beam` nodes per query; the unvisited ones form the next frontier."""
        query_numbers = unpack_column(scored_pairs["numbers"])
        nodes = unpack_column(scored_pairs["nodes"])
        pair_scores = unpack_column(scored_pairs["scores"], float)
        order = np.argsort(query_numbers, kind="stable")
        beam_numbers = beams["number"].to_numpy()
        starts, stops = np.searchsorted(
            query_numbers[order], [beam_numbers, beam_numbers + 1]
        )
        current = {
            name: unpack_lists(beams[name]) for name in ("ids", "scores", "frontier")
        }
        updated = {name: [] for name in current}
        for row, (start, stop) in enumerate(zip(starts, stops, strict=True)):
            current_ids, scores, frontier = (
                items[offsets[row] : offsets[row + 1]]
                for offsets, items in current.values()
            )
            candidates = order[start:stop]
            candidates = candidates[~np.isin(nodes[candidates], current_ids)]
            ids = np.append(current_ids, nodes[candidates])
            scores = np.append(scores, pair_scores[candidates])
            is_unvisited = np.append(
                np.isin(current_ids, frontier[self.width :]),
                np.ones(len(candidates), bool),
            )
            top_k = np.lexsort((ids, -scores))[: self.beam]
            updated["ids"].append(ids[top_k])
            updated["scores"].append(scores[top_k])
            updated["frontier"].append(ids[top_k[is_unvisited[top_k]]])
        columns = {name: beams[name] for name in ("number", "query_id", "query")}
        for name, lists in updated.items():
            values = np.concatenate([current[name][1][:0], *lists])
            columns[name] = as_lists(lengths_to_offsets(list(map(len, lists))), values)
        return pa.table(columns)

    def _addressed(
        self,
        query_partition_ids: np.ndarray | int,
        query_positions: np.ndarray,
        nodes: np.ndarray,
    ) -> pa.Table:
        node_positions = nodes // self.shelves
        keys = (query_positions * self.shelf_size + node_positions).astype(
            self.key_type
        )
        return pack_blocks(
            nodes + (query_partition_ids - node_positions) * self.shelves, keys=keys
        )
