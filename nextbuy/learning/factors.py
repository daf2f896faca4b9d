"""Matrix factorisation for 64-bit ids and heavily skewed rows and columns."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from nextbuy.functions.arrays import vectors_to_matrix, matrix_to_vectors, unpack_lists
from nextbuy.operators.skew import hash_salt, skew_join
from nextbuy.sources.scratch import materialize, materialize_and_measure, release

_VECTOR_SCHEMA = "id long, vector array<float>"
_SUMS_SCHEMA = "id long, sums array<double>"
_IDS_PER_CHUNK = 1024
_SOLVER_ITERATIONS = 20


@dataclass(frozen=True)
class NonNegativeALS:
    """Non-negative alternating least squares for implicit feedback (Hu et al., 2008).

    The normal equations for an id are a sum over its matrix cells. Ids with more than
    `cells_per_shard` cells are salted into shards, whose partial sums are merged and solved once.
    Vectors are initialised from a hash of their id. The model is therefore independent of both the
    shard size and the number of tasks.
    """

    dimensions: int = 24
    iterations: int = 5
    confidence: float = 20.0
    regularisation: float = 0.5
    cells_per_shard: int = 10_000
    seed: int = 1

    def fit(self, cells_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Factorise distinct `(row, column)` cells into row and column factors, each `(id, vector)`."""
        cells_df = cells_df.toDF("row", "column")
        by_row = self._sharded(cells_df.select("row", "column"))
        by_column = self._sharded(cells_df.select("column", "row"))
        initial_values = [
            pmod(xxhash64(lit(self.seed), "id", lit(dim)), lit(1 << 20)) / (1 << 20)
            for dim in range(self.dimensions)
        ]
        row_factors = column_factors = by_column[0].select("id").distinct()
        column_factors = column_factors.withColumn(
            "vector", array(*initial_values).cast("array<float>")
        )
        for _ in range(self.iterations):
            previous_factors = row_factors, column_factors
            row_factors = self._solve_side(*by_row, column_factors)
            column_factors = self._solve_side(*by_column, row_factors)
            release(*previous_factors)
        release(by_row[0], by_column[0])
        return row_factors, column_factors

    def _sharded(self, cells_df: DataFrame) -> tuple[DataFrame, bool]:
        """Return the cells as `(id, other, shards, shard)`, and whether any id has multiple shards."""
        cells_df = cells_df.toDF("id", "other")
        counts_df = cells_df.groupBy("id").agg(
            ceil(count("*") / self.cells_per_shard).alias("shards")
        )
        salt = hash_salt(["other"], col("shards"))
        sharded_df, metrics = materialize_and_measure(
            skew_join(cells_df, counts_df, ["id"]).withColumn("shard", salt),
            split=bool_or(col("shards") > 1),
        )
        return sharded_df, bool(metrics["split"])

    def _solve_side(
        self, cells_df: DataFrame, has_split_ids: bool, fixed_factors: DataFrame
    ) -> DataFrame:
        equations = _NormalEquations(
            self._gram_matrix(fixed_factors), self.confidence, self.regularisation
        )
        shards_df = (
            skew_join(cells_df, fixed_factors.toDF("other", "vector"), ["other"])
            .groupBy("id", "shards", "shard")
            .agg(flatten(collect_list("vector")).alias("vectors"))
        )
        solved_df = shards_df.filter("shards = 1").mapInArrow(
            equations.sum_and_solve, _VECTOR_SCHEMA
        )
        if has_split_ids:
            partials_df = shards_df.filter("shards > 1").mapInArrow(
                equations.sums, _SUMS_SCHEMA
            )
            solved_df = solved_df.union(
                _sum_partials(partials_df).mapInArrow(equations.solve, _VECTOR_SCHEMA)
            )
        return materialize(solved_df)

    def _gram_matrix(self, vectors_df: DataFrame) -> np.ndarray:
        dimensions = self.dimensions

        def compute_partial_grams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = vectors_to_matrix(batch["vector"], dimensions).astype(float)
                partial_gram = (matrix.T @ matrix).ravel()
                yield pa.record_batch(
                    {"at": np.arange(len(partial_gram)), "part": partial_gram}
                )

        gram = np.zeros(self.dimensions**2)
        partials_df = vectors_df.mapInArrow(
            compute_partial_grams, "at long, part double"
        )
        for index, total in partials_df.groupBy("at").sum("part").collect():
            gram[index] = total
        return gram.reshape(self.dimensions, -1)


@dataclass(frozen=True)
class _NormalEquations:
    """Normal equations for one ALS half-step; `background` is the full Gram matrix of the fixed factors."""

    background: np.ndarray
    confidence: float
    regularisation: float

    def sum_and_solve(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute the factor vectors of ids that have a single shard."""
        return self.solve(self.sums(batches))

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each shard's sufficient statistics: the Gram matrix of its vectors with a 1 appended."""
        for batch in batches:
            for start in range(0, len(batch), _IDS_PER_CHUNK):
                chunk = batch.slice(start, _IDS_PER_CHUNK)
                offsets, values = unpack_lists(chunk["vectors"])
                vectors = values.reshape(-1, len(self.background))
                vectors = np.column_stack([vectors, np.ones(len(vectors))])
                shard_matrices = np.split(
                    vectors, offsets[1:-1] // len(self.background)
                )
                sums = np.stack(
                    [(matrix.T @ matrix).ravel() for matrix in shard_matrices]
                )
                yield pa.record_batch(
                    {"id": chunk["id"], "sums": matrix_to_vectors(sums)}
                )

    def solve(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Solve for all ids in a batch at once, using coordinate descent clipped at zero."""
        rank = len(self.background)
        for batch in batches:
            sums = vectors_to_matrix(batch["sums"], (rank + 1) ** 2).reshape(
                -1, rank + 1, rank + 1
            )
            ridge = self.regularisation * sums[:, rank:, rank:] * np.eye(rank)
            lhs = self.background + self.confidence * sums[:, :rank, :rank] + ridge
            rhs = (1 + self.confidence) * sums[:, rank, :rank]
            solution = np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0].clip(0)
            for dim in [*range(rank)] * _SOLVER_ITERATIONS:
                residual = rhs[:, dim] - np.einsum("ij,ij->i", lhs[:, dim], solution)
                solution[:, dim] = np.maximum(
                    solution[:, dim] + residual / lhs[:, dim, dim], 0
                )
            yield pa.record_batch(
                {"id": batch["id"], "vector": matrix_to_vectors(solution.astype("f4"))}
            )


def _sum_partials(partials_df: DataFrame) -> DataFrame:
    entries_df = partials_df.select("id", posexplode("sums").alias("at", "part"))
    totals_df = entries_df.groupBy("id", "at").agg(F.sum("part").alias("total"))
    ordered_totals = sort_array(collect_list(struct("at", "total"))).getField("total")
    return totals_df.groupBy("id").agg(ordered_totals.alias("sums"))
