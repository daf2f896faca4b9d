"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes before it writes and cannot read the data it replaces. Here every
change is an ordinary Spark write to a new folder, followed by a small manifest file that lists the
folders in the new table version:

    <location>/data/<random name>/[part=<value>/]*.parquet
    <location>/_versions/<number>.json

A job that fails before committing the manifest leaves the table unchanged. Old folders are retained
for readers that still use them; `superseded_folders` lists them for a retention policy.

Use `amend` to upsert a few keys in a large table (merge-on-read): only those keys' rows are written
as a delta, which overrides the older rows until the table is next rewritten.
"""

import json
import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, get_json_object, lit, xxhash64
from pyspark.sql.types import StructType

from nextbuy.operators.skew import semi_join, get_latest_rows, anti_join
from nextbuy.schemas import require_columns
from nextbuy.sources.paths import HadoopPath
from nextbuy.sources.pruning import build_pruning_predicate

# Compact after this many small writes to keep reads fast.
WRITES_BEFORE_MERGING = 24
COMMITTED_TO = "committed_to"

_VERSIONS = "_versions"
_GENERATIONS_NOTE = "merge_generations"
_PARTITION = "part"
_UNPARTITIONED = "all"
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

_written_by_this_run: set[str] = set()

logger = logging.getLogger(__name__)


class ConcurrentModificationError(RuntimeError):
    """Raised when another job committed to the table after this job opened it."""


def daily_partition_layout(column: str) -> str:
    """Return a SQL expression that partitions rows by the calendar day of `column`."""
    return f"cast(`{column}` as date)"


class StoredTable:
    """A table snapshot at the latest version as of opening or of this instance's last commit.

    `schema` and `layout` define a table that does not exist yet; an existing table keeps its own.
    If no schema is given, it is inferred from the first write. `layout` is the partition
    expression: SQL that evaluates to a date or an integer for each row.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        layout: str | None = None,
    ):
        self.spark = spark
        self.root = HadoopPath(spark, location)
        self.schema = schema
        self.layout = layout
        self.version = 0
        self.notes: dict = {}
        self._folders: dict[str, list[str]] = {}
        self._keys: list[str] = []
        self._amendments: list[str] = []
        if self.root.is_folder() and (versions := (self.root / _VERSIONS).children()):
            self._adopt(
                json.loads((self.root / f"{_VERSIONS}/{versions[-1]}").read_text())
            )
            if schema is not None:
                require_columns(self.schema, schema, location)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self.version > 0

    @property
    def partitions(self) -> list[str]:
        """The sorted partition names."""
        return sorted(self._folders)

    @property
    def folders(self) -> list[str]:
        """The data folders in this version; use `read_folders` to read a subset."""
        return [
            *(folder for paths in self._folders.values() for folder in paths),
            *self._amendments,
        ]

    def merge_small_writes(self, order_by: Sequence[str] = ()) -> None:
        """Compact a partition's latest writes once they exceed the threshold, to keep reads fast.

        Compaction is tiered: writes merge only with others of the same generation. Each row is
        therefore rewritten a logarithmic number of times rather than on every compaction.
        """
        generations = self.notes.get(_GENERATIONS_NOTE, {})
        retained = dict(self._folders)
        next_generations = {}
        for name, folders in self._folders.items():
            tiers = [generations.get(folder, 0) for folder in folders]
            if (count := tiers.count(tiers[-1])) > WRITES_BEFORE_MERGING:
                retained[name], next_generations[name] = folders[:-count], tiers[-1] + 1
        if not next_generations:
            return
        retained_folders = {
            folder for folders in retained.values() for folder in folders
        }
        written = self._write(
            self.read_folders(set(self.folders) - retained_folders), order_by, True
        )
        generations = {
            folder: tier
            for folder, tier in generations.items()
            if folder in retained_folders
        }
        generations |= {
            folder: next_generations[name] for name, folder in written.items()
        }
        self._commit(retained, written, {_GENERATIONS_NOTE: generations})
        self.merge_small_writes(order_by)

    def days(self, column: str, begin: date | None, end: date | None) -> list[str]:
        """Return the partitions in `[begin, end)` of a table partitioned by the day of `column`."""
        if self.layout != daily_partition_layout(column):
            raise ValueError(f"{self.root} is not stored by the day of {column}")
        return [
            day
            for day in sorted(self._folders.keys() - {_NO_VALUE})
            if (begin is None or day >= str(begin)) and (end is None or day < str(end))
        ]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition names of `rows`: at most one per day or bucket."""
        partition_col = (
            expr(self.layout).cast("string") if self.layout else lit(_UNPARTITIONED)
        )
        return sorted(
            row[0] or _NO_VALUE
            for row in rows.select(partition_col).distinct().collect()
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or scan only the given partitions."""
        if self.schema is None:
            raise FileNotFoundError(f"no stored table at {self.root}")
        names = self._folders if partitions is None else set(partitions)
        rows = self.read_folders(
            folder for name in names for folder in self._folders.get(name, ())
        )
        return self._amended(rows, lit(True)) if names else rows

    def look_up(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose `keys` occur in `lookup_df`.

        On a sorted table, predicate pushdown skips most of the data when there are few keys.
        """
        if not self.exists:
            return self.read()
        predicate = build_pruning_predicate(lookup_df, keys[0])
        base_df = self.read_folders(set(self.folders) - set(self._amendments)).filter(
            predicate
        )
        return semi_join(self._amended(base_df, predicate), lookup_df, keys)

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given data folders, whether or not they belong to the current version."""
        paths = [f"{self.root}/data/{folder}" for folder in sorted(folders)]
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(*paths)
            if paths
            else _empty_dataframe(self.spark, self.schema)
        )

    def commits(self) -> DataFrame:
        """Return a stream of each commit's `version`, with the table location in `COMMITTED_TO`."""
        manifests_df = self.spark.readStream.text(
            f"{self.root}/{_VERSIONS}/[0-9]*.json"
        )
        version = get_json_object("value", "$.version").cast("long").alias("version")
        return manifests_df.select(lit(str(self.root)).alias(COMMITTED_TO), version)

    def rewind(self, version: int) -> None:
        """Time travel to an earlier version. This instance can then no longer commit."""
        self._adopt(json.loads(self._version_file(version).read_text()))

    def append(
        self,
        rows: DataFrame,
        notes: Mapping | None = None,
        order_by: Sequence[str] = (),
        regroup: bool = True,
    ) -> DataFrame:
        """Append `rows`, sorted across files if `order_by` is given, and return them as read back.

        `regroup` first rebalances the rows by partition to avoid small files. Disable it when all
        rows belong to a single partition.
        """
        if self._amendments:
            self.replace(self.read())
        written = self._write(rows, order_by, regroup)
        self._commit(self._folders, written, notes)
        return self.read_folders(written.values())

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[str] | None = None,
        notes: Mapping | None = None,
        regroup: bool = True,
        order_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the whole table or the given partitions with `rows`, even if `rows` is empty.

        `rows` may be derived from this table. The metadata in `notes` is committed atomically with
        the rows, so a job's recorded progress is always consistent with the data.
        """
        overwritten = set(self._folders if partitions is None else partitions)
        retained = {
            name: folders
            for name, folders in self._folders.items()
            if name not in overwritten
        }
        if retained and self._amendments:
            self.append(rows, notes, order_by, regroup)
        else:
            self._commit(retained, self._write(rows, order_by, regroup), notes)

    def amend(
        self, rows: DataFrame, keys: Sequence[str], notes: Mapping | None = None
    ) -> None:
        """Upsert `rows` into an unpartitioned table, replacing all existing rows for their keys.

        Customer and product keys have no locality, so a partition overwrite would touch every
        partition. Most upserts write a delta; the first, and periodically a later one, rewrites
        the table in key order instead.
        """
        if self.layout:
            raise ValueError(
                f"{self.root} is partitioned; replace its partitions instead"
            )
        if self._keys == list(keys) and len(self._amendments) < WRITES_BEFORE_MERGING:
            (folder,) = self._write(
                rows.sortWithinPartitions(*keys), (), False
            ).values()
            self._commit(self._folders, {}, notes, keys, [*self._amendments, folder])
            return
        if self.exists:
            rows = anti_join(self.read(), rows, keys).union(
                rows.select(self.schema.names)
            )
        self._commit({}, self._write(rows, keys, False), notes, keys, [])

    def superseded_folders(self) -> list[str]:
        """List folders this version does not reference: overwritten data and uncommitted writes."""
        referenced, data_dir, superseded = set(self.folders), self.root / "data", []
        referenced_write_dirs = {path.split("/")[0] for path in referenced}
        for write_dir in sorted(set(data_dir.children()) - referenced):
            if write_dir in referenced_write_dirs:
                partition_dirs = {
                    f"{write_dir}/{child}"
                    for child in (data_dir / write_dir).children()
                }
                superseded += sorted(partition_dirs - referenced)
            else:
                superseded.append(write_dir)
        return [f"{data_dir}/{folder}" for folder in superseded]

    def remove_own_superseded(self) -> None:
        """Delete only the `superseded_folders` written by the current process."""
        for folder in self.superseded_folders():
            if not _written_by_this_run.isdisjoint([folder, folder.rpartition("/")[0]]):
                HadoopPath(self.spark, folder).remove()

    def _amended(self, rows: DataFrame, condition: Column) -> DataFrame:
        if not self._amendments:
            return rows
        delta_dfs = [
            self.read_folders([folder])
            .filter(condition)
            .withColumn("_revision", lit(revision))
            for revision, folder in enumerate(self._amendments)
        ]
        changes_df = latest_df = reduce(DataFrame.union, delta_dfs)
        if len(delta_dfs) > 1:
            latest_df = get_latest_rows(changes_df, self._keys, "_revision")
        return anti_join(rows, changes_df, self._keys).union(
            latest_df.drop("_revision")
        )

    def _write(
        self, rows: DataFrame, order_by: Sequence[str], regroup: bool
    ) -> dict[str, str]:
        """Write `rows` to a new folder and return a mapping of partition name to data folder."""
        if not self.exists and set(self.root.children()) - {"data"}:
            raise FileExistsError(
                f"{self.root} holds files that are not a stored table"
            )
        self.schema = self.schema or rows.schema
        require_columns(rows.schema, self.schema, str(self.root))
        rows = rows.select(self.schema.names)
        partition_by = [_PARTITION] if self.layout else []
        if partition_by:
            rows = rows.withColumn(_PARTITION, expr(self.layout))
        if order_by:
            sort_cols = [*partition_by, *order_by]
            # The row hash acts as a salt, so a hot key can span several files.
            rows = rows.repartitionByRange(*sort_cols, xxhash64(*rows.columns))
            rows = rows.sortWithinPartitions(*sort_cols)
        elif partition_by and regroup:
            # Rebalancing coalesces small partitions into fewer files and splits large ones.
            rows = rows.hint("rebalance", _PARTITION)

        write_id = uuid.uuid4().hex
        folder = self.root / f"data/{write_id}"
        _written_by_this_run.add(str(folder))
        rows.write.partitionBy(*partition_by).parquet(str(folder))
        if not partition_by:
            return {_UNPARTITIONED: write_id}
        return {
            child.split("=", 1)[1]: f"{write_id}/{child}" for child in folder.children()
        }

    def _commit(
        self,
        kept: Mapping[str, list[str]],
        written: Mapping[str, str],
        notes: Mapping | None,
        keys: Sequence[str] = (),
        amendments: Sequence[str] = (),
    ) -> None:
        updated_partitions = {
            name: [*kept.get(name, ()), folder] for name, folder in written.items()
        }
        manifest = {
            "version": self.version + 1,
            "schema": self.schema.jsonValue(),
            "layout": self.layout,
            "notes": {**self.notes, **(notes or {})},
            "folders": {**kept, **updated_partitions},
            "keys": list(keys),
            "amendments": list(amendments),
        }
        temp_path = self.root / f"{_VERSIONS}/_{uuid.uuid4().hex}"
        temp_path.write_text(json.dumps(manifest))
        try:
            temp_path.rename(self._version_file(manifest["version"]))
        except FileExistsError as exc:
            raise ConcurrentModificationError(
                f"{self.root} changed while this job ran"
            ) from exc
        self._adopt(manifest)
        logger.info(
            "%s: version %d wrote %d partition(s)",
            self.root,
            self.version,
            len(written),
        )

    def _version_file(self, version: int) -> HadoopPath:
        return self.root / f"{_VERSIONS}/{version:010d}.json"

    def _adopt(self, manifest: Mapping) -> None:
        self.version = manifest["version"]
        self.schema = StructType.fromJson(manifest["schema"])
        self.layout = manifest["layout"]
        self.notes = manifest["notes"]
        self._folders = manifest["folders"]
        self._keys, self._amendments = manifest.get("keys", []), manifest.get(
            "amendments", []
        )


def open_existing(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> StoredTable:
    """Open the table at `location`. Unlike `StoredTable`, raise if it does not exist."""
    table = StoredTable(spark, location, schema)
    if not table.exists:
        raise FileNotFoundError(f"no stored table at {location}; create it first")
    return table


def store(rows: DataFrame, location: str, layout: str | None = None) -> DataFrame:
    """Create or overwrite the table at `location` with `rows` and return them as read back."""
    table = StoredTable(rows.sparkSession, location, layout=layout)
    table.replace(rows)
    return table.read()


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(null_cols).limit(0)
