"""Read and write relational databases over JDBC.

Executors transfer rows to and from the database in parallel. The Spark driver only issues short
set-based statements, and row data is never interpolated into the SQL.

Many databases cannot store NaN or infinity. Tables created here therefore pair each double column
with a text companion column, suffixed `NON_FINITE_SUFFIX`, for those values. Reads restore them.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Container, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, when
from pyspark.sql.types import StructType

from nextbuy.functions.scores import is_finite
from nextbuy.functions.times import TimeLike, as_time
from nextbuy.schemas import SCORE, TIME, SchemaError
from nextbuy.session import runs_in_one_process
from nextbuy.sources.dialects import dialect_of
from nextbuy.sources.scratch import materialize_and_measure, release

JDBC_CONF_PREFIX = "spark.nextbuy.jdbc."
WAREHOUSE_JDBC_CONF_PREFIX = "spark.nextbuy.warehouse.jdbc."
NON_FINITE_SUFFIX = "_non_finite"
MAX_LOAD_ATTEMPTS = 3

# (timestamp column, start, end) for a half-open range; None leaves that side unbounded.
TimeRangeFilter = tuple[str, TimeLike | None, TimeLike | None]

_IDENTIFIER_PATTERN = r"[A-Za-z][A-Za-z0-9_]*"
# Keys are first taken modulo a prime so that IDs with a fixed stride still partition evenly.
_PARTITION_PRIME = 1009
_UNKNOWN_OBJECT_SQLSTATE_CLASS = "42"
_DATABASE_DROPPED_SQLSTATE = "08006"

logger = logging.getLogger(__name__)


def validate_table_name(name: str) -> str:
    """Accept only `table` or `schema.table`, since table names are interpolated into SQL."""
    if not re.fullmatch(rf"{_IDENTIFIER_PATTERN}(\.{_IDENTIFIER_PATTERN})?", name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def generate_unique_name(base_name: str) -> str:
    """Return a table or index name with a random suffix to avoid collisions between jobs."""
    return f"{base_name}_{uuid.uuid4().hex[:12]}"


class Database:
    """JDBC client for a relational database.

    Args:
        url: The JDBC URL.
        options: Additional options for Spark's JDBC source, such as `user` and `password`.
        connections: Maximum number of concurrent connections per read or write.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.connections = connections
        self.dialect = dialect_of(url)
        self._url = url
        self._options = dict(options or {})

    @classmethod
    def from_settings(
        cls, spark: SparkSession, prefix: str = JDBC_CONF_PREFIX
    ) -> Database:
        """Create a client from the Spark config entries that start with `prefix`."""
        options = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if "url" not in options:
            raise ValueError(
                f"set {prefix}url to a database that every executor can reach"
            )
        url = options.pop("url")
        connections = int(options.pop("connections", 8))
        return cls(spark, url, options, connections)

    def read(
        self,
        table: str,
        schema: StructType,
        split_on: str | Sequence[str] = (),
        time_range: TimeRangeFilter | None = None,
    ) -> DataFrame:
        """Read a table, optionally pushing a `time_range` filter down to the database.

        The read is parallel if `split_on` names integer columns. Rows are partitioned across
        connections by key modulo rather than by range, so outlier IDs do not cause skew. Using
        two columns also avoids skew from a single hot key.
        """
        return self._read(validate_table_name(table), schema, split_on, time_range)

    def read_query(
        self, query: str, schema: StructType, split_on: str | Sequence[str] = ()
    ) -> DataFrame:
        """Read the result of a SELECT query. See `read` for how `split_on` partitions it."""
        return self._read(f"({query}) selected", schema, split_on, None)

    def write(self, df: DataFrame, table: str, mode: str = "append") -> None:
        """Append to or replace the rows of `table` in one transaction, creating it if needed."""
        self.write_together({table: df}, mode)

    def write_together(
        self, tables: Mapping[str, DataFrame], mode: str = "append"
    ) -> None:
        """Write multiple tables in a single transaction. See `write`."""
        if mode not in ("append", "replace"):
            raise ValueError(f"mode must be 'append' or 'replace', got {mode!r}")
        with ExitStack() as staging_stack, ExitStack() as rollback_stack:
            statements = []
            for table, df in tables.items():
                if not self.exists(table):
                    self._create(
                        table,
                        _split_non_finite_values(
                            df, _get_non_finite_columns(df.schema)
                        ).schema,
                    )
                    rollback_stack.callback(self.execute, f"DROP TABLE {table}")
                columns = self.quoted_columns(table)
                if missing := [
                    name for name in df.columns if name.lower() not in columns
                ]:
                    raise SchemaError(f"{table} has no column {', '.join(missing)}")
                df = _split_non_finite_values(
                    df, _get_non_finite_columns(df.schema, columns)
                )
                staging_table, column_exprs = staging_stack.enter_context(
                    self.staged(df)
                )
                insert_list, select_list = ", ".join(
                    map(columns.get, column_exprs)
                ), ", ".join(column_exprs.values())
                if mode == "replace":
                    statements.append(f"DELETE FROM {table}")
                select_sql = f"SELECT {select_list} FROM {staging_table} s"
                statements.append(f"INSERT INTO {table} ({insert_list}) {select_sql}")
            self.execute(*statements)
            rollback_stack.pop_all()

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[tuple[str, dict[str, str]]]:
        """Load `df` into a staging table that is dropped on exit.

        Spark commits each partition separately, so staging is needed to apply a parallel write in
        a single transaction. Yields the staging table name and a mapping from column name to SQL
        expression. The expressions assume that the table is aliased as `s`.
        """
        staging_table = generate_unique_name("staging")
        timestamp_cols = _get_timestamp_columns(df.schema)
        self._load(
            df.withColumns({name: col(name).cast("string") for name in timestamp_cols}),
            staging_table,
        )
        try:
            column_exprs = {
                name: f"s.{quoted}"
                for name, quoted in self.quoted_columns(staging_table).items()
            }
            yield staging_table, column_exprs | {
                c: self.dialect.text_as_time.format(column_exprs[c])
                for c in timestamp_cols
            }
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def execute(self, *statements: str) -> list[int]:
        """Run statements in one transaction and return their row counts; roll back on failure."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as cursor:
                    row_counts = [
                        cursor.executeUpdate(statement) for statement in statements
                    ]
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
        return row_counts

    def create_index(self, table: str, column: str) -> None:
        """Create a non-unique index on `column`."""
        quoted = self.quoted_columns(table)[column]
        self.execute(
            f"CREATE INDEX {generate_unique_name('lookup')} ON {table} ({quoted})"
        )

    def exists(self, table: str) -> bool:
        """Return whether the table exists. Raises if the database is unreachable."""
        try:
            self.quoted_columns(table)
        except Py4JJavaError as error:
            if _get_sql_state(error).startswith(_UNKNOWN_OBJECT_SQLSTATE_CLASS):
                return False
            raise
        return True

    def quoted_columns(self, table: str) -> dict[str, str]:
        """Map each lowercase column name to its quoted SQL identifier."""
        return self._describe(validate_table_name(table))

    def _describe(self, source: str) -> dict[str, str]:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as cursor:
            quote = connection.getMetaData().getIdentifierQuoteString()
            metadata = cursor.executeQuery(
                f"SELECT * FROM {source} WHERE 1 = 0"
            ).getMetaData()
            names = [
                metadata.getColumnLabel(index + 1)
                for index in range(metadata.getColumnCount())
            ]
        return {name.lower(): _quote_identifier(name, quote) for name in names}

    def _connect(self) -> closing[JavaObject]:
        jvm = self.spark._jvm
        if driver_class := self._options.get("driver"):
            # A JDBC driver from --jars is not visible to `DriverManager` until Spark registers it.
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(driver_class)
        properties = jvm.java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        return closing(jvm.java.sql.DriverManager.getConnection(self._url, properties))

    def _select(self, query: str, predicates: list[str] | None = None) -> DataFrame:
        options = {"fetchsize": "10000", **self._options}
        source = f"({query}) q"
        return self.spark.read.jdbc(
            self._url, source, predicates=predicates, properties=options
        )

    def _read(
        self,
        source: str,
        schema: StructType,
        split_on: str | Sequence[str],
        time_range: TimeRangeFilter | None,
    ) -> DataFrame:
        quoted = self._describe(source)
        timestamp_cols = _get_timestamp_columns(schema)
        if missing := [name for name in schema.names if name.lower() not in quoted]:
            raise SchemaError(f"{source} has no column {', '.join(missing)}")
        cast_template = f"{self.dialect.time_as_text} AS {{0}}"
        select_exprs = quoted | {
            name: cast_template.format(quoted[name]) for name in timestamp_cols
        }
        companion_cols = _get_non_finite_columns(schema, quoted)
        names = [*map(str.lower, schema.names), *companion_cols.values()]
        query = f"SELECT {', '.join(map(select_exprs.get, names))} FROM {source}"
        if time_range:
            query += f" WHERE {self._within(quoted[time_range[0]], *time_range[1:])}"

        partition_keys = [split_on] if isinstance(split_on, str) else split_on
        hash_expr = " + ".join(
            f"ABS(MOD(COALESCE({quoted[key]}, 0), {_PARTITION_PRIME}))"
            for key in partition_keys
        )
        predicates = [
            f"MOD({hash_expr}, {self.connections}) = {n}"
            for n in range(self.connections)
        ]
        typed_cols = [
            col(field.name).cast(field.dataType).alias(field.name) for field in schema
        ]
        restored_cols = {
            name: coalesce(name, col(companion).cast(SCORE))
            for name, companion in companion_cols.items()
        }
        return (
            self._select(query, predicates if partition_keys else None)
            .withColumns(restored_cols)
            .select(typed_cols)
        )

    def _within(self, column: str, start: TimeLike | None, end: TimeLike | None) -> str:
        conditions = [
            f"{column} {operator} "
            + self.dialect.text_as_time.format(f"'{as_time(bound)}'")
            for operator, bound in ((">=", start), ("<", end))
            if bound is not None
        ]
        return " AND ".join([f"{column} IS NOT NULL", *conditions])

    def _create(self, table: str, schema: StructType) -> None:
        with self._connect() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        column_defs = [
            f"{_quote_identifier(field.name, quote)} {self.dialect.column_type(field.dataType)}"
            for field in schema
        ]
        self.execute(
            f"CREATE TABLE {validate_table_name(table)} ({', '.join(column_defs)})"
        )

    def _load(self, df: DataFrame, new_table: str) -> None:
        """Create a table and load each row exactly once, dropping the table on failure.

        If an executor is lost after a task commits but before it reports success, Spark retries
        the task and duplicates its rows. A row count check detects this and restarts the load.
        """
        df, metrics = materialize_and_measure(
            df.repartition(self.connections), rows=count("*")
        )
        self._create(new_table, df.schema)
        try:
            for _ in range(MAX_LOAD_ATTEMPTS):
                self._insert(df, new_table, "append")
                if self._count(new_table) == metrics["rows"]:
                    return
                logger.warning("%s received rows twice; loading it again", new_table)
                self.execute(f"DELETE FROM {new_table}")
            raise RuntimeError(
                f"{new_table} got a wrong row count {MAX_LOAD_ATTEMPTS} times"
            )
        except BaseException:
            self.execute(f"DROP TABLE {new_table}")
            raise
        finally:
            release(df)

    def _insert(self, df: DataFrame, table: str, mode: str) -> None:
        options = {
            "batchsize": "10000",
            **self._options,
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(self._url, table, mode, options)

    def _count(self, table: str) -> int:
        return int(self._select(f"SELECT COUNT(*) AS total FROM {table}").first()[0])


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an in-memory Derby database for trial runs and tests, and drop it on exit.

    It runs inside the driver JVM without a server, so it requires local mode.
    """
    if not runs_in_one_process(spark):
        raise RuntimeError(
            "an embedded database is invisible to executors in other processes; "
            f"set {JDBC_CONF_PREFIX}url to a database that they can reach"
        )
    java = spark._jvm.java
    # Stop Derby from writing a log to the working directory; errors still surface as exceptions.
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{generate_unique_name('nextbuy')}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if _get_sql_state(error) != _DATABASE_DROPPED_SQLSTATE:
                raise


@contextmanager
def trial_tables(
    spark: SparkSession, stems: Sequence[str], prefix: str = JDBC_CONF_PREFIX
) -> Iterator[tuple[Database, dict[str, str]]]:
    """Yield a database and a unique table name for each stem, and drop those tables on exit.

    Uses the database in the Spark config, falling back to an embedded one if none is configured.
    """
    table_names = {stem: generate_unique_name(stem) for stem in stems}
    if spark.conf.get(f"{prefix}url", None) is None:
        with embedded_database(spark) as database:
            yield database, table_names
        return
    database = Database.from_settings(spark, prefix)
    try:
        yield database, table_names
    finally:
        for name in filter(database.exists, table_names.values()):
            database.execute(f"DROP TABLE {name}")


def _quote_identifier(name: str, quote: str) -> str:
    return quote + name.replace(quote, quote * 2) + quote


def _get_non_finite_columns(
    schema: StructType, existing_cols: Container[str] | None = None
) -> dict[str, str]:
    """Map double columns to their non-finite companions, limited to `existing_cols` if given."""
    companion_cols = {
        f.name: f.name.lower() + NON_FINITE_SUFFIX
        for f in schema
        if f.dataType == SCORE
    }
    return {
        name: companion
        for name, companion in companion_cols.items()
        if existing_cols is None or companion in existing_cols
    }


def _split_non_finite_values(
    df: DataFrame, companion_cols: Mapping[str, str]
) -> DataFrame:
    for name, companion in companion_cols.items():
        value, finite = col(name), is_finite(name)
        split_cols = {
            name: when(finite, value),
            companion: when(~finite, value.cast("string")),
        }
        df = df.withColumns(split_cols)
    return df


def _get_timestamp_columns(schema: StructType) -> list[str]:
    return [field.name.lower() for field in schema if field.dataType == TIME]


def _get_sql_state(error: Py4JJavaError) -> str:
    cause = error.java_exception
    return (cause.getSQLState() or "") if "getSQLState" in dir(cause) else ""
