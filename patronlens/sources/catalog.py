"""Resolve logical table names to files, catalog tables or connectors, and validate their schemas."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from patronlens.errors import SourceError
from patronlens.files import Location
from patronlens.session import run_concurrently
from patronlens.sinks.table import StoredTable
from patronlens.sources.relational import query_aggregates, read_partitioned_table
from patronlens.sources.schemas import KEY, SCHEMAS, TIME

FILE_FORMATS = ("parquet", "orc")

_GLOB_METACHARACTERS = re.compile(r"[*?\[\]{}\\]")

# Source types that can be cast unambiguously to each declared type.
ACCEPTED_TYPES = {
    KEY: (IntegralType, StringType),
    TIME: (TimestampNTZType, TimestampType, DateType),
    "string": (AtomicType,),
    "boolean": (BooleanType,),
    "bigint": (IntegralType,),
    "double": (NumericType,),
}


@dataclass(frozen=True)
class Warehouse:
    """Location, format and reader options of the source tables.

    Attributes:
        location: base directory for file formats; otherwise the table name prefix.
        format: ``parquet``, ``orc``, ``stored`` (tables written by this library), ``table`` (the
            session catalog), ``jdbc``, or the name of any installed connector that loads a table by name.
        tables: mapping from logical to physical table name, for tables where the two differ.
        options: reader options for all tables, such as a JDBC ``url``.
        table_options: additional reader options by logical table name, such as a JDBC table's
            ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``. By default, a JDBC
            read is partitioned on ``id`` if it is an integer column, using its minimum and maximum as
            bounds, over eight connections.
        files_per_batch: maximum number of files a stream reads from one table per micro-batch.
    """

    location: str
    format: str = "parquet"
    tables: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_options: Mapping[str, Mapping[str, object]] = field(
        default_factory=dict, repr=False
    )
    files_per_batch: int = 10_000

    def address(self, table: str) -> str:
        """Resolve a logical table name to its path or qualified name."""
        if self.format in FILE_FORMATS:
            return f"{self.location.rstrip('/')}/{self.tables.get(table, f'{table}.{self.format}')}"
        separator = "/" if self.format == "stored" else "."
        return f"{self.location}{separator}{self.tables.get(table, table)}"

    def options_of(self, table: str) -> dict[str, object]:
        return {**self.options, **self.table_options.get(table, {})}


Source = str | Warehouse


class Catalog:
    """Source tables for one run. Each is opened once, so every step sees the same files."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.warehouse = (
            source if isinstance(source, Warehouse) else Warehouse(str(source))
        )
        self._opened: dict[str, DataFrame] = {}
        self._listed: dict[str, dict[str, int]] = {}

    def open(self, tables: Iterable[str]) -> None:
        """Open tables concurrently, since each blocks on a file listing and a schema lookup."""
        run_concurrently(self.spark, *[partial(self._open, table) for table in tables])

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns (by default, all declared ones), cast to their declared types."""
        return self._conform(table, self._open(table), columns)

    def read_whole(self, table: str) -> DataFrame:
        """Read all declared columns of a table, followed by any undeclared ones."""
        source_df = self._open(table)
        extra_columns = [
            name for name in source_df.columns if name.lower() not in SCHEMAS[table]
        ]
        return self._conform(table, source_df, (), extra_columns)

    def count(self, table: str) -> int:
        """Return a table's row count, pushing the count down to the database for JDBC sources."""
        if self.warehouse.format != "jdbc":
            return self._open(table).count()
        (row_count,) = query_aggregates(
            self.spark,
            self.warehouse.address(table),
            self.warehouse.options_of(table),
            "COUNT(*)",
        )
        return int(row_count)

    def files(self, table: str) -> dict[str, int] | None:
        """Return a table's file sizes by path, or None if the source is not a plain file format."""
        if self.warehouse.format not in FILE_FORMATS:
            return None
        if table not in self._listed:
            self._open(table)
            reader = self.spark.read.options(**self.warehouse.options_of(table))
            files_df = reader.load(self.warehouse.address(table), "binaryFile")
            self._listed[table] = dict(files_df.select("path", "length").collect())
        return self._listed[table]

    def read_files(
        self, table: str, files: Iterable[str], columns: Iterable[str]
    ) -> DataFrame:
        """Like ``read``, but read only the given ``files`` of the table."""
        reader = self.spark.read.options(**self.warehouse.options_of(table)).schema(
            self._open(table).schema
        )
        table_location = Location(self.spark, self.warehouse.address(table))
        if table_location.exists() and not table_location.is_file():
            # Subdirectory names may encode partition column values.
            reader = reader.option("basePath", table_location.path)
        paths = [_GLOB_METACHARACTERS.sub(r"\\\g<0>", file) for file in files]
        return self._conform(table, reader.load(paths, self.warehouse.format), columns)

    def stream(self, table: str, *columns: str) -> DataFrame:
        """Like ``read``, but return a stream of both existing and newly appended rows."""
        warehouse = self.warehouse
        source_schema = self._open(table).schema
        address = warehouse.address(table)
        # By default Spark ignores files more than a week older than the newest one it has seen.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=warehouse.files_per_batch, maxFileAge="36500d"
        )
        reader = reader.options(**warehouse.options_of(table))
        if warehouse.format == "table":
            return self._conform(table, reader.table(address), columns)
        if warehouse.format in FILE_FORMATS:
            reader = reader.schema(source_schema)
            if Location(self.spark, address).is_file():
                # File streams accept only directories and globs, so express the file path as a glob.
                address = f"{address[:-1]}[{address[-1]}]"
        return self._conform(
            table, reader.format(warehouse.format).load(address), columns
        )

    def _open(self, table: str) -> DataFrame:
        if table not in self._opened:
            address = self.warehouse.address(table)
            try:
                self._opened[table] = self._load(
                    address, self.warehouse.options_of(table)
                )
            except (PySparkException, Py4JJavaError) as error:
                raise SourceError(
                    table, f"cannot be read from {address} ({_get_error_type(error)})"
                ) from error
        return self._opened[table]

    def _load(self, address: str, options: Mapping[str, object]) -> DataFrame:
        if self.warehouse.format == "stored":
            return StoredTable(self.spark, address).read()
        if self.warehouse.format == "jdbc":
            return read_partitioned_table(self.spark, address, options)
        reader = self.spark.read.options(**options)
        if self.warehouse.format == "table":
            return reader.table(address)
        return reader.format(self.warehouse.format).load(address)

    def _conform(
        self,
        table: str,
        df: DataFrame,
        columns: Iterable[str],
        extra_columns: Iterable[str] = (),
    ) -> DataFrame:
        source_types = {column.name.lower(): column.dataType for column in df.schema}
        select_exprs = []
        for name in columns or SCHEMAS[table]:
            declared_type = SCHEMAS[table][name]
            source_type = source_types.get(name)
            if source_type is None:
                raise SourceError(table, f"lacks column '{name}'")
            if not isinstance(source_type, (*ACCEPTED_TYPES[declared_type], NullType)):
                raise SourceError(
                    table,
                    f"has column '{name}' as {source_type.simpleString()}, not {declared_type}",
                )
            select_exprs.append(
                f"{_build_cast_expr(name, source_type, declared_type)} AS `{name}`"
            )
        return df.selectExpr(*select_exprs, *[f"`{name}`" for name in extra_columns])


def _get_error_type(error: PySparkException | Py4JJavaError) -> str:
    """Return the error condition or class name, omitting the message as it may contain a connection string."""
    if isinstance(error, Py4JJavaError):
        return error.java_exception.getClass().getSimpleName()
    return error.getCondition() or type(error).__name__


def _build_cast_expr(name: str, source_type: DataType, declared_type: str) -> str:
    expr = f"`{name}`"
    if declared_type == KEY:
        declared_type = "string" if isinstance(source_type, StringType) else "bigint"
    if isinstance(source_type, TimestampType):
        # In a UTC session this constant-folds to the column itself, so date filters are still pushed down.
        expr = f"if(current_timezone() = 'UTC', {expr}, to_utc_timestamp({expr}, current_timezone()))"
    return f"CAST({expr} AS {declared_type})"
