"""Copy a source table to a target without transformation, limiting the rows per file."""

import json
import posixpath
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tallyworks.sinks.files import HadoopFileSystem, paths_overlap

DEFAULT_BATCH_SIZE = 10_000
DEFAULT_MODE = "append"
MODES = ("append", "overwrite")
LOADED = "loaded"
MISSING_SOURCE = "missing_source"
SAME_TABLE = "same_table"

_TABLE_NAME_PATTERN = re.compile(r"\w+\.(?!parquet\Z)\w+", re.ASCII)


class LoadRejectedError(ValueError):
    """Raised when a load fails validation before starting. ``outcome`` holds the reason code."""

    def __init__(self, outcome: str, reason: str) -> None:
        super().__init__(reason)
        self.outcome = outcome


@dataclass(frozen=True)
class Load:
    """A table-to-table load that writes at most ``batch_size`` rows per file.

    The source and target are each either a catalog table (``layer.name``) or a Parquet path. A
    missing catalog target is created in ``<storage>/<layer>/<name>`` or in the warehouse.
    """

    source: str
    target: str
    batch_size: int = DEFAULT_BATCH_SIZE
    mode: str = DEFAULT_MODE
    storage: str | None = None

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError(f"batch_size must be at least 1, not {self.batch_size}")
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {self.mode!r}")

    def run(
        self,
        spark: SparkSession,
        schema: str | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Copy the source, optionally filtered by ``where``, and return the full target table.

        The copy needs no shuffle. The load is rejected before any write if the source is missing
        or overlaps the target, since an overwrite would delete the rows it is about to read.
        """
        self._vet(spark)
        if _is_catalog_table(self.source):
            df = spark.table(_quote_table_name(self.source))
        else:
            df = (spark.read.schema(schema) if schema else spark.read).parquet(
                self.source
            )
        if where is not None:
            df = df.filter(where)
        if _is_catalog_table(self.target):
            return self._insert(df)
        df.write.option("maxRecordsPerFile", self.batch_size).parquet(
            self.target, self.mode
        )
        return spark.read.schema(df.schema).parquet(self.target)

    def attempt(self, spark: SparkSession) -> str:
        """Run the load and return its outcome, catching rejections so other loads can continue."""
        try:
            self.run(spark)
        except LoadRejectedError as error:
            return error.outcome
        return LOADED

    def may_change(self, spark: SparkSession, table: str) -> bool:
        """Return whether the load may affect ``table``: it overlaps the target or is a view."""
        target_path, table_path = (
            self._location(spark, name) for name in (self.target, table)
        )
        return not (target_path and table_path) or paths_overlap(
            spark, target_path, table_path
        )

    def _vet(self, spark: SparkSession) -> None:
        source, target = self.source, self.target
        if not _table_exists(spark, source):
            raise LoadRejectedError(
                MISSING_SOURCE, f"the source {source} does not exist"
            )
        source_path, target_path = (
            self._location(spark, name) for name in (source, target)
        )
        if (
            source.lower() == target.lower()
            or source_path
            and target_path
            and paths_overlap(spark, source_path, target_path)
        ):
            raise LoadRejectedError(
                SAME_TABLE, f"target {target} overlaps its source {source}"
            )

    def _location(self, spark: SparkSession, table: str) -> str | None:
        """Resolve a table's current or planned path, or None for a view or new warehouse table."""
        if not _is_catalog_table(table):
            return table
        if not _table_exists(spark, table):
            return self.storage and posixpath.join(self.storage, *table.split("."))
        metadata_df = spark.sql(
            f"DESCRIBE TABLE EXTENDED {_quote_table_name(table)} AS JSON"
        )
        return json.loads(metadata_df.first().json_metadata).get("location")

    def _insert(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        target = _quote_table_name(self.target)
        if not _table_exists(spark, self.target):
            database = target.partition(".")[0]
            path = self._location(spark, self.target)
            location_clause = "LOCATION :folder" if path else ""
            sql_args = {"folder": posixpath.dirname(path)} if path else None
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} {location_clause}", sql_args
            )
            spark.catalog.createTable(target, path, "parquet", df.schema)
        insert_mode = "OVERWRITE" if self.mode == "overwrite" else "INTO"
        options = f"WITH (maxRecordsPerFile = {self.batch_size}, partitionOverwriteMode = 'static')"
        statement = (
            f"INSERT {insert_mode} {target} {options} BY NAME SELECT * FROM {{rows}}"
        )
        spark.sql(statement, rows=df)
        return spark.table(target)


def _is_catalog_table(table: str) -> bool:
    return bool(_TABLE_NAME_PATTERN.fullmatch(table))


def _quote_table_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _table_exists(spark: SparkSession, table: str) -> bool:
    if _is_catalog_table(table):
        return spark.catalog.tableExists(_quote_table_name(table))
    return HadoopFileSystem(spark, table).exists(table)
