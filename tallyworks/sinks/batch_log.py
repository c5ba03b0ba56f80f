"""An append-only Parquet table with exactly-once writes per batch ID."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.sinks.files import HadoopFileSystem
from tallyworks.sinks.writers import write_table
from tallyworks.sources.tables import inline_table


class BatchLog:
    """A table partitioned by batch ID, compatible with any Parquet reader."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        searched_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._searched_by = searched_by

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return the stored rows. Reusing a batch ID overwrites that batch."""
        batch_dir = posixpath.join(self._path, f"batch={batch_id}")
        return write_table(df, batch_dir, searched_by=self._searched_by)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        if not HadoopFileSystem(self._spark, self._path).exists(self._path):
            return inline_table(self._spark, [], self._schema)
        df = self._spark.read.schema(f"{self._schema}, batch bigint").parquet(
            self._path
        )
        return (df if before is None else df.filter(F.col("batch") < before)).drop(
            "batch"
        )
