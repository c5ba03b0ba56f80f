"""Start streaming queries with the settings shared by all streaming reports."""

import posixpath
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyworks.sinks.batch_log import BatchLog
from tallyworks.sinks.keyed import KeyedTable
from tallyworks.sinks.workspace import output_path
from tallyworks.sources.tables import table_path
from tallyworks.streaming.feeds import stream_table, read_file_stream

# State grows with key cardinality, so it is stored in RocksDB rather than on the heap, and each
# batch checkpoints only its changelog. Values set explicitly on the session take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Every micro-batch commits every state partition. When state is known to stay small, use a few
# partitions instead of the thousands of shuffle partitions configured on a large cluster.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def start(
    stream: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, int], object],
    *,
    mode: str = "append",
    every: str | None = None,
    small_state: bool = False,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``write_batch`` must be idempotent for a given batch ID.

    The query processes available data and stops, unless ``every`` is a trigger interval such as
    ``1 minute``. Session settings are overridden during startup, so do not plan queries on other
    threads at the same time.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", posixpath.join(output, "checkpoint"))
        .trigger(**trigger)
    )
    conf = stream.sparkSession.conf
    defaults = {
        key: value
        for key, value in STATE_DEFAULTS.items()
        if conf.get(key, None) is None
    }
    with _temporary_settings(
        stream.sparkSession, SMALL_STATE_SETTINGS if small_state else defaults
    ):
        return writer.start()


@dataclass(frozen=True)
class StreamingReport:
    """A streaming report's output directory name, input table, and functions to start and read it.

    ``columns`` lists the required input columns.
    """

    name: str
    table: str
    start: Callable[[DataFrame, str, str | None], StreamingQuery]
    result: Callable[[SparkSession, str], BatchLog | KeyedTable]
    columns: Sequence[str] = ("*",)

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        every: str | None,
    ) -> DataFrame:
        """Update the report and return it, or keep running at the trigger interval ``every``.

        With ``output_dir``, each run processes only the files added since the previous run.
        Otherwise, the whole table is replayed into the workspace.
        """
        if every and not output_dir:
            raise ValueError(
                "a report that keeps running needs an output_dir to resume from"
            )
        if output_dir:
            stream = read_file_stream(
                spark, table_path(data_dir, self.table), self.table
            )
        else:
            stream = stream_table(spark, data_dir, self.table, columns=self.columns)
        output = output_path(spark, output_dir, self.name)
        self.start(stream, output, every).awaitTermination()
        return self.result(spark, output).read()


@contextmanager
def kept_in_memory(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a micro-batch. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query retains the settings it started with."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
