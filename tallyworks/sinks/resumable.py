"""Incremental monthly loads that resume from the last checkpoint after an interruption.

A *batch* holds the rows of one arrival month that earlier batches have not loaded. It is read with
a range filter, written to ``load_month=<month>/load_part=<n>`` and then checkpointed in
``_finished``, which readers ignore. A month that was incomplete when loaded gets another batch later.
"""

import json
import posixpath
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import format_year_month
from tallyworks.sinks.files import HadoopFileSystem
from tallyworks.sinks.writers import write_table
from tallyworks.sources.tables import inline_table

MONTH, PART = "load_month", "load_part"


@dataclass(frozen=True, order=True)
class LoadBatch:
    """A batch within one month: its row count and inclusive ``earliest`` to ``latest`` range."""

    month: str
    part: int
    rows: int
    earliest: str
    latest: str


class ResumableLoad:
    """Loads ``rows`` into ``target``, partitioned by month of the non-null ``timestamp_col``."""

    def __init__(self, rows: DataFrame, timestamp_col: str, target: str) -> None:
        self._rows = rows
        self._arrival = timestamp_col
        self._target = target
        self._files = HadoopFileSystem(rows.sparkSession, target)
        self._finished = posixpath.join(target, "_finished")

    def finished_units(self) -> list[LoadBatch]:
        """Return the batches checkpointed as complete."""
        names = [
            name
            for name in self._files.names_in(self._finished)
            if name.endswith(".json")
        ]
        checkpoints = [
            self._files.read_text(posixpath.join(self._finished, name))
            for name in names
        ]
        return sorted(LoadBatch(**json.loads(checkpoint)) for checkpoint in checkpoints)

    def pending_units(self) -> list[LoadBatch]:
        """Return the batches not yet loaded, oldest first. There is at most one per month.

        Completed batches are never rewritten, so this raises ``ValueError`` if a month's source
        row count has changed within the time range already loaded.
        """
        completed = self.finished_units()
        watermarks = {batch.month: batch.latest for batch in completed}
        watermarks_df = inline_table(
            self._rows.sparkSession, watermarks.items(), "month string, upto string"
        )
        arrival_ts = F.col(self._arrival)
        new_arrival_ts = F.when(
            F.isnull("upto") | (arrival_ts > self._moment(F.col("upto"))), arrival_ts
        )
        bound_exprs = [
            agg_func(new_arrival_ts).cast("string") for agg_func in (F.min, F.max)
        ]
        stats_df = (
            self._rows.select(arrival_ts, format_year_month(arrival_ts).alias("month"))
            .join(F.broadcast(watermarks_df), "month", "left")
            .groupBy("month")
            .agg(F.count("*"), F.count(new_arrival_ts), *bound_exprs)
        )
        stats_by_month = dict.fromkeys(watermarks, (0, 0)) | {
            row[0]: row[1:] for row in stats_df.collect()
        }

        pending = []
        for month, (total_count, new_count, *bounds) in sorted(stats_by_month.items()):
            loaded_counts = [batch.rows for batch in completed if batch.month == month]
            if total_count - new_count != sum(loaded_counts):
                raise ValueError(
                    f"{sum(loaded_counts)} rows of {month} were loaded up to {watermarks[month]}, "
                    f"but the source now holds {total_count - new_count}"
                )
            if new_count:
                pending.append(LoadBatch(month, len(loaded_counts), new_count, *bounds))
        return pending

    def rows_of(self, batch: LoadBatch) -> DataFrame:
        """Return the source rows for a batch. The range filter is pushed down to the scan."""
        bounds = (
            self._moment(F.lit(bound)) for bound in (batch.earliest, batch.latest)
        )
        return self._rows.filter(F.col(self._arrival).between(*bounds))

    def run(
        self, confirm: Callable[[LoadBatch, list[LoadBatch]], bool] | None = None
    ) -> list[LoadBatch]:
        """Load the pending batches and return those that completed.

        ``confirm`` is called with each batch and the run's batch list, after the batch is written
        but before it is checkpointed. The run stops immediately unless it returns true.
        """
        self._files.make_folder(self._finished)
        pending = self.pending_units()
        for index, batch in enumerate(pending):
            batch_dir = posixpath.join(
                self._target, f"{MONTH}={batch.month}", f"{PART}={batch.part}"
            )
            write_table(self.rows_of(batch), batch_dir)
            if confirm and not confirm(batch, pending):
                return pending[:index]
            checkpoint_path = posixpath.join(
                self._finished, f"{batch.month}.{batch.part}.json"
            )
            self._files.publish_text(checkpoint_path, json.dumps(asdict(batch)))
        return pending

    def read(self) -> DataFrame:
        """Read the target table, including its month partition column."""
        schema = self._rows.withColumn(MONTH, format_year_month(self._arrival)).schema
        return (
            self._rows.sparkSession.read.schema(schema).parquet(self._target).drop(PART)
        )

    def _moment(self, timestamp_str: Column) -> Column:
        return timestamp_str.cast(self._rows.schema[self._arrival].dataType)
