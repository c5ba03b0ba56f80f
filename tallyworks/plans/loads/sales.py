"""Load the sales table and compact the small files created by daily appends."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.money import from_cents, sum_cents, to_cents
from tallyworks.session import run_concurrently
from tallyworks.sinks.balanced import DEFAULT_ROWS_PER_FILE
from tallyworks.sinks.compaction import compact
from tallyworks.sinks.loads import DEFAULT_BATCH_SIZE, DEFAULT_MODE, LOADED, Load
from tallyworks.sinks.workspace import new_workspace_path, output_path
from tallyworks.sources.tables import SCHEMAS, inline_table, table_path

SALES_SCHEMA = SCHEMAS["customer_sales"]


def compact_sales(
    spark: SparkSession, table: str, max_rows_per_file: int = DEFAULT_ROWS_PER_FILE
) -> DataFrame:
    """Compact monthly sales partitions and report the row count, total and file counts of each."""
    layout = compact(spark, table, SALES_SCHEMA, "month", max_rows_per_file)

    def summarize_partition(stats_before: Row) -> tuple:
        partition_path = posixpath.join(table, f"month={stats_before.month}")
        compacted = spark.read.schema(SALES_SCHEMA).parquet(partition_path)
        total = from_cents(sum_cents(to_cents("amount")))
        row_count, total = compacted.agg(F.count("*"), total).first()
        return (
            stats_before.month,
            row_count,
            total,
            stats_before.files,
            len(compacted.inputFiles()),
        )

    summaries = run_concurrently(spark, summarize_partition, layout.collect())
    schema = "month string, row_count bigint, total double, files_before bigint, files_after bigint"
    return inline_table(spark, summaries, schema)


def run_sales_loads(spark: SparkSession, loads: Sequence[Load]) -> DataFrame:
    """Run loads between catalog sales tables in order and return target metrics after each step.

    A rejected load changes nothing and does not stop the others. Its target's cached metrics are
    reused, if present, unless a load may have changed the table since it was last read.
    """
    results, metrics = [], {}
    for step, load in enumerate(loads, 1):
        outcome = load.attempt(spark)
        if outcome == LOADED:
            needed = metrics.keys() & {pending.target for pending in loads[step:]}
            metrics = {
                name: metrics[name]
                for name in needed
                if not load.may_change(spark, name)
            }
        if load.target not in metrics:
            metrics[load.target] = _read_table_metrics(spark, load.target)
        results.append(
            (step, load.source, load.target, load.mode, outcome, *metrics[load.target])
        )
    return inline_table(
        spark,
        results,
        "step int, source_table string, target_table string, mode string, outcome string, "
        "target_rows bigint, sales bigint, total double",
    )


def load_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    mode: str = DEFAULT_MODE,
) -> DataFrame:
    """Write sales to ``loaded_sales`` in append or overwrite mode and return the full table."""
    source = table_path(data_dir, "customer_sales")
    load = Load(
        source, output_path(spark, output_dir, "loaded_sales"), batch_size, mode
    )
    return load.run(spark, SALES_SCHEMA)


def sales_load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales load twice in the workspace; the default append mode duplicates every row."""
    output_dir = new_workspace_path(spark, "load-rehearsal")
    load_sales(spark, data_dir, output_dir)
    return load_sales(spark, data_dir, output_dir)


def _read_table_metrics(spark: SparkSession, table: str) -> tuple:
    """Return a table's row count, distinct sale count and total, or nulls if it does not exist."""
    if not spark.catalog.tableExists(table):
        return None, None, None
    total = F.zeroifnull(from_cents(sum_cents(to_cents("amount"))))
    return (
        spark.table(table).agg(F.count("*"), F.count_distinct("sale_id"), total).first()
    )
