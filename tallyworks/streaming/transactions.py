"""Streaming reports on the transaction feed."""

import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.dates import ingestion_date
from tallyworks.operators.joins import build_key_filter
from tallyworks.operators.quality import QualityRule, check_groups
from tallyworks.operators.records import find_new_records
from tallyworks.plans.quality.transactions import daily_rules
from tallyworks.plans.transactions.enrichment import enrich
from tallyworks.plans.transactions.scoring import RECORD_COLUMNS
from tallyworks.plans.transactions.tiers import tier_counts
from tallyworks.sinks.batch_log import BatchLog
from tallyworks.sinks.keyed import KeyedTable
from tallyworks.streaming.runner import StreamingReport, kept_in_memory, start

SOURCE_TABLE = "raw_transactions"
RECORD_SCHEMA = (
    "transaction_id bigint, customer_id bigint, amount double, status string, "
    "transaction_date string, channel string"
)
ENRICHED_SCHEMA = f"{RECORD_SCHEMA}, tier string, risk_score double, channel_norm string, row_key string"
# `score_sum` is exact, so the mean does not drift from batch to batch.
SUMMARY_SCHEMA = "tier string, avg_risk_score double, txns bigint, channels bigint, score_sum decimal(38, 6)"
CHECKS_SCHEMA = (
    "ingest_day date, rule_name string, passed boolean, value double, threshold double, "
    "row_count bigint"
)


def enriched_table(spark: SparkSession, output: str) -> BatchLog:
    """Return the append-only sink for :func:`start_enrichment`."""
    return BatchLog(spark, posixpath.join(output, "enriched"), ENRICHED_SCHEMA)


def records_table(spark: SparkSession, output: str) -> BatchLog:
    """Return the append-only sink for :func:`start_deduplication`."""
    return BatchLog(
        spark, posixpath.join(output, "records"), RECORD_SCHEMA, ["transaction_id"]
    )


def summary_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the sink for :func:`start_tier_summary`."""
    return KeyedTable(spark, posixpath.join(output, "tiers"), SUMMARY_SCHEMA, ["tier"])


def channels_table(spark: SparkSession, output: str) -> BatchLog:
    """Return the table of distinct channels per tier used by :func:`start_tier_summary`."""
    schema = "tier string, channel_norm string"
    return BatchLog(spark, posixpath.join(output, "channels"), schema, ["channel_norm"])


def checks_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the sink for :func:`start_quality_monitor`."""
    path = posixpath.join(output, "checks")
    return KeyedTable(spark, path, CHECKS_SCHEMA, ["ingest_day", "rule_name"])


def start_enrichment(
    transactions: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Enrich completed transactions with the base rules and append them. The query is stateless."""
    sink = enriched_table(transactions.sparkSession, output)
    return start(enrich(transactions), output, sink.append, every=every)


def start_deduplication(
    transactions: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the stream, appending only the first occurrence of each record.

    Records are checked against the sink because, with no watermark, a state store would duplicate
    the whole table. Files are sorted by ID, so each batch reads only the relevant ID ranges.
    """
    sink = records_table(transactions.sparkSession, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        filter_by_id = build_key_filter(batch_df.select("transaction_id"), exact=False)
        new_records = find_new_records(
            batch_df, filter_by_id(sink.read(before=batch_id))
        )
        sink.append(new_records, batch_id)

    return start(transactions.select(*RECORD_COLUMNS), output, write_batch, every=every)


def start_tier_summary(
    transactions: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Update the tier summary incrementally.

    Each batch adds its sums to the stored totals. A separate table tracks the distinct normalised
    channels per tier; each batch looks up its channels there and counts only the new ones.
    """
    spark = transactions.sparkSession
    sink = summary_table(spark, output)
    channel_log = channels_table(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with kept_in_memory(tier_counts(batch_df)) as counts:
            channels = counts.select("tier", "channel_norm").dropna()
            filter_by_channel = build_key_filter(
                channels.select("channel_norm"), exact=False
            )
            existing = filter_by_channel(channel_log.read(before=batch_id))
            new_channels = channel_log.append(
                find_new_records(channels, existing), batch_id
            )
            sink.upsert(
                update_summary(sink.read(before=batch_id), counts, new_channels),
                batch_id,
            )

    return start(
        transactions.select("amount", "status", "channel"),
        output,
        write_batch,
        every=every,
    )


def update_summary(
    summary: DataFrame, counts: DataFrame, new_channels: DataFrame
) -> DataFrame:
    """Merge a batch's counts and new channels into the tier summary."""
    score_sum = F.col("risk_score").cast("decimal(9, 6)") * F.col("count")
    dfs = [
        summary,
        counts.select(
            "tier", F.col("count").alias("txns"), score_sum.alias("score_sum")
        ),
        new_channels.select("tier", F.lit(1).alias("channels")),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("txns", "channels", "score_sum")
    ]
    mean = F.col("score_sum").cast("decimal(22, 6)") / F.col("txns")
    return (
        combined.groupBy("tier")
        .agg(*sums)
        .withColumn("avg_risk_score", mean.cast("double"))
    )


def start_quality_monitor(
    transactions: DataFrame,
    output: str,
    every: str | None = None,
    rules: Sequence[QualityRule] | None = None,
) -> StreamingQuery:
    """Maintain data quality results per ingestion date, updating only the dates in each batch."""
    sink = checks_table(transactions.sparkSession, output)
    with_ingest_day = transactions.withColumn("ingest_day", ingestion_date())
    results = check_groups(with_ingest_day, rules or daily_rules(), ["ingest_day"])
    return start(
        results, output, sink.upsert, mode="update", every=every, small_state=True
    )


def stream_enrich_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enrich completed transactions as they arrive and append each exactly once."""
    report = StreamingReport(
        "live_enrichment",
        SOURCE_TABLE,
        start_enrichment,
        enriched_table,
        RECORD_COLUMNS,
    )
    return report.run(spark, data_dir, output_dir, every)


def stream_distinct_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate transaction records, regardless of how late duplicates arrive."""
    report = StreamingReport(
        "live_records", SOURCE_TABLE, start_deduplication, records_table, RECORD_COLUMNS
    )
    return report.run(spark, data_dir, output_dir, every)


def stream_tier_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the tier summary, with exact distinct channel counts, as transactions arrive."""
    columns = ("amount", "status", "channel")
    report = StreamingReport(
        "live_tier_summary", SOURCE_TABLE, start_tier_summary, summary_table, columns
    )
    return report.run(spark, data_dir, output_dir, every).drop("score_sum")


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor three data quality rules per ingestion date to show when the feed degraded."""
    columns = ("customer_id", "amount", "status", "ingested_at")
    report = StreamingReport(
        "live_quality", SOURCE_TABLE, start_quality_monitor, checks_table, columns
    )
    return report.run(spark, data_dir, output_dir, every)
