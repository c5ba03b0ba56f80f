"""Streaming registry of the latest accepted version of each contract."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.plans.contracts.documents import parse_documents
from tallyworks.sinks.batch_log import BatchLog
from tallyworks.sinks.keyed import KeyedTable
from tallyworks.sources.tables import SCHEMAS
from tallyworks.streaming.runner import StreamingReport, kept_in_memory, start

# `ingested_at` is stored so that a late-arriving older document does not replace a newer one.
REGISTRY_SCHEMA = (
    "name string, document_id bigint, owner string, sla_hours int, column_count int, "
    "versions bigint, ingested_at timestamp_ntz"
)
QUARANTINE_SCHEMA = f"{SCHEMAS['contract_documents']}, errors array<string>"


def registry_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table holding the latest version of each contract, keyed by name."""
    return KeyedTable(
        spark, posixpath.join(output, "registry"), REGISTRY_SCHEMA, ["name"]
    )


def quarantine_table(spark: SparkSession, output: str) -> BatchLog:
    """Return the table of rejected documents, with their raw payloads and validation errors."""
    return BatchLog(spark, posixpath.join(output, "quarantine"), QUARANTINE_SCHEMA)


def update_registry(entries: DataFrame, accepted: DataFrame) -> DataFrame:
    """Merge accepted documents into the entries, keeping the latest and counting all versions."""
    candidates = accepted.withColumns(
        {"column_count": F.size("columns"), "versions": F.lit(1)}
    ).select(*entries.columns)
    version = F.struct(
        "ingested_at", "document_id", "owner", "sla_hours", "column_count"
    )
    return (
        entries.union(candidates)
        .groupBy("name")
        .agg(F.max(version).alias("current"), F.sum("versions").alias("versions"))
        .select("name", "current.*", "versions")
    )


def start_registry(
    documents: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Validate incoming documents, quarantine invalid ones and upsert the rest to the registry."""
    registry = registry_table(documents.sparkSession, output)
    quarantine = quarantine_table(documents.sparkSession, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with kept_in_memory(batch_df):
            rejected = batch_df.filter(~F.col("accepted"))
            quarantine.append(rejected.select(*documents.columns, "errors"), batch_id)
            accepted = batch_df.filter("accepted")
            entries = registry.read(before=batch_id, matching=accepted.select("name"))
            registry.upsert(update_registry(entries, accepted), batch_id)

    return start(parse_documents(documents), output, write_batch, every=every)


def stream_contract_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate JSON contracts as they arrive and keep the latest accepted version of each."""
    report = StreamingReport(
        "live_contracts", "contract_documents", start_registry, registry_table
    )
    return report.run(spark, data_dir, output_dir, every).drop("ingested_at")
