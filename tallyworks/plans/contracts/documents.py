"""Ingest JSON contract documents and detect changes between versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import matching_labels, empty_string_array
from tallyworks.functions.strict_json import (
    array_tokens,
    integer_value,
    is_array,
    is_string,
    plain_value,
    string_value,
    with_object_tokens,
)
from tallyworks.operators.projection import ensure_parallelism, with_column_once
from tallyworks.operators.windows import with_previous_row
from tallyworks.plans.contracts.validation import SLA_NOT_POSITIVE
from tallyworks.sinks.workspace import materialize, output_path
from tallyworks.sinks.writers import write_with_quarantine
from tallyworks.sources.tables import read_table

FIELDS = ("name", "owner", "sla_hours", "columns")


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add ``accepted``, ``errors`` and, for accepted documents only, the four typed fields.

    A payload that is not a single, strictly valid JSON object is marked ``corrupt``. Otherwise
    each field has at most one error. Non-string elements of ``columns`` are kept as raw JSON, and
    ``column_is_text`` flags which elements were strings.
    """
    tokens = F.col("tokens")
    typed_fields = {
        "name": string_value(tokens["name"]),
        "owner": string_value(tokens["owner"]),
        "sla_hours": F.col("sla"),
        "columns": F.transform("entries", plain_value),
        "column_is_text": F.transform("entries", is_string),
    }
    violations = {}
    for field in FIELDS:
        token = tokens[field]
        has_wrong_type = (
            ~is_array(token) if field == "columns" else typed_fields[field].isNull()
        )
        violations[f"{field} required"] = token.isNull()
        violations[f"{field} wrong type"] = token.isNotNull() & has_wrong_type
        if field == "sla_hours":
            violations[SLA_NOT_POSITIVE] = typed_fields[field] <= 0
    errors = F.when(tokens.isNull(), F.lit(["corrupt"])).otherwise(
        matching_labels(violations)
    )

    is_accepted = F.size("errors") == 0
    return (
        with_object_tokens(documents, "payload", FIELDS, "tokens")
        .transform(with_column_once, "sla", integer_value(tokens["sla_hours"]))
        .withColumn("entries", array_tokens(tokens["columns"]))
        .withColumn("errors", errors)
        .select(
            *documents.columns,
            is_accepted.alias("accepted"),
            "errors",
            *[
                F.when(is_accepted, value).alias(field)
                for field, value in typed_fields.items()
            ],
        )
    )


def ingest_documents(documents: DataFrame, path: str) -> DataFrame:
    """Write accepted contracts as typed rows and quarantine the rest with their raw payload."""
    parsed_df = parse_documents(documents)
    output_df = parsed_df.withColumn(
        "payload", F.when(~F.col("accepted"), F.col("payload"))
    )
    return write_with_quarantine(output_df, path).select(
        "document_id",
        "accepted",
        "errors",
        "name",
        "owner",
        "sla_hours",
        F.array_size("columns").alias("column_count"),
    )


def compare_versions(documents: DataFrame) -> DataFrame:
    """Compare each accepted version with the previous one, reporting column and SLA changes.

    A version is ``breaking`` if it drops a column or relaxes the SLA. Contracts with many
    versions are distributed across tasks to avoid skew.
    """
    names = F.zip_with(
        "column_is_text", "columns", lambda is_text, entry: F.when(is_text, entry)
    )
    column_set = F.sort_array(F.array_distinct(F.array_compact(names))).alias("columns")
    accepted_df = parse_documents(documents).filter("accepted")
    versions_df = accepted_df.select(
        "document_id", "ingested_at", "name", "sla_hours", column_set
    )
    lagged_df = with_previous_row(
        materialize(versions_df, "contract-versions"),
        ["sla_hours", "columns"],
        within=["name"],
        order_by=["ingested_at", "document_id"],
    )
    removed_cols = F.coalesce(
        F.array_except("previous.columns", "columns"), empty_string_array()
    )
    is_sla_relaxed = F.col("sla_hours") > F.col("previous.sla_hours")
    return lagged_df.select(
        "document_id",
        "name",
        F.col("position").alias("version"),
        "sla_hours",
        F.col("previous.sla_hours").alias("prev_sla_hours"),
        F.coalesce(
            F.array_except("columns", "previous.columns"), empty_string_array()
        ).alias("added"),
        removed_cols.alias("removed"),
        ((F.size(removed_cols) > 0) | is_sla_relaxed.eqNullSafe(True)).alias(
            "breaking"
        ),
    )


def contract_json_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all documents, returning parsed values if accepted or errors if quarantined."""
    documents = _read_documents(spark, data_dir)
    return ingest_documents(
        documents, output_path(spark, output_dir, "contract_intake")
    )


def contract_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes in each accepted contract version and flag breaking changes."""
    return compare_versions(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "contract_documents"), "document_id"
    )
