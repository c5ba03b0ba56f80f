"""Classify engineer seniority by pipelines managed, and aggregate workload by domain."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.bands import Bands
from tallyworks.sinks.workspace import output_path
from tallyworks.sinks.writers import write_tables
from tallyworks.sources.tables import ROW_ID, read_table

# Seniority bands by number of pipelines managed, and the supported job environments.
SENIORITY = Bands(labels=("Junior", "Mid", "Senior"), bounds=(150, 250), inclusive=True)
ENVIRONMENTS = ("dev", "prod")
WORKLOAD_COLUMN = "pipelines_managed"


def grade(engineers: DataFrame, seniority: Bands = SENIORITY) -> DataFrame:
    """Add ``seniority`` and ``domain_upper``, and sort by workload descending.

    The remaining columns, including ``ROW_ID`` if present, act as tie-breakers so that a skewed
    workload value or a heavily duplicated row is split across tasks.
    """
    tie_breakers = [name for name in engineers.columns if name != WORKLOAD_COLUMN]
    new_cols = {
        "seniority": seniority.grade(WORKLOAD_COLUMN),
        "domain_upper": F.upper("domain"),
    }
    return (
        engineers.orderBy(F.desc(WORKLOAD_COLUMN), *tie_breakers)
        .drop(ROW_ID)
        .withColumns(new_cols)
    )


def summarize_domains(engineers: DataFrame) -> DataFrame:
    """Compute headcount and total and mean workload per domain, without normalizing its name."""
    return engineers.groupBy("domain").agg(
        F.count("*").alias("engineers"),
        F.sum(WORKLOAD_COLUMN).alias("total_pipelines"),
        F.mean(WORKLOAD_COLUMN).alias("avg_pipelines"),
    )


def engineer_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each engineer as Junior, Mid or Senior, sorted by workload descending."""
    return grade(read_table(spark, data_dir, "engineers", row_ids=True))


def domain_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engineer and pipeline counts per domain, sorted by workload descending."""
    return _sort_by_workload_desc(
        summarize_domains(read_table(spark, data_dir, "engineers"))
    )


def engineer_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    environment: str = "dev",
) -> DataFrame:
    """Write the seniority roster and domain summary for an environment, and return the summary.

    Overwrites ``roster`` and ``domains`` in ``engineer_reports/<environment>``.
    """
    if environment not in ENVIRONMENTS:
        raise ValueError(
            f"environment must be one of {ENVIRONMENTS}, not {environment!r}"
        )
    engineers = read_table(spark, data_dir, "engineers", row_ids=True)
    tables = {"roster": grade(engineers), "domains": summarize_domains(engineers)}
    path = posixpath.join(
        output_path(spark, output_dir, "engineer_reports"), environment
    )
    return _sort_by_workload_desc(write_tables(tables, path)["domains"])


def _sort_by_workload_desc(domains: DataFrame) -> DataFrame:
    return domains.orderBy(F.desc("total_pipelines"), "domain")
