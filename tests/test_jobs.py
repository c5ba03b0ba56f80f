"""Tests for job outputs, their paths, and overwrite behaviour on rerun."""

import logging

import pytest
from pyspark.sql import DataFrameWriter

from tallyworks.operators.python_rules import RowRule
from tallyworks.plans.catalog.job import catalog_publish_job
from tallyworks.plans.contracts.documents import contract_json_intake
from tallyworks.plans.engineers.roster import engineer_report_job, engineer_seniority
from tallyworks.plans.inspection import log_input
from tallyworks.plans.sales.job import sales_report_job
from tallyworks.plans.sales.vip import vip_sales_split
from tallyworks.plans.transactions.job import transaction_report_job
from tallyworks.plans.transactions.layers import transactions_raw_to_gold
from tallyworks.registry import expected_sql, find_queries
from tallyworks.sources.tables import read_sales, read_table, read_transactions
from tests.support import (
    assert_matches_sql,
    to_multiset,
    count_rows_per_file,
    physical_plan,
    values,
)

QUERIES = find_queries()


@pytest.fixture
def rerun(spark, small_dir, awkward_dir, tmp_path):
    """Provide a helper that runs a job on small, then edge-case data and returns an output reader."""

    def run_twice(job):
        job(spark, small_dir, str(tmp_path))
        assert_matches_sql(
            job(spark, awkward_dir, str(tmp_path)), awkward_dir, expected_sql(job)
        )
        return lambda path: spark.read.parquet(f"{tmp_path}/{path}")

    return run_twice


def test_transaction_job_writes_output_for_every_rule_set(rerun, awkward_dir):
    read_output = rerun(transaction_report_job)
    for folder, query_name in {
        "enriched_base": "enrich_transactions",
        "enriched_row": "enrich_by_row_rules",
        "enriched_batch": "enrich_by_batch_rules",
        "flagged": "flag_high_revenue",
        "summary": "transaction_report_job",
    }.items():
        result = read_output(f"transaction_reports/{folder}")
        assert_matches_sql(result, awkward_dir, expected_sql(QUERIES[query_name]))


def test_custom_rule_overrides_only_matching_default(spark, awkward_dir, tmp_path):
    rule = RowRule("tier", lambda status: status.upper(), ("status",))
    summary = transaction_report_job(
        spark, awkward_dir, str(tmp_path), row_rules=[rule]
    )
    assert values(summary.filter("rule_set = 'row'"), "tier") == ["COMPLETED"]
    stored = spark.read.parquet(f"{tmp_path}/transaction_reports/enriched_row")
    default_result = QUERIES["enrich_by_row_rules"](spark, awkward_dir)
    assert to_multiset(stored.drop("tier")) == to_multiset(default_result.drop("tier"))


@pytest.mark.parametrize(
    ("job", "settings", "feed"),
    [
        (sales_report_job, {"scans": "shared"}, "customer_sales"),
        (transaction_report_job, {}, "raw_transactions"),
    ],
)
def test_job_scans_source_twice(spark, awkward_dir, monkeypatch, job, settings, feed):
    session = spark.newSession()
    original_write = DataFrameWriter.parquet
    plans = []
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result = job(session, awkward_dir, **settings)
    assert "".join([*plans, physical_plan(result)]).count(f"{feed}.parquet") == 2
    assert_matches_sql(result, awkward_dir, expected_sql(job))


def test_log_input_falls_back_to_stderr_without_log_handlers(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(logging.getLogger("tallyworks"), "propagate", False)
    log_input("numbers", spark.range(9))
    assert "numbers holds 9 rows" in capsys.readouterr().err


def test_catalog_job_records_quarantine_reasons(rerun):
    read_output = rerun(catalog_publish_job)
    assert all(values(read_output("catalog/contracts_quarantined"), "errors"))
    assert read_output("catalog/contracts_accepted").columns == [
        "name",
        "owner",
        "sla_hours",
        "columns",
    ]
    assert None not in values(read_output("catalog/connections"), "timeout")


def test_each_transaction_appears_once_across_silver_and_quarantine(
    spark, rerun, awkward_dir
):
    read_output = rerun(transactions_raw_to_gold)
    silver = read_output("transaction_layers/refined/layer=silver")
    quarantine = read_output("transaction_layers/refined/layer=quarantine")
    ids = set(values(read_transactions(spark, awkward_dir), "transaction_id"))
    assert sorted(values(silver.union(quarantine), "transaction_id")) == sorted(ids)
    assert all(values(quarantine, "errors"))
    assert not any(values(silver, "errors"))


def test_intake_writes_typed_rows_and_quarantines_raw_payloads(
    spark, rerun, awkward_dir
):
    read_output = rerun(contract_json_intake)
    documents = read_table(spark, awkward_dir, "contract_documents")
    accepted = read_output("contract_intake/route=accepted")
    assert dict(accepted.dtypes)["columns"] == "array<string>"
    assert None not in values(accepted, "columns")
    quarantined = read_output("contract_intake/route=quarantined")
    assert to_multiset(quarantined.select(*documents.columns)) < to_multiset(documents)


def test_split_rerun_clears_partition_that_became_empty(
    spark, awkward_dir, empty_dir, tmp_path
):
    vip_sales_split(spark, awkward_dir, str(tmp_path))
    assert {path.parent.name for path in count_rows_per_file(tmp_path)} == {
        "segment=vip",
        "segment=regular",
    }
    assert vip_sales_split(spark, empty_dir, str(tmp_path)).isEmpty()
    vip_sales = spark.read.parquet(f"{tmp_path}/sales_segments/segment=vip")
    assert (
        vip_sales.isEmpty()
        and vip_sales.columns == read_sales(spark, empty_dir).columns
    )


def test_outputs_are_isolated_by_environment(
    spark, rerun, small_dir, awkward_dir, tmp_path
):
    engineer_report_job(spark, small_dir, str(tmp_path), environment="prod")
    read_output = rerun(engineer_report_job)
    for environment, data_dir in (("prod", small_dir), ("dev", awkward_dir)):
        roster = read_output(f"engineer_reports/{environment}/roster")
        assert_matches_sql(roster, data_dir, expected_sql(engineer_seniority))
    with pytest.raises(ValueError, match="environment"):
        engineer_report_job(spark, small_dir, str(tmp_path), environment="../prod")


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (engineer_seniority, "pipelines_managed"),
        (engineer_report_job, "total_pipelines"),
    ],
)
def test_reports_sort_by_workload_descending_nulls_last(
    spark, medium_dir, report, column
):
    workloads = [row[column] for row in report(spark, medium_dir).collect()]
    non_null = sorted(
        (workload for workload in workloads if workload is not None), reverse=True
    )
    assert workloads[: len(non_null)] == non_null
