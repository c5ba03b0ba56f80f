"""Tests for the CLI, run in-process with the shared Spark session."""

from pathlib import Path

import pytest

from tallyworks import cli
from tallyworks.functions.dates import format_year_month
from tallyworks.registry import find_queries
from tallyworks.sources.tables import read_sales, table_path
from tests.support import count_rows_per_file


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command and returns its stdout."""

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    assert set(find_queries()) <= set(capsys.readouterr().out.split())


def test_readme_documents_all_queries():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert not [name for name in find_queries() if f"`{name}`" not in readme]


@pytest.mark.parametrize("extra", [["--output-dir", "out"], ["--conf", "no_value"]])
def test_rejects_invalid_options(extra):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["run", "tier_summary", "--data-dir", "data", *extra]
        )


def test_environment_sets_output_path_and_app_name(run, small_dir, tmp_path):
    args = [
        "run",
        "engineer_report_job",
        "--data-dir",
        small_dir,
        "--environment",
        "prod",
    ]
    assert "total_pipelines" in run(*args, "--output-dir", tmp_path)
    assert count_rows_per_file(tmp_path / "engineer_reports" / "prod" / "roster")
    app_name = cli.get_app_name(cli.build_parser().parse_args(args))
    assert app_name == "[prod] tallyworks engineer_report_job"


def test_explain_prints_query_plan(run, small_dir):
    options = ["--data-dir", small_dir, "--threshold", "12.5", "--explain", "extended"]
    output = run("run", "flag_high_revenue", *options)
    assert "== Optimized Logical Plan ==" in output
    assert "> 12.5" in output


def test_generated_data_can_be_queried_and_loaded(run, tmp_path):
    source = table_path(str(tmp_path), "raw_transactions")
    run("generate", "raw_transactions", 321, "--save", source)
    count_sql = "SELECT count(*) FROM raw_transactions"
    assert "321" in run(
        "sql", count_sql, "--data-dir", tmp_path, "--tables", "raw_transactions"
    )
    assert "321" in run("sql", count_sql, "--data-dir", tmp_path)

    run("load", source, tmp_path / "copy", "--batch-size", 30)
    row_counts = count_rows_per_file(tmp_path / "copy").values()
    assert sum(row_counts) == 321
    assert max(row_counts) <= 30


def test_compacts_sales_table(spark, run, awkward_dir, tmp_path):
    sales_df = read_sales(spark, awkward_dir).withColumn(
        "month", format_year_month("ingested_at")
    )
    sales_df.repartition(3).write.partitionBy("month").parquet(f"{tmp_path}/sales")
    assert "files_after" in run("compact", tmp_path / "sales")
    rows_per_file = count_rows_per_file(tmp_path / "sales")
    assert len(rows_per_file) == sales_df.select("month").distinct().count()
    assert sum(rows_per_file.values()) == sales_df.count()
