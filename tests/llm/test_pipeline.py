import re
import runpy

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tallyworks.llm import queries
from tallyworks.llm.corpus import SCHEMAS, read_documents
from tallyworks.operators import joins
from tallyworks.registry import expected_sql
from tallyworks.sources.tables import table_path
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_document,
    replace_every_nth_word,
    generate_text,
)
from tests.support import assert_matches_sql, to_multiset, physical_plan
from tests.test_lost_executors import simulate_executor_loss

ITEM_TEXT = generate_text("item", 30)


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory):
    """Create a data directory with 60 clean, equal-sized documents and one per rejection reason."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        make_document(n, generate_text(n, 200), source="ab"[n % 2]) for n in range(60)
    ]
    rejected_texts = [
        "too short",
        "again " * 99,
        generate_text(1, 200),
        replace_every_nth_word(generate_text(2, 200), 150),
    ]
    rows += [
        make_document(100 + n, text)
        for n, text in enumerate([*rejected_texts, generate_text(99, 99) + ITEM_TEXT])
    ]
    table(rows, DOCUMENTS_SCHEMA).write.parquet(table_path(path, "documents"))
    table([(1, ITEM_TEXT)], SCHEMAS["benchmark"]).write.parquet(
        table_path(path, "benchmark")
    )
    return path


def test_output_shards_reflect_all_pipeline_stages(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == [
        *read_documents(spark, folder).columns,
        "shard",
        "slot",
    ]
    assert to_multiset(result_df.groupBy("source").count()) == to_multiset(
        [("a", 20), ("b", 40)]
    )
    assert result_df.where("source = 'b'").select("doc_id").distinct().count() == 30
    assert result_df.select("shard", "slot").distinct().count() == 60


def test_large_corpus_join_strategies_produce_same_shards(spark, folder, monkeypatch):
    expected = to_multiset(corpus_pipeline.run(spark, folder))
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)
    assert to_multiset(corpus_pipeline.run(spark, folder)) == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_documents_and_empty_tables(
    spark, folder, odd_docs, no_docs, name, stage
):
    assert stage(spark, no_docs, folder).isEmpty()
    result_df = stage(spark, odd_docs, folder)
    assert sorted(result_df.columns) == sorted(odd_docs.columns)
    passthrough_df = odd_docs.drop("shard", "slot") if name == "sharding" else odd_docs
    output_rows = to_multiset(result_df.select(*passthrough_df.columns))
    assert output_rows and output_rows.keys() <= to_multiset(passthrough_df).keys()


def test_repeated_passages_match_reference_sql(spark, small_dir):
    query = queries.repeated_passages
    assert_matches_sql(query(spark, small_dir), small_dir, expected_sql(query))


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.source_mix,
        queries.quality_verdicts,
        queries.document_licenses,
        queries.language_model_scores,
        queries.shuffled_shards,
        queries.benchmark_leaks,
    ],
)
def test_queries_return_one_row_per_document(spark, small_dir, query):
    doc_ids_df = read_documents(spark, small_dir).select("doc_id")
    assert to_multiset(query(spark, small_dir).select("doc_id")) == to_multiset(
        doc_ids_df
    )


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.language_model_scores]
)
def test_executor_loss_after_each_write_preserves_results(
    spark, folder, monkeypatch, query
):
    expected = to_multiset(query(spark, folder))
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(*args, **kwargs):
        original_write(*args, **kwargs)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    assert to_multiset(query(spark, folder)) == expected


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.quality_verdicts, queries.shuffled_shards]
)
def test_native_queries_avoid_python_execution_and_cross_joins(
    spark, folder, monkeypatch, query
):
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(physical_plan(query(spark, folder)))
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans))


def test_cli_runs_corpus_query(folder, monkeypatch, capsys):
    monkeypatch.setattr(
        "sys.argv", ["llm", "run", "document_licenses", "--data-dir", folder]
    )
    runpy.run_module("tallyworks.llm", run_name="__main__")
    assert "category" in capsys.readouterr().out
