"""Queries that run each corpus operator on a full table and return per-document metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.llm.corpus import read_corpus_table, read_documents
from tallyworks.llm.decontamination import find_contamination
from tallyworks.llm.language_model import score_documents
from tallyworks.llm.licenses import scan_licenses
from tallyworks.llm.mixing import mix_sources
from tallyworks.llm.near_duplicates import cluster_near_duplicates
from tallyworks.llm.pages.extraction import extract_main_text
from tallyworks.llm.quality_model import train_quality_model
from tallyworks.llm.quality_rules import evaluate_quality
from tallyworks.llm.repeats import remove_repeated_substrings
from tallyworks.llm.sharding import write_shuffled_shards
from tallyworks.sinks.workspace import output_path

NUM_SHARDS = 40
QUALITY_CUTOFF = 0.3


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes and return per-document removal stats."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (5-word shingles, similarity >= 0.8)."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized source mix."""
    docs = read_documents(spark, data_dir)
    allocations = mix_sources(docs, cyclic_weights(docs)).taken()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its character count."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a fifth of the ids held out, then score every document."""
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scores = train_quality_model(docs, train_labels, metadata=["n_chars"]).score(docs)
    predicted = (F.col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = evaluate_quality(read_documents(spark, data_dir))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with the matching sentences."""
    return scan_licenses(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with a seventh of the ids held out, then score every document."""
    return score_documents(read_documents(spark, data_dir), _in_fold(2, of=7))


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as 40 shuffled, equal-length shards and return a per-row manifest."""
    path = output_path(spark, output_dir, "shards")
    written = write_shuffled_shards(read_documents(spark, data_dir), path, NUM_SHARDS)
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    return written.select(
        "row.doc_id",
        (F.length(text).cast("bigint") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark)


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources, ordered by name with nulls last."""
    source_rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return (
        docs.select("source").distinct().withColumn("weight", (source_rank - 1) % 3 + 1)
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return the predicate ``crc32(doc_id) % of == fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
