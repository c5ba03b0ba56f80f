"""Corpus table readers and the document conventions shared by all operators.

Null text is treated as empty. A document is keyed by its id *and* its text, so results join back to
the correct row even if ids are duplicated or missing: rows with the same id but different text are
different documents, and a null id is treated as the largest id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY = ["doc", "variant"]
DOC_KEY_SCHEMA = "doc bigint, variant int"
_NULL_ID_SENTINEL = 2**63 - 1
_COPIES_PER_TASK = 10_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return read_corpus_table(spark, data_dir, "documents")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def valid_utf8_text(column: str = "text") -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8 with U+FFFD for character operations."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias("text")


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null sort key that orders null ids last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))


def doc_key_columns(*extra_cols: str) -> list[Column]:
    """Build the ``DOC_KEY`` columns, also hashing any ``extra_cols`` that a result depends on."""
    hash_inputs = [
        F.isnull("doc_id"),
        text_or_empty(),
        *extra_cols,
        *map(F.isnull, extra_cols),
    ]
    return [doc_id_sort_key().alias("doc"), F.hash(*hash_inputs).alias("variant")]


def wrap_rows_with_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``DOC_KEY`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*doc_key_columns(*extra_cols), F.struct("*").alias("row"))


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Number duplicate rows from 0 in ``copy``, splitting large groups over tasks to avoid skew."""
    num_copies = F.col("_copies")
    chunk_start = F.col("_first")
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    chunks = row_counts.withColumn(
        "_first",
        F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(_COPIES_PER_TASK))),
    )
    repartitioned = chunks.filter(chunk_start == 0).union(
        chunks.filter(chunk_start > 0).repartition("_first")
    )
    chunk_end = F.least(chunk_start + _COPIES_PER_TASK, num_copies) - 1
    return repartitioned.select(
        *df.columns, F.explode(F.sequence(chunk_start, chunk_end)).alias("copy")
    )
