"""Build shuffled training shards from raw documents: filter, deduplicate, decontaminate, mix, shard.

Each stage reads the full output of the previous stage and is materialized as Parquet before the
next one starts. All stages except the last preserve the input columns. See each operator for its
handling of nulls, empty texts and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.corpus import read_corpus_table, read_documents
from tallyworks.llm.decontamination import drop_contaminated
from tallyworks.llm.mixing import mix_sources
from tallyworks.llm.near_duplicates import drop_near_duplicates
from tallyworks.llm.quality_rules import drop_low_quality
from tallyworks.llm.queries import NUM_SHARDS, cyclic_weights
from tallyworks.llm.sharding import write_shuffled_shards
from tallyworks.llm.steps import store
from tallyworks.sinks.workspace import new_workspace_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the target source weights."""
    return mix_sources(docs, cyclic_weights(docs)).documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle documents into shards, overwriting any existing ``shard`` and ``slot`` columns."""
    shards_df = write_shuffled_shards(
        docs.drop("shard", "slot"), new_workspace_path(spark, "shards"), NUM_SHARDS
    )
    return shards_df.select("row.*", "shard", "slot")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the sharded rows."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
