"""The input tables and their declared schemas.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
Explicit schemas avoid a schema inference job and make a changed column type fail loudly.
"""

import posixpath
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "raw_transactions": (
        "transaction_id bigint, customer_id bigint, amount double, status string, "
        "transaction_date string, channel string, ingested_at timestamp_ntz"
    ),
    "customer_sales": (
        "sale_id bigint, customer_id bigint, amount double, sale_date date, status string, "
        "ingested_at timestamp_ntz"
    ),
    "vip_customers": "customer_id bigint",
    "engineers": "engineer string, domain string, pipelines_managed bigint",
    "data_products": "name string, owner string, tables array<string>, sla_hours int",
    "flow_definitions": (
        "name string, source string, target string, schedule string, tags array<string>, "
        "environment string"
    ),
    "connection_configs": "host string, port int, timeout int",
    "load_configs": "source_table string, target_table string, batch_size int, mode string",
    "data_contracts": "name string, owner string, sla_hours int, columns array<string>",
    "contract_documents": "document_id bigint, payload string, ingested_at timestamp_ntz",
    "transaction_times": "transaction_id bigint, occurred_at timestamp_ntz",
    "sale_times": "sale_id bigint, occurred_at timestamp_ntz",
}

ROW_ID = "_row_id"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, row_ids: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    If ``row_ids`` is set, add ``ROW_ID``, a hash of the file name and row index. It is stable
    across reads, so operators can use it as a salt to spread identical rows across tasks.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if row_ids:
        return df.withColumn(
            ROW_ID, F.xxhash64("_metadata.file_name", "_metadata.row_index")
        )
    return df


def read_sales(
    spark: SparkSession, data_dir: str, *, row_ids: bool = False
) -> DataFrame:
    """Read the ``customer_sales`` table."""
    return read_table(spark, data_dir, "customer_sales", row_ids=row_ids)


def read_transactions(
    spark: SparkSession, data_dir: str, *, row_ids: bool = False
) -> DataFrame:
    """Read the ``raw_transactions`` table."""
    return read_table(spark, data_dir, "raw_transactions", row_ids=row_ids)


def register_views(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> list[DataFrame]:
    """Register tables as temporary views and return their DataFrames in the requested order."""
    dfs = []
    for name in names:
        df = read_table(spark, data_dir, name)
        df.createOrReplaceTempView(name)
        dfs.append(df)
    return dfs


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow so reads need no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
