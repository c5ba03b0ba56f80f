"""Validate and run the load requests defined in a configuration table."""

import posixpath
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.operators.quality import is_null_or_not_in
from tallyworks.operators.records import fill_defaults
from tallyworks.session import run_concurrently
from tallyworks.sinks.batch_log import BatchLog
from tallyworks.sinks.loads import DEFAULT_BATCH_SIZE, DEFAULT_MODE, LOADED, MODES, Load
from tallyworks.sinks.workspace import new_workspace_path, output_path
from tallyworks.sources.tables import SCHEMAS, inline_table, read_table, table_path

REQUEST_DEFAULTS = {"batch_size": DEFAULT_BATCH_SIZE, "mode": DEFAULT_MODE}
LOADABLE_TABLES = ("customer_sales", "engineers", "vip_customers")
FOLDERS, TABLES = "folders", "tables"
REQUEST_BATCH_SIZE = 1000

# Matches `layer.name`. The strict pattern also prevents path traversal out of the output directory.
_TARGET_NAME_PATTERN = r"\A[a-z0-9_]+\.[a-z0-9_]+\z"


def validate_requests(
    requests: DataFrame, sources: Sequence[str] = LOADABLE_TABLES
) -> DataFrame:
    """Fill defaults, deduplicate the requests and add the expected ``outcome`` of each.

    Otherwise valid requests that share a target are all rejected as a ``conflict``.
    """
    error = (
        F.when(is_null_or_not_in("source_table", sources), "bad_source")
        .when(
            ~F.col("target_table").rlike(_TARGET_NAME_PATTERN).eqNullSafe(True),
            "bad_target",
        )
        .when(F.col("batch_size") < 1, "bad_batch_size")
        .when(is_null_or_not_in("mode", MODES), "bad_mode")
    )
    valid_per_target = F.count_if(error.isNull()).over(
        Window.partitionBy("target_table")
    )
    outcome = F.coalesce(
        error, F.when(valid_per_target > 1, "conflict").otherwise(LOADED)
    )
    return (
        fill_defaults(requests, REQUEST_DEFAULTS)
        .distinct()
        .withColumn("outcome", outcome)
    )


def run_requests(
    requests: DataFrame, data_dir: str, output_root: str, targets: str = FOLDERS
) -> DataFrame:
    """Validate all requests, then load the valid ones into ``<output_root>/<layer>/<name>``.

    Return every request with its outcome and, if loaded, its target's row count. If ``targets`` is
    ``tables``, each target is also a catalog table; existing tables keep their current location.
    """
    if targets not in (FOLDERS, TABLES):
        raise ValueError(f"targets must be {FOLDERS} or {TABLES}, not {targets!r}")
    spark = requests.sparkSession
    validated = validate_requests(requests)

    def run_request(request: Row) -> tuple[str, str, int]:
        source = table_path(data_dir, request.source_table)
        target_path = posixpath.join(output_root, *request.target_table.split("."))
        target = request.target_table if targets == TABLES else target_path
        load = Load(
            source, target, request.batch_size, request.mode, storage=output_root
        )
        return (
            request.target_table,
            LOADED,
            load.run(spark, SCHEMAS[request.source_table]).count(),
        )

    schema = "target_table string, outcome string, target_rows bigint"
    log = BatchLog(spark, new_workspace_path(spark, "load-counts"), schema)
    valid_rows = validated.filter(F.col("outcome") == LOADED).toLocalIterator()
    for batch_id, batch in enumerate(
        iter(lambda: list(islice(valid_rows, REQUEST_BATCH_SIZE)), [])
    ):
        log.append(
            inline_table(spark, run_concurrently(spark, run_request, batch), schema),
            batch_id,
        )
    return validated.join(log.read(), ["target_table", "outcome"], "left").select(
        *validated.columns, "target_rows"
    )


def load_requested_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: str = FOLDERS,
) -> DataFrame:
    """Run the valid requests in ``load_configs`` and report why the others were rejected."""
    requests = read_table(spark, data_dir, "load_configs")
    output_root = output_path(spark, output_dir, "loaded_tables")
    return run_requests(requests, data_dir, output_root, targets)


def config_driven_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured loads twice in the workspace to show how a rerun affects each target."""
    output_dir = new_workspace_path(spark, "load-rehearsal")
    load_requested_tables(spark, data_dir, output_dir)
    return load_requested_tables(spark, data_dir, output_dir)
