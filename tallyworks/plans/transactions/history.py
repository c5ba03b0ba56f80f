"""SCD Type 2 history of transaction states, used to reproduce past reports.

One row is stored per transaction and ingestion time, even if its state matches the previous row:
a late-arriving record may fall between the two and turn the duplicate into a change. Only rows
that start a new version have a ``version``. A row that supersedes an existing one is flagged with
``replaces``, so reads do not have to deduplicate the whole table.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import all_of
from tallyworks.operators import joins
from tallyworks.operators.windows import running_sum, top_n_per_group, with_previous_row
from tallyworks.plans.transactions.scoring import RECORD_COLUMNS
from tallyworks.plans.transactions.versions import TIE_BREAK_COLUMNS
from tallyworks.sinks.keyed import KeyedTable
from tallyworks.sinks.workspace import materialize, output_path
from tallyworks.sources.tables import SCHEMAS, read_transactions

ID, *FIELDS = RECORD_COLUMNS
KEYS = [ID, "ingested_at"]
HISTORY_SCHEMA = f"{SCHEMAS['raw_transactions']}, version bigint, valid_to timestamp_ntz, replaces boolean"
ROWS_PER_TASK = 1_000_000
# Number of ID hash buckets for row counts. The largest bucket bounds the rows per transaction.
COUNTED_BUCKETS = 4096
# Broadcasting the keys of this many replacement rows takes tens of MB.
MAX_BROADCAST_REPLACEMENTS = 500_000


class TransactionHistory:
    """Transaction history table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, HISTORY_SCHEMA, KEYS)

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch, in any order. Only changed rows are written, so replays are idempotent.

        A single shuffle co-locates each transaction's incoming and existing rows. Only hot keys
        with too many rows for one task need extra stages, which split them across tasks.
        """
        existing = self._table.read_versions(
            batch.select(ID), commit_as="_commit", reused=True
        )
        combined = (
            existing.drop("replaces")
            .withColumnsRenamed(
                {"version": "_stored_version", "valid_to": "_stored_valid_to"}
            )
            .unionByName(batch.select(*KEYS, *FIELDS), allowMissingColumns=True)
        )
        row_count, max_rows_per_id = _count_rows(combined)
        parallelism = combined.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, math.ceil(row_count / ROWS_PER_TASK))
        hot_keys = (
            list(joins.detect_hot_keys(combined, ID))
            if max_rows_per_id > joins.HOT_KEY_ROWS
            else []
        )
        is_hot_key = F.when(F.isnull(ID), None in hot_keys).otherwise(
            F.col(ID).isin(hot_keys).eqNullSafe(True)
        )

        versioned = _assign_versions_within_partitions(
            _deduplicate_states(
                combined.filter(~is_hot_key).repartition(num_partitions, ID)
            )
        )
        if hot_keys:
            top_per_commit = top_n_per_group(
                combined.filter(is_hot_key),
                [*KEYS, "_commit"],
                _state_sort_order(),
                1,
                "_place",
            )
            states = materialize(
                _deduplicate_states(top_per_commit.drop("_place")), "states"
            )
            versioned = versioned.unionByName(assign_versions(states))
        is_unchanged = F.isnotnull("_commit") & all_of(
            F.col(name).eqNullSafe(F.col(f"_stored_{name}"))
            for name in ("version", "valid_to")
        )
        self._table.upsert(versioned.filter(~is_unchanged))

    def versions(self) -> DataFrame:
        """Return each version with its validity interval; ``valid_to`` is null if it is current."""
        version_starts = self._current_rows().filter(F.isnotnull("version"))
        valid_from = F.col("ingested_at").alias("valid_from")
        return version_starts.select(ID, "version", *FIELDS, valid_from, "valid_to")

    def as_of(self, timestamp: str) -> DataFrame:
        """Return each transaction's version as of ``timestamp``, e.g. ``2026-07-01 12:00``."""
        as_of_ts = F.lit(timestamp).cast("timestamp_ntz")
        is_expired = (F.col("valid_to") <= as_of_ts).eqNullSafe(True)
        return self.versions().filter((F.col("valid_from") <= as_of_ts) & ~is_expired)

    def _current_rows(self) -> DataFrame:
        df = self._table.read_versions(commit_as="_commit")
        # Include null flags: a row written without ``replaces`` may also supersede another.
        replacements = df.filter("replaces IS NOT FALSE").select(
            F.struct(*KEYS, "_commit").alias("_new")
        )
        if replacements.count() <= MAX_BROADCAST_REPLACEMENTS:
            replacements = F.broadcast(replacements)
        keys_match = all_of(
            F.col(name).eqNullSafe(F.col("_new")[name]) for name in KEYS
        )
        return df.join(
            replacements,
            keys_match & (F.col("_commit") < F.col("_new._commit")),
            "left_anti",
        )


def assign_versions(states: DataFrame) -> DataFrame:
    """Assign ``version`` and ``valid_to`` to each row whose state differs from the previous row.

    Transactions with very many states are split across tasks to handle skew.
    """
    with_previous = with_previous_row(
        states, FIELDS, within=[ID], order_by=["ingested_at"]
    )
    changes = with_previous.filter(
        ~F.struct(*FIELDS).eqNullSafe(F.col("previous"))
    ).select(*KEYS)
    numbered_changes = with_previous_row(
        materialize(changes, "changes"),
        ["ingested_at"],
        within=[ID],
        order_by=["ingested_at"],
    )
    version_start = F.struct(
        "ingested_at", F.col("position").alias("version"), F.lit(None).alias("valid_to")
    )
    previous_version_end = F.struct(
        "previous.ingested_at",
        F.lit(None).alias("version"),
        F.col("ingested_at").alias("valid_to"),
    )
    intervals = (
        numbered_changes.select(
            ID, F.inline(F.array(version_start, previous_version_end))
        )
        .filter(F.isnotnull("ingested_at"))
        .groupBy(*KEYS)
        .agg(F.max("version").alias("version"), F.max("valid_to").alias("valid_to"))
    )
    return states.join(intervals, KEYS, "left")


def record_transaction_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Merge transactions from ``data_dir`` into ``transaction_history`` and return its versions.

    If ``as_of`` is set, return only the versions valid at that timestamp.
    """
    history = TransactionHistory(
        spark, output_path(spark, output_dir, "transaction_history")
    )
    history.merge(read_transactions(spark, data_dir))
    return history.as_of(as_of) if as_of else history.versions()


def _count_rows(df: DataFrame) -> tuple[int, int]:
    """Return the total row count and an upper bound on rows per transaction, in a single scan."""
    buckets = df.groupBy(F.pmod(F.hash(ID), F.lit(COUNTED_BUCKETS))).count()
    bucket_sizes = [size for _, size in buckets.collect()]
    return sum(bucket_sizes), max(bucket_sizes, default=0)


def _state_sort_order() -> list[Column]:
    """Order by tie-break columns ascending, then latest commit first, with incoming rows last."""
    return [*map(F.asc_nulls_last, TIE_BREAK_COLUMNS), F.desc_nulls_last("_commit")]


def _deduplicate_states(df: DataFrame) -> DataFrame:
    """Deduplicate by transaction and ingestion time, setting ``replaces`` for existing keys.

    A stored state is only superseded by one that sorts equal or lower on the tie-break columns,
    so a superseded row is never selected.
    """
    key_window = Window.partitionBy(*KEYS).orderBy(*_state_sort_order())
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.withColumns(
        {
            "_place": F.row_number().over(key_window),
            "replaces": F.count("_commit").over(unbounded_window) > 0,
        }
    )
    return ranked.filter(F.col("_place") == 1).drop("_place")


def _assign_versions_within_partitions(states: DataFrame) -> DataFrame:
    """Shuffle-free variant of :func:`assign_versions` for input partitioned by transaction ID."""
    window = Window.partitionBy(ID).orderBy("ingested_at")
    state = F.struct(*FIELDS)
    flagged = states.withColumn("_opens", ~state.eqNullSafe(F.lag(state).over(window)))
    is_version_start = F.col("_opens") & all_of(map(F.isnotnull, KEYS))
    version = running_sum(F.col("_opens").cast("int"), window)
    valid_to = F.expr("lead(if(_opens, ingested_at, NULL)) IGNORE NULLS").over(window)
    version_columns = {
        "version": F.when(is_version_start, version),
        "valid_to": F.when(is_version_start, valid_to),
    }
    return flagged.withColumns(version_columns).drop("_opens")
