"""Write a corpus as shuffled shards using a two-pass external shuffle.

The first pass uses a seeded hash to partition the rows into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random
permutation of all rows, which is then split into shards of equal length.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.corpus import DOC_KEY, wrap_rows_with_key, with_duplicate_index
from tallyworks.llm.steps import releasing_shuffles, store, with_offset
from tallyworks.sinks.writers import write_table

BUCKET_BYTES = 16 * 2**20
# Per-row overhead added to the text size, so that buckets of empty texts are also bounded.
_ROW_BYTES = 256
_BUCKETS_PER_BAND = 4096


def write_shuffled_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``<path>/shard=<n>`` partitions and return their ``shard``, ``slot`` and ``row``.

    Shard row counts differ by at most one. ``slot`` is the row's 0-based shuffled position in its
    shard. ``row`` is a struct of all input columns, so any column names are allowed. Each bucket is
    one task and writes one file per shard it overlaps, so sorting a shard's files by name gives
    slot order. The order depends on the rows, seed and bucket size, not on the input partitioning.

    All rows are kept, including those with a null id or text. Duplicate texts and duplicate rows
    are shuffled independently. With fewer rows than shards, some shards have no directory.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = wrap_rows_with_key(docs)
    row_bytes = F.zeroifnull(F.octet_length("row.text")).cast("bigint") + _ROW_BYTES
    keys = rows.select(
        *DOC_KEY, _tiebreak_hash().alias("rest"), row_bytes.alias("bytes")
    )
    keys = store(with_duplicate_index(store(keys, "shard-keys")), "shard-copies")
    n_rows, total_bytes, max_dup_index = keys.agg(
        F.count("*"), F.sum("bytes"), F.max("copy")
    ).first()
    n_buckets = max(math.ceil((total_bytes or 0) / bucket_bytes), 1)
    key_cols = [*DOC_KEY, "rest", "copy"]
    bucket = (
        F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(n_buckets))
        .cast("int")
        .alias("bucket")
    )

    # Indexing duplicates shuffles the texts, so skip it when there are none (every index is 0).
    indexed = (
        with_duplicate_index(rows)
        if max_dup_index
        else rows.withColumn("copy", F.lit(0).cast("bigint"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("bucket").orderBy(*key_cols)) - 1
    )
    bucketed = indexed.withColumn("rest", _tiebreak_hash()).withColumn("bucket", bucket)
    permutations = _bucket_permutations(keys.groupBy(bucket).count(), n_buckets, seed)
    shuffled = (
        bucketed.repartitionById(n_buckets, "bucket")
        .select("bucket", "row", index_in_bucket.alias("arrival"))
        .join(permutations.repartitionById(n_buckets, "bucket").hint("merge"), "bucket")
        .select("row", (F.col("offset") + F.get("places", "arrival")).alias("position"))
    )
    shard = F.expr(f"position * {n_shards} div {max(n_rows, 1)}")
    sharded = shuffled.withColumn("shard", shard).select(
        F.col("shard").cast("int"),
        F.expr(f"position - (shard * {n_rows} + {n_shards - 1}) div {n_shards}").alias(
            "slot"
        ),
        "row",
    )
    with releasing_shuffles(docs.sparkSession):
        return write_table(
            sharded.sortWithinPartitions("shard", "slot"), path, folders_by="shard"
        )


def fisher_yates(swaps: DataFrame) -> DataFrame:
    """Return a ``places`` array per ``bucket``: each element's final position after ``swaps``.

    Step ``i`` swaps position ``i`` with a position ``j`` in [0, ``i``]. SQL arrays are immutable,
    so each element's moves are traced instead. Element ``i`` first moves to position ``j``. The
    next step that targets that position moves it to that step's own index, where it stays until
    that index is targeted in turn. Pointer doubling resolves all of these chains at once.
    """
    i, j = F.col("i"), F.col("j")
    target_window = Window.partitionBy("bucket", "j").orderBy(i)
    prev_step = F.lag(i).over(target_window)
    linked_swaps = swaps.withColumns(
        {
            "displaced_by": F.lead(i).over(target_window),
            "first": F.coalesce(prev_step, j) == j,
        }
    )
    # Each position points to the first later step that targets it, or to itself if there is none.
    self_pointer = F.struct(i, j, "displaced_by", i.alias("onward"))
    null_cols = [F.lit(None).alias(name) for name in ("j", "displaced_by")]
    target_pointer = F.struct(
        j.alias("i"), *null_cols, F.when(F.col("first"), i).alias("onward")
    )
    fields = ["j", "displaced_by", "onward"]
    steps = (
        linked_swaps.select("bucket", F.inline(F.array(self_pointer, target_pointer)))
        .groupBy("bucket", "i")
        .agg(*[F.max(name).alias(name) for name in fields])
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list(F.struct("i", *fields))).alias("steps"))
    )
    final_positions = F.aggregate(
        F.sequence(F.lit(0), F.ceil(F.log2(F.size("steps")))),
        F.col("steps.onward").cast("array<int>"),
        lambda pointers, _: F.transform(
            pointers, lambda position: F.get(pointers, position)
        ),
        lambda chain_ends: F.transform(
            "steps",
            lambda step: F.coalesce(F.get(chain_ends, step["displaced_by"]), step["j"]),
        ),
    )
    return steps.select("bucket", final_positions.alias("places"))


def _tiebreak_hash() -> Column:
    """Hash the non-text columns to break ties between rows with the same id and text."""
    return F.xxhash64(F.col("row").dropFields("text").cast("string"))


def _bucket_permutations(counts: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    """Return each bucket's global ``offset`` and its row positions relative to it (``places``)."""
    counts = store(counts, "bucket-sizes")
    i = F.col("i")
    last_index = F.col("count").cast("int") - 1
    swaps = (
        counts.repartitionById(n_buckets, "bucket")
        .select("bucket", F.explode(F.sequence(F.lit(0), last_index)).alias("i"))
        .withColumn(
            "j", F.pmod(F.xxhash64(F.lit(seed), "bucket", i), i + 1).cast("int")
        )
    )
    band = F.floor(F.col("bucket") / _BUCKETS_PER_BAND)
    offsets = with_offset(
        counts, F.col("count"), within=[], band=band, order_by=["bucket"]
    )
    return store(
        fisher_yates(swaps).join(offsets.hint("merge"), "bucket"), "bucket-orders"
    )
