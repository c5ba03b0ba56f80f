"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled once per epoch, and the resulting word stream is split into
fixed-size blocks. The mixture is a sequence of slots, one per block. Slot ``i`` is assigned a
source by looking up the golden-ratio point ``i / phi mod 1`` in the cumulative weights, and a
source's n-th slot gets its n-th block. Any contiguous range of slots therefore approximates the
target proportions.

The points come from the golden-ratio *lattice*, which has one cell per slot and visits each cell
once. The full mixture therefore hits every target word count exactly, not just within a few blocks.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    doc_key_columns,
    wrap_rows_with_key,
    with_duplicate_index,
    text_or_empty,
)
from tallyworks.llm.steps import store, with_offset
from tallyworks.operators.windows import running_sum

ROW_KEY = [*DOC_KEY, "copy"]
# Each source's documents and slots are spread over 2 ** _BAND_BITS window partitions.
_BAND_BITS = 12
_STEP_SEARCH_LIMIT = 200


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture.

    ``sources`` has one row per ``source``: its ``weight``, ``source_size`` and ``target`` in words.
    ``rows`` has one row per input row: its ``doc_id``, ``size`` and source-level statistics.
    ``spans`` defines the output, ordered by ``slot`` and ``place``: each span reads ``words`` words
    from document ``doc_id``, starting at word offset ``first_word``.
    """

    sources: DataFrame
    rows: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return ``rows`` with ``taken``, the number of words sampled, including repeats."""
        sampled_words = self.spans.groupBy(*ROW_KEY).agg(F.sum("words").alias("taken"))
        return self.rows.join(sampled_words, ROW_KEY, "left").fillna(0, "taken")

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return each full row of ``docs`` once for every time at least half of it is sampled."""
        repeat_count = (
            F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times")
        )
        doc_repeats = (
            self.taken().filter(F.col("size") > 0).groupBy(*DOC_KEY).agg(repeat_count)
        )
        joined = wrap_rows_with_key(docs, "source").join(doc_repeats, DOC_KEY)
        return joined.select(F.inline(F.array_repeat("row", F.col("times"))))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``budget`` times the total word count, split by ``source`` ``weight``.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to
    the other sources by weight. The plan depends on the rows and the seed, not on partitioning.

    A null source is treated like any other. Sources without a positive weight are not sampled, and
    multiple weights for one source are summed. Null and empty texts have size 0 and are never
    sampled. Duplicate rows count as separate documents, and ids may be null. Other columns are
    ignored, and empty input produces an empty mixture.
    """
    if budget < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "the budget must not be negative; epochs and blocks must be positive"
        )
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = store(
        docs.select("doc_id", *doc_key_columns("source"), "source", word_count), "sizes"
    )
    sources = store(_allocate_budget(doc_sizes, weights, budget, max_epochs), "sources")
    rows = store(
        _join_on_source(with_duplicate_index(doc_sizes), sources), "sized-rows"
    )
    spans = _blocks(rows, block_words, seed).join(
        schedule(sources, block_words), ["source_number", "block"]
    )
    columns = [
        "slot",
        "place",
        "doc_id",
        "source",
        "epoch",
        "first_word",
        "words",
        *ROW_KEY,
    ]
    return Mixture(sources, rows, spans.select(*columns))


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``slot`` a ``source_number`` and a ``block`` index within that source."""
    num_blocks = _int_div(F.col("quota") + (block_words - 1), block_words)
    range_end = running_sum(num_blocks, Window.orderBy("source_number"))
    cell_ranges = sources.filter(F.col("quota") > 0).select(
        "source_number",
        (range_end - num_blocks).alias("low"),
        (range_end - 1).alias("high"),
    )
    num_slots = cell_ranges.agg(F.zeroifnull(F.max("high") + 1)).first()[0]
    bin_width = (num_slots >> _BAND_BITS) + 1

    slot = F.col("slot")
    cell = (
        slot.cast("decimal(19,0)") * golden_ratio_step(num_slots) % max(num_slots, 1)
    ).cast("bigint")
    points = sources.sparkSession.range(num_slots).toDF("slot").withColumn("cell", cell)
    range_bins = F.sequence(
        _int_div(F.col("low"), bin_width), _int_div(F.col("high"), bin_width)
    )
    assigned_slots = (
        points.withColumn("stretch", _int_div(F.col("cell"), bin_width))
        .join(cell_ranges.withColumn("stretch", F.explode(range_bins)), "stretch")
        .filter(F.col("cell").between(F.col("low"), F.col("high")))
        .select("slot", "source_number")
    )
    ranked = with_offset(
        assigned_slots,
        F.lit(1),
        within=["source_number"],
        band=_int_div(slot, bin_width),
        order_by=["slot"],
    )
    return ranked.withColumnRenamed("offset", "block")


def golden_ratio_step(num_cells: int) -> int:
    """Return the step near ``num_cells / phi`` that visits every cell most uniformly.

    The discrepancy of any contiguous part of the sequence is bounded by the sum of the terms in
    the continued fraction of ``step / num_cells``.
    """

    def sum_partial_quotients(step: int) -> int:
        total, dividend = 0, num_cells
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total

    ideal_step = (math.isqrt(5 * num_cells**2) - num_cells) // 2
    search_range = range(
        max(ideal_step - _STEP_SEARCH_LIMIT, 1), ideal_step + _STEP_SEARCH_LIMIT
    )
    coprime_steps = [step for step in search_range if math.gcd(step, num_cells) == 1]
    return min(
        coprime_steps,
        key=lambda step: (sum_partial_quotients(step), abs(step - ideal_step)),
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _join_on_source(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    renamed = source_lookup.withColumnRenamed("source", "_source")
    return df.join(renamed, F.col("source").eqNullSafe(F.col("_source")), "left").drop(
        "_source"
    )


def _allocate_budget(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling. The unpartitioned windows hold only one row per source.

    Sources reach their caps in order of cap-to-weight ratio. Each source's fill level (words per
    unit weight) is computed assuming all earlier sources are capped. The maximum is the true level.
    """
    weight = F.col("weight")
    size = F.col("source_size")
    source_weights = (
        weights.filter(weight > 0).groupBy("source").agg(F.sum(weight).alias("weight"))
    )
    sources = _join_on_source(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        source_weights,
    )
    cap = size * max_epochs
    global_window = Window.partitionBy()
    fill_window = Window.orderBy((cap / weight).asc_nulls_last(), "source")
    remaining_budget = F.sum(size).over(global_window) * float(budget) - (
        running_sum(cap, fill_window) - cap
    )
    level = remaining_budget / F.sum(weight).over(
        fill_window.rowsBetween(0, Window.unboundedFollowing)
    )
    target = F.least(
        cap.cast("double"), F.zeroifnull(F.max("level").over(global_window) * weight)
    )
    return sources.withColumn("level", level).select(
        *sources.columns,
        target.alias("target"),
        F.round(target).cast("bigint").alias("quota"),
        F.row_number()
        .over(Window.orderBy(F.asc_nulls_last("source")))
        .alias("source_number"),
    )


def _blocks(rows: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each source's shuffled word stream into blocks, up to its quota."""
    size = F.col("size")
    quota = F.col("quota")
    offset = F.col("offset")
    epoch_rows = (
        rows.filter((size > 0) & (quota > 0))
        .withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(0), F.expr("(quota - 1) div source_size"))),
        )
        .withColumn("lot", F.xxhash64(F.lit(seed), "epoch", *ROW_KEY))
    )
    band = F.shiftleft("epoch", _BAND_BITS) + F.shiftright("lot", 64 - _BAND_BITS)
    stream = with_offset(
        epoch_rows,
        size,
        within=["source_number"],
        band=band,
        order_by=["lot", *ROW_KEY],
    )
    doc_end = F.least(offset + size, quota)
    block_start = F.col("block") * block_words
    span_start = F.greatest(offset, block_start)
    overlapping_blocks = F.sequence(
        _int_div(offset, block_words), _int_div(doc_end - 1, block_words)
    )
    return (
        stream.filter(offset < quota)
        .withColumn("block", F.explode(overlapping_blocks))
        .withColumns(
            {
                "place": span_start - block_start,
                "first_word": span_start - offset,
                "words": F.least(doc_end, block_start + block_words) - span_start,
            }
        )
    )
