"""Quality rules whose thresholds adapt to each language and source.

German words are longer than English ones, and a forum uses more symbols than a newspaper, so a
global threshold does not work. Each metric is sketched per language and source, and a document
fails a rule if it lies far outside its group's interquartile range (IQR). Unlike a fixed
percentile cutoff, this drops nothing from a group that has no outliers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import matching_labels, let
from tallyworks.llm import quantile_sketch
from tallyworks.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    doc_key_columns,
    wrap_rows_with_key,
    text_or_empty,
)
from tallyworks.llm.steps import store
from tallyworks.operators.joins import attach
from tallyworks.operators.projection import with_column_once

GROUP_COLUMNS = ("lang", "source")
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"
# Estimated per-row size of one rule's name and limits.
_BYTES_PER_RULE = 80


@dataclass(frozen=True)
class QualityRule:
    """An upper limit on the ratio of two metrics, plus a lower limit if ``both_sides`` is set.

    ``least_spread`` is a floor on the IQR, which is zero when most documents have the same value.
    A single name or address can skew the ratio of a short text, so the limits widen by ``leeway``
    divided by the word count. With ``log_scale``, intended for ratios that are never zero, all of
    this applies to the log of the ratio, which keeps the lower limit above zero.
    """

    name: str
    count: str
    per: str
    least_spread: float
    both_sides: bool = False
    leeway: float = 0.0
    log_scale: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a document with no words."""
        return F.try_divide(self.count, self.per)

    def scaled(self, ratio: Column) -> Column:
        """Convert a ratio to the scale of the rule's limits."""
        return F.log(ratio) if self.log_scale else ratio


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.03),
    QualityRule("capitals", "n_capitals", "word_chars", 0.003, leeway=4.0),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    # The IQR floor is one sketch bin, because the sketch cannot resolve closer quartiles.
    QualityRule(
        "word_length",
        "word_chars",
        "n_words",
        0.02,
        both_sides=True,
        leeway=6.0,
        log_scale=True,
    ),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    *,
    iqr_multiplier: float = 5.0,
    min_group: int = 100
) -> DataFrame:
    """Return each row's metrics, along with ``base_failed``, ``failed_rules`` and ``kept``.

    The base rules reject texts with under 10 words or over 20% of words in repeated n-grams. The
    remaining documents set the thresholds, ``iqr_multiplier`` times the IQR beyond the quartiles.
    A group with fewer than ``min_group`` such documents falls back to its language's merged
    sketch, or to the corpus sketch if that is also too small. Other languages are only a rough
    proxy, so under the corpus fallback every text gets the leeway of a 10-word text.

    Null and empty texts have no words and fail the base rules. Null is a valid language or source.
    Thresholds are inclusive. Duplicate rows are each counted and evaluated. Other columns are
    ignored, and empty input returns an empty result.
    """
    metrics = store(compute_text_metrics(docs), "text-measures")
    limits = store(
        compute_adaptive_limits(metrics, rules, iqr_multiplier, min_group),
        "quality-limits",
    )
    join_key = F.to_json(F.struct(*GROUP_COLUMNS)).alias("group")
    keyed_metrics = metrics.select("*", join_key)
    keyed_limits = limits.select(join_key, "limits")
    joined = attach(
        keyed_metrics, keyed_limits, "group", row_bytes=_BYTES_PER_RULE * len(rules)
    )

    def violates_rule(rule: QualityRule) -> Column:
        limit = F.col("limits")[rule.name]
        value = rule.scaled(rule.value())
        word_count = F.when(limit["borrowed"], MIN_WORDS).otherwise(F.col("n_words"))
        leeway = rule.leeway / F.greatest(word_count, F.lit(MIN_WORDS))
        low = limit["low"] - leeway
        high = limit["high"] + leeway
        return (value > high) | (F.lit(rule.both_sides) & (value < low))

    failed = matching_labels({rule.name: violates_rule(rule) for rule in rules}).alias(
        "failed_rules"
    )
    passes_all_rules = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return joined.select(*metrics.columns, failed).withColumn("kept", passes_all_rules)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES, **options: float
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns."""
    rejected = (
        evaluate_quality(docs, rules, **options)
        .filter("NOT kept")
        .select(*DOC_KEY)
        .distinct()
    )
    rejected = store(rejected, "rejected")
    return (
        wrap_rows_with_key(docs, *GROUP_COLUMNS)
        .join(rejected, DOC_KEY, "left_anti")
        .select("row.*")
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute the per-row counts used by the rules, in a single pass with no shuffle."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_counts(words: Column, lines: Column) -> Column:
        exprs = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in exprs.items()]
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    counts = let(
        words, lambda words: let(lines, lambda lines: build_counts(words, lines))
    )
    projected = docs.select(
        "doc_id", *doc_key_columns(*GROUP_COLUMNS), *GROUP_COLUMNS, "text"
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    return (
        with_column_once(projected, "counts", counts)
        .select("doc_id", *DOC_KEY, *GROUP_COLUMNS, "counts.*")
        .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
    )


def compute_adaptive_limits(
    metrics: DataFrame,
    rules: Sequence[QualityRule],
    iqr_multiplier: float,
    min_group: int,
) -> DataFrame:
    """Compute a ``limits`` map from rule name to ``low`` and ``high``, per language and source.

    Both are on the rule's scale and exclude leeway. ``borrowed`` flags the corpus-wide fallback.
    """
    structs = [
        F.struct(F.lit(rule.name).alias("rule"), rule.value().alias("value"))
        for rule in rules
    ]
    values = metrics.filter("NOT base_failed").select(
        *GROUP_COLUMNS, F.inline(F.array(*structs))
    )
    sketches = store(
        quantile_sketch.sketch(values, ["rule", *GROUP_COLUMNS], "value"),
        "quality-sketches",
    )

    groups = sketches.select("rule", *GROUP_COLUMNS).distinct()
    levels = {
        "own": ["rule", *GROUP_COLUMNS],
        "language": ["rule", "lang"],
        "corpus": ["rule"],
    }
    for level, keys in levels.items():
        stats = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(sketches, keys), keys, q1=0.25, q3=0.75
        )
        if level != "corpus":
            stats = stats.filter(F.col("count") >= min_group)
        stats = stats.select(
            F.struct(*keys).alias("scope"), F.struct("q1", "q3").alias(level)
        )
        groups = groups.join(stats, F.struct(*keys) == F.col("scope"), "left").drop(
            "scope"
        )

    quartiles = F.coalesce(*levels)
    is_corpus_fallback = F.coalesce("own", "language").isNull().alias("borrowed")

    def build_limit(rule: QualityRule) -> Column:
        q1 = rule.scaled(quartiles["q1"])
        q3 = rule.scaled(quartiles["q3"])
        margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(rule.least_spread))
        return F.struct(
            (q1 - margin).alias("low"), (q3 + margin).alias("high"), is_corpus_fallback
        )

    limit = F.coalesce(
        *[F.when(F.col("rule") == rule.name, build_limit(rule)) for rule in rules]
    )
    limits_by_rule = F.map_from_entries(F.collect_list(F.struct("rule", limit)))
    return groups.groupBy(*GROUP_COLUMNS).agg(limits_by_rule.alias("limits"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a ``REPEAT_WINDOW``-word n-gram that occurs at least twice.

    Short-circuits to zero if all n-gram hashes are distinct. Otherwise sorts the n-grams
    themselves to find duplicates.
    """
    num_ngrams = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(0), num_ngrams - 1)

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(*[words[start + offset] for offset in range(REPEAT_WINDOW)])

    def build_ngram(start: Column) -> Column:
        ngram_text = F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return F.struct(ngram_text.alias("window"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            before, after = (
                F.get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return ngram["window"].eqNullSafe(before) | ngram["window"].eqNullSafe(
                after
            )

        def get_positions(ngram: Column) -> Column:
            return F.sequence(ngram["start"], ngram["start"] + (REPEAT_WINDOW - 1))

        duplicates = F.filter(sorted_ngrams, is_duplicate)
        return F.size(
            F.array_distinct(F.flatten(F.transform(duplicates, get_positions)))
        )

    return (
        F.when(num_ngrams < 2, 0)
        .when(
            F.size(F.array_distinct(F.transform(starts, hash_ngram))) == num_ngrams, 0
        )
        .otherwise(
            let(F.sort_array(F.transform(starts, build_ngram)), count_covered_words)
        )
    )
