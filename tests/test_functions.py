"""Edge-case tests for the column expression helpers."""

import math
import random
from collections import Counter
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyworks.functions import dates, money, text
from tallyworks.functions.bands import Bands
from tallyworks.functions.columns import matching_labels
from tallyworks.functions.draws import random_choice, random_integer
from tests.support import to_multiset, values


def round_to_hundredths(ratio):
    """Round an exact fraction to two decimal places, with ties rounded away from zero."""
    return math.copysign(math.floor(abs(ratio) * 100 + Fraction(1, 2)) / 100, ratio)


def test_to_cents_is_exact_and_returns_null_for_invalid_amounts(table):
    amounts = [0.29, 1.15, -0.07, 999_999_999.99, None, math.nan, math.inf, -math.inf]
    df = table([(amount,) for amount in amounts], "amount double")
    assert values(df, money.to_cents("amount")) == [
        29,
        115,
        -7,
        99_999_999_999,
        *[None] * 4,
    ]


def test_summing_in_cents_avoids_floating_point_error(spark):
    df = spark.range(1000).select(F.lit(0.1).alias("amount"))
    assert df.agg(money.from_cents(F.sum(money.to_cents("amount")))).first()[0] == 100.0


def test_sum_cents_avoids_int64_overflow(spark):
    num_rows, max_cents = 100_000_000, 99_999_999_999
    cents = F.when(F.col("id") > 0, max_cents).otherwise(-7)
    total_df = spark.range(num_rows + 1).agg(money.sum_cents(cents).alias("cents"))
    mean = money.mean_amount("cents", F.lit(num_rows))
    assert tuple(total_df.select("cents", mean).first()) == (
        num_rows * max_cents - 7,
        999_999_999.99,
    )


def test_ratios_match_exact_fractions(table):
    rng = random.Random(1)
    ties = [(20_001, 20_000), (19_999, 20_000), (-20_001, -20_000), (201, 2), (-201, 2)]
    near_ties = [(20_001 * 10**10 + offset, 20_000 * 10**10) for offset in (-1, 0, 1)]
    samples = [
        (rng.randint(-(10**6), 10**6), rng.choice([-8, 3, 32, 160])) for _ in range(500)
    ]
    pairs = ties + near_ties + samples
    df = table(pairs, "cents bigint, other bigint")

    means = [
        round_to_hundredths(Fraction(cents, count * 100)) for cents, count in pairs
    ]
    changes = [
        round_to_hundredths(Fraction(cents - prior, prior) * 100)
        for cents, prior in pairs
    ]
    assert values(df, money.mean_amount("cents", "other")) == means
    assert values(df, money.percent_change("cents", "other")) == changes


def test_ratios_are_null_for_zero_denominator_or_null_input(table):
    df = table([(500, 0), (500, None), (None, 5)], "cents bigint, other bigint")
    assert values(df, money.percent_change("cents", "other")) == [None] * 3
    assert values(df, money.mean_amount("cents", "other")) == [None] * 3


@pytest.mark.parametrize(
    ("inclusive", "nan_as_null", "expected"),
    [(False, False, "llmmhlh"), (True, False, "lmmhhlh"), (False, True, "llmmhll")],
)
def test_bands_at_boundary_values(table, inclusive, nan_as_null, expected):
    df = table(
        [(9.99,), (10.0,), (10.01,), (30.0,), (30.01,), (None,), (math.nan,)],
        "x double",
    )
    bands = Bands(("l", "m", "h"), (10, 30), inclusive)
    assert "".join(values(df, bands.grade("x", nan_as_null=nan_as_null))) == expected


@pytest.mark.parametrize("bounds", [(10,), (30, 10), (10, 10)])
def test_bands_reject_invalid_bounds(bounds):
    with pytest.raises(ValueError):
        Bands(("low", "middle", "high"), bounds)


def test_date_parsers_accept_only_valid_dates_in_supported_formats(table):
    march_4 = date(2026, 3, 4)
    parseable = {
        "2026-03-04": (march_4, march_4),
        "2026-3-4": (None, march_4),
        " 2026-03-04 ": (None, march_4),
        "2024-02-29": (date(2024, 2, 29),) * 2,
        "0001-01-01": (date.min,) * 2,
    }
    unparseable = [
        None,
        "",
        "2026",
        "2026-02-29",
        "0000-01-01",
        "2026-03-04\n",
        "2026-03-04T00",
    ]
    cases = parseable | dict.fromkeys(
        [*unparseable, "04/03/2026", "２０２６-03-04"], (None, None)
    )
    df = table([(case,) for case in cases], "day string")
    parsed = F.struct(dates.parse_date_strict("day"), dates.parse_date_lenient("day"))
    assert values(df, parsed) == list(cases.values())


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Los_Angeles"])
def test_ingestion_dates_are_independent_of_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    timestamps = [datetime(2026, 6, 30, 23, 59, 59, 999_999), datetime(2026, 7, 1)]
    raw_df = session.range(1).select(
        F.explode(F.lit([str(ts) for ts in timestamps])).alias("at")
    )
    df = raw_df.select(F.col("at").cast("timestamp_ntz").alias("ingested_at"))
    assert values(df, dates.format_year_month("ingested_at")) == ["2026-06", "2026-07"]
    assert values(df, dates.ingestion_date()) == [ts.date() for ts in timestamps]
    assert values(df, dates.ingested_before("2026-07-01")) == [True, False]


def test_text_normalization(table):
    df = table([(" on-line 2 ",), ("straße\t",), ("通販",), (None,)], "x string")
    assert values(df, text.extract_ascii_letters("x")) == ["ONLINE", "STRAE", "", None]
    assert values(df, text.normalize_label("x")) == [
        "ON-LINE 2",
        "STRASSE\t",
        "通販",
        None,
    ]


def test_row_keys_with_and_without_placeholders(table):
    cases = {
        (17, "2026-01-02", "online"): ("17_20260102_ONL", "17_20260102_ONL"),
        (17, "2026-01-02", "🛒ßxy"): ("17_20260102_🛒SSX", "17_20260102_🛒SSX"),
        (17, "--", ""): ("17__", "17__X"),
        (17, "junk", None): ("17_junk", "17_junk_X"),
        (None, "2026-01-02", " retail"): ("20260102_ RE", "UNKNOWN"),
        (None, None, None): ("", "UNKNOWN"),
    }
    df = table(cases, "customer bigint, day string, channel string")
    keys = [
        text.row_key(*df.columns, placeholders=enabled) for enabled in (False, True)
    ]
    assert values(df, F.struct(*keys)) == list(cases.values())


def test_matching_labels_preserves_order_and_treats_null_as_false(table):
    df = table([(True, True), (None, True), (False, None)], "a boolean, b boolean")
    labels = matching_labels({"z": F.col("a"), "y": F.col("b")})
    assert values(df, labels) == [["z", "y"], ["y"], []]


def test_random_values_are_uniform_and_independent_of_partitioning(spark):
    def generate_samples(num_partitions, seed):
        df = spark.range(0, 6000, numPartitions=num_partitions)
        die = random_integer("id", 1, 6, seed, "die")
        coin = random_choice("id", "HT", seed, "coin")
        return df.select("id", die, coin).collect()

    outcomes = Counter((die, coin) for _, die, coin in generate_samples(1, seed=5))
    assert set(outcomes) == {(die, coin) for die in range(1, 7) for coin in "HT"}
    assert all(400 < count < 600 for count in outcomes.values())
    assert (
        to_multiset(generate_samples(1, seed=5))
        == to_multiset(generate_samples(7, seed=5))
        != to_multiset(generate_samples(7, seed=6))
    )
