"""Tests that each estimate is within its stated error bound of the exact result."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallyworks.operators.sketches import frequent_values
from tallyworks.plans.estimates import reports
from tests.support import run_sql


def test_distinct_counts_are_within_five_percent(spark, any_dir):
    _, exact_rows = run_sql(
        any_dir,
        """
        SELECT
            if(amount > 3000, 'premium', if(amount > 1000, 'standard', 'basic')) AS tier,
            period, count(*), count(DISTINCT customer_id), count(DISTINCT transaction_id)
        FROM raw_transactions, unnest([strftime(ingested_at, '%Y-%m'), 'all']) AS spans(period)
        WHERE status = 'completed'
        GROUP BY ALL
        """,
    )
    estimates = sorted(reports.approx_tier_customers(spark, any_dir).collect())
    for estimate, expected in zip(estimates, sorted(exact_rows), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_quantiles_are_input_values_within_rank_tolerance(spark, any_dir):
    _, exact_rows = run_sql(
        any_dir,
        """
        SELECT upper(regexp_replace(channel, '[^A-Za-z]', '', 'g')), list(amount ORDER BY amount)
        FROM raw_transactions
        WHERE status = 'completed' AND isfinite(amount)
        GROUP BY ALL
        """,
    )
    estimates = defaultdict(list)
    for channel, *estimate in reports.approx_amount_quantiles(spark, any_dir).collect():
        estimates[channel].append(estimate)

    assert len(estimates) == len(exact_rows)
    for channel, amounts in exact_rows:
        percents, txn_counts, quantiles = zip(*sorted(estimates[channel]), strict=True)
        assert (percents, set(txn_counts)) == (reports.PERCENTS, {len(amounts)})
        assert list(quantiles) == sorted(quantiles)
        for percent, quantile in zip(percents, quantiles, strict=True):
            target_rank = len(amounts) * percent / 100
            tolerance = len(amounts) / 1000 + 1
            assert quantile in amounts
            assert bisect_left(amounts, quantile) <= target_rank + tolerance
            assert bisect_right(amounts, quantile) >= target_rank - tolerance


def test_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    num_rows = 3_000_000
    transactions = spark.range(0, num_rows, numPartitions=12).selectExpr(
        "double(id) AS amount",
        "'completed' AS status",
        "concat('web', id % 5) AS channel",
    )
    quantiles = reports.amount_quantiles(transactions).collect()
    assert [row[:3] for row in quantiles] == [
        ("WEB", percent, num_rows) for percent in reports.PERCENTS
    ]
    for row in quantiles:
        assert row.approx_amount == pytest.approx(
            num_rows * row.percent / 100, abs=num_rows / 1000
        )


def test_approx_ranks_are_within_one_percent_and_preserve_order(spark, any_dir):
    _, exact_rows = run_sql(
        any_dir,
        """
        SELECT customer_id, sum(round(amount * 100)) / 100 AS total, rank() OVER (ORDER BY -total)
        FROM customer_sales
        WHERE status = 'COMPLETED' AND isfinite(amount)
        GROUP BY customer_id
        """,
    )
    expected = {customer_id: (total, rank) for customer_id, total, rank in exact_rows}
    estimates = reports.approx_customer_ranks(spark, any_dir).collect()

    assert len(estimates) == len(expected)
    for customer_id, total, rank in estimates:
        assert total == expected[customer_id][0]
        assert 1 <= rank <= len(expected)
        assert abs(rank - expected[customer_id][1]) <= len(expected) / 100 + 1
    for lower, higher in pairwise(sorted({row[1:] for row in estimates})):
        assert lower[0] < higher[0] and lower[1] >= higher[1]


def assert_heavy_hitters(estimates, counts):
    num_rows = counts.total()
    assert {
        value for value, count in counts.items() if count > num_rows / 500
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert counts[value] >= num_rows / 1000
        assert abs(estimate - counts[value]) <= num_rows / 1000


def test_finds_all_heavy_hitter_customers(spark, any_dir):
    _, rows = run_sql(any_dir, "SELECT customer_id FROM raw_transactions")
    counts = Counter(customer_id for (customer_id,) in rows if customer_id is not None)
    assert_heavy_hitters(
        dict(reports.approx_heavy_customers(spark, any_dir).collect()), counts
    )


@pytest.mark.parametrize("partitions", [1, 70])
def test_finds_heavy_hitters_in_long_tailed_data(spark, partitions):
    """Each value k below 480 occurs 2k + 1 times; all remaining values are unique."""
    row_id = F.col("id")
    num_rows = 400_000
    num_common = 480
    value = F.when(row_id < num_common**2, F.floor(F.sqrt(row_id))).otherwise(row_id)
    df = spark.range(0, num_rows, numPartitions=partitions).select(value.alias("value"))
    counts = Counter(math.isqrt(n) if n < num_common**2 else n for n in range(num_rows))
    assert_heavy_hitters(dict(frequent_values(df, "value", 1 / 500).collect()), counts)
