"""Test daily customer sampling and seeded synthetic data generation."""

import re
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.sampling import sample_per_group
from tallyworks.plans.sales.days import daily_customer_sample, sample_daily_customers
from tallyworks.sources import synthetic
from tallyworks.sources.tables import SCHEMAS, read_sales
from tests.support import to_multiset, values


def test_daily_sample_has_bounded_size_and_matches_source_counts(spark, any_dir):
    txn_counts = defaultdict(Counter)
    sampled_by_day = defaultdict(list)
    for sale in (
        read_sales(spark, any_dir).dropna(subset=["sale_date", "customer_id"]).collect()
    ):
        txn_counts[sale.sale_date][sale.customer_id] += 1
    for day, customer_id, txns, day_customers in daily_customer_sample(
        spark, any_dir
    ).collect():
        assert (txns, day_customers) == (
            txn_counts[day][customer_id],
            len(txn_counts[day]),
        )
        sampled_by_day[day].append(customer_id)

    assert sampled_by_day.keys() == txn_counts.keys()
    for day, customer_ids in sampled_by_day.items():
        assert (
            min(2, len(txn_counts[day]))
            <= len(set(customer_ids))
            == len(customer_ids)
            <= 5
        )


def test_sample_depends_on_seed_not_partitioning_or_duplicates(spark, small_dir):
    def collect_sample(df, seed):
        return to_multiset(
            sample_daily_customers(df, seed=seed).select("sale_date", "customer_id")
        )

    sales_df = read_sales(spark, small_dir)
    shuffled_df = sales_df.union(sales_df.filter("amount > 300")).repartition(5)
    assert (
        collect_sample(sales_df, seed=1)
        == collect_sample(shuffled_df, seed=1)
        != collect_sample(sales_df, seed=2)
    )


def test_sample_sizes_and_members_are_uniformly_distributed(spark):
    id_col = F.col("id")
    df = (
        spark.range(20_000)
        .select(id_col % 2000, F.floor(id_col / 2000))
        .toDF("day", "who")
    )
    sampled_rows = sample_per_group(df, "day", "who", (2, 5)).collect()
    size_counts = Counter(Counter(row.day for row in sampled_rows).values())
    member_counts = Counter(row.who for row in sampled_rows)
    assert size_counts == pytest.approx(dict.fromkeys(range(2, 6), 500), rel=0.15)
    assert member_counts == pytest.approx(dict.fromkeys(range(10), 700), rel=0.15)


@pytest.mark.parametrize(
    ("name", "generate"),
    [
        ("customer_sales", synthetic.generate_sales),
        ("raw_transactions", synthetic.generate_transactions),
    ],
)
def test_generated_tables_match_schema_and_are_independent_of_partitioning(
    spark, name, generate
):
    single_partition_df, multi_partition_df = (
        generate(spark, 200, partitions=n) for n in (1, 8)
    )
    assert (
        single_partition_df.schema.simpleString()
        == StructType.fromDDL(SCHEMAS[name]).simpleString()
    )
    assert to_multiset(single_partition_df) == to_multiset(multi_partition_df)


def test_generated_sales_have_two_to_five_distinct_customers_per_day(spark):
    sales = synthetic.generate_sales(spark, days=600).collect()
    daily_counts = Counter(sale.sale_date for sale in sales)
    assert (min(daily_counts), len(daily_counts)) == (date(2026, 1, 1), 600)
    assert set(daily_counts.values()) == {2, 3, 4, 5}
    assert len({(sale.sale_date, sale.customer_id) for sale in sales}) == len(sales)
    assert {sale.customer_id for sale in sales} == set(range(1, 10))
    assert {sale.amount for sale in sales} <= set(range(10, 501))
    assert 0.55 < sum(sale.status == "COMPLETED" for sale in sales) / len(sales) < 0.65


def test_generated_transactions_cover_expected_value_ranges(spark):
    transactions_df = synthetic.generate_transactions(spark, 20_000)
    days = set(values(transactions_df, "transaction_date"))
    assert len(days) == 12 * 28
    assert all(re.fullmatch(r"2026-[01]\d-[012]\d", day) for day in days)
    assert set(values(transactions_df, "customer_id")) == set(range(1, 1001))
    assert set(values(transactions_df, "amount")) <= set(range(1, 5001))
    assert set(values(transactions_df, "channel")) == set(synthetic.CHANNELS)
