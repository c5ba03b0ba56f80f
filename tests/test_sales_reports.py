"""Test sales reports against hand-computed results and equivalent Spark SQL queries."""

from datetime import date, datetime

import pytest

from tallyworks.plans.sales import customers, days, running, vip
from tallyworks.sources.tables import register_views
from tests import awkward_data
from tests.support import to_multiset, collect_tuples

# Completed sale amounts, keyed by customer ID and day of January.
AMOUNTS = {
    1: {1: 100, 2: 150, 4: 75},
    2: {2: 50, 3: 50},
    3: {1: 200},
    4: {5: 200},
    5: {1: 110, 2: 120, 3: 130, 4: 140},
    6: {1: 100, 2: 100, 3: 100, 4: 100},
    7: {1: 10, 2: 20, 3: 30, 4: 40, 5: 50, 6: 60},
}
REFERENCE_SQL = {
    customers.active_customers: """
        SELECT customer_id, count(DISTINCT sale_date), count(*) AS sales, avg(amount) AS mean
        FROM customer_sales WHERE status = 'COMPLETED' GROUP BY 1 HAVING sales > 3 AND mean > 100
    """,
    vip.vip_customer_txns: """
        SELECT DISTINCT sale.customer_id, count(*) FROM customer_sales AS sale
        SEMI JOIN vip_customers AS listed ON sale.customer_id = listed.customer_id GROUP BY 1
    """,
    vip.non_vip_customer_txns: """
        SELECT customer_id, count(*) FROM customer_sales
        ANTI JOIN vip_customers USING (customer_id) GROUP BY 1
    """,
}


def january_date(day):
    return date(2026, 1, day)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    sales = [
        (customer_id, float(amount), january_date(day), "COMPLETED")
        for customer_id, amounts_by_day in AMOUNTS.items()
        for day, amount in amounts_by_day.items()
    ]
    sales.append((1, 120.0, january_date(3), "FAILED"))
    tables = {
        "customer_sales": [
            (n, *sale, datetime(2026, 2, 1)) for n, sale in enumerate(sales[::-1])
        ],
        "vip_customers": [(1,), (3,), (3,), (99,), (None,)],
    }
    return awkward_data.write_folder(tmp_path_factory.mktemp("sales"), tables)


def test_top_sales_days_are_sorted_and_lag_includes_filtered_days(spark, data_dir):
    top_days = collect_tuples(days.top_sales_days(spark, data_dir))
    assert len(top_days) == 20
    assert top_days[:5] == [
        (1, january_date(2), 150, 100, 50),
        (1, january_date(1), 100, None, None),
        (1, january_date(4), 75, 150, -50),
        (2, january_date(2), 50, None, None),
        (2, january_date(3), 50, 50, 0),
    ]
    assert top_days[-3:] == [
        (7, january_date(4), 40, 30, 33.33),
        (7, january_date(3), 30, 20, 50),
        (7, january_date(2), 20, 10, 100),
    ]


def test_running_total_first20_returns_expected_totals(spark, data_dir):
    totals = [
        row.running_total
        for row in running.running_total_first20(spark, data_dir).collect()
    ]
    assert totals == [
        *(100, 250, 325, 50, 100, 200, 200, 110, 230, 360),
        *(500, 100, 200, 300, 400, 10, 30, 60, 100, 150),
    ]


def test_row_number_rank_and_dense_rank_handle_ties_differently(spark, data_dir):
    assert collect_tuples(
        customers.customer_total_ranks(spark, data_dir).orderBy("row_num")
    ) == [
        (5, 500, 1, 1, 1),
        (6, 400, 2, 2, 2),
        (1, 325, 3, 3, 3),
        (7, 210, 4, 4, 4),
        (3, 200, 5, 5, 5),
        (4, 200, 6, 5, 5),
        (2, 100, 7, 7, 6),
    ]


def test_active_customer_thresholds_are_exclusive(spark, data_dir):
    assert collect_tuples(customers.active_customers(spark, data_dir)) == [
        (5, 4, 4, 125)
    ]


def test_active_customers_are_sorted_by_avg_amount_descending(spark, small_dir):
    avg_amounts = [
        row.avg_amount for row in customers.active_customers(spark, small_dir).collect()
    ]
    assert len(avg_amounts) > 1
    assert avg_amounts == sorted(avg_amounts, reverse=True)


def test_vip_counts_include_every_status(spark, data_dir):
    assert to_multiset(vip.vip_customer_txns(spark, data_dir)) == to_multiset(
        [(1, 4), (3, 1)]
    )


@pytest.mark.parametrize("report", REFERENCE_SQL)
def test_report_matches_reference_sql(spark, data_dir, report):
    register_views(spark, data_dir, ["customer_sales", "vip_customers"])
    assert to_multiset(spark.sql(REFERENCE_SQL[report])) == to_multiset(
        report(spark, data_dir)
    )


def test_spark_sql_counts_returning_customers_per_cohort(spark, data_dir):
    register_views(spark, data_dir, ["customer_sales"])
    cohorts_df = spark.sql("""
        WITH spans AS (
            SELECT customer_id, min(sale_date) AS joined, max(sale_date) AS last_seen
            FROM customer_sales GROUP BY 1
        ), cohorts AS (
            SELECT day(joined) AS first_day, count(*) AS members,
                count_if(last_seen > joined) AS back
            FROM spans GROUP BY 1
        )
        SELECT first_day, back FROM cohorts ORDER BY members, first_day DESC
    """)
    assert collect_tuples(cohorts_df) == [(5, 0), (2, 1), (1, 4)]
