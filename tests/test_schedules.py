"""Test schedule parsing and validation of flow schedules against downstream SLAs."""

from tallyworks.functions.schedules import max_hours_between_runs
from tallyworks.plans.lineage.schedules import find_slow_flows, lineage_slow_flows
from tallyworks.registry import expected_sql
from tallyworks.sources.tables import SCHEMAS
from tests import awkward_data
from tests.support import assert_matches_sql, to_multiset

INVALID_SCHEDULES = [
    "99 99 * * *",
    "- * * * *",
    "*/0 * * * *",
    "5-1 * * * *",
    "0, * * * *",
    "0 6 30 2 *",
]
INVALID_NAME_SCHEDULES = [
    "0 6 * MON *",
    "0 6 * * JAN",
    "0 6 * * MONDAY",
    "0 6 * * */TUE",
    "@reboot",
]
INTERVAL_HOURS = {
    "hourly": 1,
    "*/10 * * * *": 1,
    " Daily ": 24,
    "15 3 * * *": 24,
    "0 6 * * 1": 168,
    "0 6 * * 7": 168,
    "0 6 28 * *": 744,
    "0 */2 * * *": 2,
    "0 6 * * 1-5": 72,
    "0 6,18 * * *": 12,
    "0,30 9-17 * * *": 16,
    "0 6 31 * *": 61 * 24,
    "0 0 1 * 3": 168,
    "0 0 29 2 *": 1461 * 24,
    "0 6 * * MON-FRI": 72,
    "0 6 * * sun,Wed": 96,
    "0 6 * * 1-fri/2": 72,
    "0 0 1 JAN,JUL *": 184 * 24,
    "@weekly": 168,
    "@yearly": 366 * 24,
    **dict.fromkeys(
        [
            None,
            "",
            "paused",
            "daily\n",
            "* * * *",
            *INVALID_SCHEDULES,
            *INVALID_NAME_SCHEDULES,
        ]
    ),
}


def test_max_hours_between_runs_returns_expected_intervals(table):
    schedules_df = table(
        [(schedule,) for schedule in INTERVAL_HOURS], "schedule string"
    )
    assert (
        dict(
            schedules_df.select(
                "schedule", max_hours_between_runs("schedule")
            ).collect()
        )
        == INTERVAL_HOURS
    )


def test_slow_flows_match_reference_sql_for_all_schedule_formats(spark, tmp_path):
    tables = {
        "flow_definitions": [
            ("flow", "a", "b", schedule, None, "prod") for schedule in INTERVAL_HOURS
        ],
        "data_products": [("orders", "team", ["b"], 1)],
    }
    data_dir = awkward_data.write_folder(tmp_path, tables)
    slow_flows_df = lineage_slow_flows(spark, data_dir)
    assert_matches_sql(slow_flows_df, data_dir, expected_sql(lineage_slow_flows))


def test_product_sla_propagates_to_upstream_flows(table):
    flows = [
        ("land", "a", "b", None, None, "prod"),
        ("land", "a", "b", "daily", ["copy"], "prod"),
        ("clean", "b", "c", "paused", None, "prod"),
        ("serve", "c", "d", "hourly", None, "prod"),
        ("archive", "d", "e", "monthly", None, "prod"),
        ("trial", "x", "d", "weekly", None, None),
    ]
    products_df = table([("orders", "team", ["d"], 1)], SCHEMAS["data_products"])
    assert to_multiset(
        find_slow_flows(table(flows, SCHEMAS["flow_definitions"]), products_df)
    ) == to_multiset(
        [
            ("land", "a", "b", "daily", 24, 1, "too_slow"),
            ("clean", "b", "c", "paused", None, 1, "unknown_schedule"),
        ]
    )
