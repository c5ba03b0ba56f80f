"""Small synthetic edge-case tables with ties, nulls, duplicates and malformed values."""

import json
import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tallyworks.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

AMOUNTS = [
    *(
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        0.01,
        -0.07,
        0.29,
        -100.0,
        99.99,
        100.0,
    ),
    *(100.01, 160.0, 1000.0, 1000.01, 1500.0, 3000.0, 3000.01, 999_999_999.99),
]
CUSTOMERS = [None, -1, 0, 1, 1, 1, 1, 1, 1, 2, 3, 4, 5, 2**53 + 1]
CHANNELS = [
    None,
    "",
    " ",
    "online",
    "online",
    "Online",
    " retail ",
    "on-line 2",
    "unknown",
    "ß",
]
CHANNELS += ["straße", "ﬁeld", "🛒app", "通販", "online\n", "tv", "x" * 2500 + "end"]
DATE_TEXTS = [
    None,
    "",
    "2026-01-31",
    "2026-02-01",
    "2026-02-01",
    "2026-04-30",
    "2024-02-29",
]
DATE_TEXTS += [
    "2026-02-29",
    "2026-1-5",
    " 2026-03-04 ",
    "2026-03-04\n",
    "0000-01-01",
    "0001-01-01",
]
DATE_TEXTS += [
    "1582-10-10",
    "2026-03",
    "2026-03-04 10:00",
    "٢٠٢٦-٠٣-٠٤",
    "20260304",
    "--",
]
ARRIVALS = [
    datetime(2026, 1, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 6, 30, 23, 59, 59, 999_999),
    datetime(2026, 7, 1),
    datetime(2026, 7, 1, 0, 0, 0, 1),
    datetime(2026, 10, 1),
    datetime(2027, 1, 4, 12),
]
CLEAN_DAY = datetime(2026, 5, 5)
SLAS = [None, -1, 0, 1, 4, 5, 24]
NAMES = [
    None,
    "",
    "orders",
    "Orders",
    "orders ",
    "stock",
    "raw_transactions",
    "customer_sales",
]
COLUMN_NAMES = [
    None,
    "",
    "amount",
    "Amount",
    "sale_id",
    "status",
    "ingested_at",
    "ｚ",
    "𝐚",
    "é",
]
TABLE_NAMES = [None, "", "ｚ.wide", "𝐚.bold", *[f"silver.t{i}" for i in range(40)]]


def tables(seed=7):
    """Generate rows for each input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_array(values):
        return choice([None, *[rng.choices(values, k=size) for size in (0, 1, 2, 5)]])

    def make_rows(count, *columns):
        rows = [
            tuple(
                column() if callable(column) else choice(column) for column in columns
            )
            for _ in range(count)
        ]
        return rows + rows[:5] + [rows[0]] * (count // 10)

    def make_payload():
        fields = {
            "name": choice([*NAMES, "orders", "orders", 7]),
            "owner": choice(["team", "team", "équipe", "", None, ["team"]]),
            "sla_hours": choice(
                [*SLAS, 8, 4.0, 4.5, "+12", "-2", "4.0", " 4", True, 2**31]
            ),
            "columns": sample_array([*COLUMN_NAMES, 7, ["amount"]]),
        }
        text = json.dumps(
            fields, ensure_ascii=choice([True, False]), indent=choice([None, 1])
        )
        return choice(
            [text] * 20 + [None, "", text[:-1], text + "x", f"[{text}]", repr(fields)]
        )

    days = [
        None,
        *[
            date(2026, 1, 28) + timedelta(step)
            for step in (0, 1, 2, 4, 5, 9, 40, 41, 99)
        ],
    ]
    statuses = [
        None,
        "",
        "pending",
        "failed",
        "failed",
        " completed ",
        "completed\t",
        "COMPLETED",
    ]
    sale_statuses = [None, "PENDING", "completed", *["COMPLETED"] * 7]
    flow_names = [None, *[f"flow{i}" for i in range(60)]]
    environments = [None, "dev", "prod", "prod", "prod", "Prod"]
    sources = [
        None,
        "unknown",
        "customer_sales",
        "engineers",
        "engineers",
        "vip_customers",
    ]
    targets = [
        None,
        "a",
        "a.b\n",
        "A.b",
        "../a.b",
        "_a._b",
        *[f"gold.t{i}" for i in range(14)],
    ]
    event_times = [
        None,
        *[ts - timedelta(hours=lag) for ts in ARRIVALS for lag in (1, 4)],
    ]
    modes = [None, "append", "overwrite", "Append"]
    return {
        "raw_transactions": make_rows(
            900,
            range(300),
            [*CUSTOMERS, 77],
            AMOUNTS,
            statuses + ["completed"] * 12,
            DATE_TEXTS,
            CHANNELS,
            ARRIVALS,
        ),
        "customer_sales": make_rows(
            300, range(60), CUSTOMERS, AMOUNTS, days, sale_statuses, ARRIVALS
        )
        + make_rows(
            60,
            range(9),
            range(10, 30),
            AMOUNTS[10:14],
            days[1:],
            ["COMPLETED"],
            [CLEAN_DAY],
        )
        + make_rows(
            6, range(9), range(30, 34), AMOUNTS[:4], days, ["COMPLETED"], ARRIVALS
        ),
        "vip_customers": make_rows(12, [None, 1, 3, 12, 99]),
        "engineers": make_rows(
            40,
            [None, "Ana"],
            [None, "", "ops", "Ops ", "straße"],
            [None, -3, 149, 150, 249, 250],
        ),
        "data_products": make_rows(
            20, NAMES, [None, "team"], lambda: sample_array(TABLE_NAMES), SLAS
        ),
        "flow_definitions": make_rows(
            120,
            flow_names,
            TABLE_NAMES,
            TABLE_NAMES,
            [None, "daily", ""],
            lambda: sample_array([None, "a", "b"]),
            environments,
        ),
        "connection_configs": make_rows(
            20, [None, "", " Host"], [None, -1, 5432], [None, 0, 30]
        ),
        "load_configs": make_rows(
            40, sources, targets, [None, None, 0, 50, 10_000], modes
        ),
        "data_contracts": make_rows(
            150, NAMES, [None, "", "team"], SLAS, lambda: sample_array(COLUMN_NAMES)
        ),
        "contract_documents": [
            (doc_id, make_payload(), choice(ARRIVALS)) for doc_id in range(800)
        ],
        "transaction_times": make_rows(150, range(320), event_times),
        "sale_times": make_rows(30, range(70), event_times),
    }


def write_file(path, table, rows):
    """Write rows as one Parquet file with the declared schema of ``table``."""
    fields = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_folder(data_dir, rows_by_table):
    """Write all input tables to ``data_dir``. Tables missing from ``rows_by_table`` are empty."""
    for table in SCHEMAS:
        write_file(
            table_path(str(data_dir), table), table, rows_by_table.get(table, [])
        )
    return str(data_dir)
