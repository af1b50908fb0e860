"""Small synthetic retail dataset with deliberate nulls, duplicates, malformed data and extreme values."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us")
VECTOR = pa.list_(DOUBLE)
COMPONENT = pa.struct(
    {"cluster_label": LONG, "weight": DOUBLE, "centre": VECTOR, "covariance": VECTOR}
)
CATALOGUE_FIELDS = {
    "product_id": LONG,
    "product_name": TEXT,
    "price": pa.decimal128(18, 2),
    "category": TEXT,
}
RFM_FIELDS = {"recency": INT, "frequency": INT, "monetary": DOUBLE}
SCHEMAS = {
    "purchase_lines": {
        "member_number": LONG,
        "purchase_date": TEXT,
        "product_id": LONG,
        "item_count": INT,
        "received_at": TIME,
    },
    "products": CATALOGUE_FIELDS,
    "uploaded_products": CATALOGUE_FIELDS,
    "upload_files": {
        "file_id": LONG,
        "slot": TEXT,
        "file_name": TEXT,
        "uploaded_at": TIME,
        "file_bytes": pa.binary(),
    },
    "score_requests": {
        "request_id": LONG,
        "requested_at": TIME,
        "r": INT,
        "f": INT,
        "m": INT,
        "note": TEXT,
    },
    "value_requests": {
        "request_id": LONG,
        "requested_at": TIME,
        **RFM_FIELDS,
        "note": TEXT,
    },
    "new_customers": {
        "prospect_id": LONG,
        "received_at": TIME,
        **RFM_FIELDS,
        "category_diversity": INT,
    },
    "saved_models": {
        "method_name": TEXT,
        "means": VECTOR,
        "deviations": VECTOR,
        "components": pa.list_(COMPONENT),
    },
    "segment_playbook": {"segment": TEXT, "action_no": INT, "action_text": TEXT},
    "cluster_playbook": {"cluster_label": LONG, "advice": TEXT},
    "threshold_settings": {
        "setting_id": LONG,
        "r_thresh": INT,
        "f_thresh": INT,
        "m_thresh": INT,
    },
    "events": {"ts": TIME, "user_id": LONG, "event_type": TEXT, "value": DOUBLE},
    "lineitem": {"l_orderkey": LONG, "l_partkey": LONG, "l_quantity": DOUBLE},
    "orders": {
        "o_orderkey": LONG,
        "o_custkey": LONG,
        "o_orderdate": TIME,
        "o_totalprice": DOUBLE,
    },
    "part": {
        "p_partkey": LONG,
        "p_name": TEXT,
        "p_brand": TEXT,
        "p_retailprice": DOUBLE,
    },
}

NOON = datetime(2025, 6, 30, 12)
INVALID_DATES = [
    "",
    " 2025-01-02",
    "2025-01-02\n",
    "2025-02-30",
    "2025-1-02",
    "0000-01-01",
    "２０２５-01-02",
    'a,"b"',
]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = pa.schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Write each table as a Parquet file in `data_dir` and return the directory path."""
    for table_name, table_rows in rows.items():
        write_table(data_dir / f"{table_name}.parquet", table_name, table_rows)
    return str(data_dir)


def products() -> list[tuple]:
    """Return 30 products in eight categories, plus edge cases with nulls or near-duplicate category names."""
    regular_products = [
        (i, f"item {i}", Decimal(137 * i + 99) / 100, f"aisle {i % 8}")
        for i in range(30)
    ]
    return regular_products + [
        (30, 'tray, 9"\nlarge', None, "Aisle 1"),
        (31, None, Decimal("250.00"), None),
        (32, "crème", Decimal("0.01"), "aisle 1 "),
    ]


def purchase_lines() -> list[tuple]:
    """Generate seven months of purchase lines, skewed so that one trade account has about a third of them."""
    rng = random.Random(1)

    def make_line(member: int | None, first_day: int, last_day: int) -> tuple:
        day = date(2024, 12, 1) + timedelta(rng.randint(first_day, last_day))
        received_at = min(
            datetime(day.year, day.month, day.day, 2)
            + timedelta(rng.choice([1] * 9 + [70])),
            NOON,
        )
        product_id = rng.choice([*range(33), 0, 0, 999, None])
        item_count = rng.choice([1, 1, 2, 3, 24, 0, -2, None])
        return member, day.isoformat(), product_id, item_count, received_at

    lines = []
    for member in range(7_000_000_000, 7_000_000_240):
        first_day, last_day = sorted(rng.choices(range(205), k=2))
        lines += [
            make_line(member, first_day, last_day)
            for _ in range(1 + int(rng.expovariate(1 / 8)))
        ]
    lines += rng.sample(lines, 40)
    lines += [make_line(1, 0, 205) for _ in range(len(lines) // 2)] + [
        make_line(None, 0, 205) for _ in range(40)
    ]
    lines += [
        (member, date_text, 3, 1, NOON)
        for date_text in [*INVALID_DATES, None]
        for member in (2, 7_000_000_001, None)
    ]
    return lines + [
        (3, "2025-03-09", 999, 1, NOON),
        (4, "2025-03-09", None, 1, NOON),
        (5, "2024-02-29", 31, -3, NOON),
        (6, "2025-03-09", 999, 1, NOON),
        (None, "2024-07-04", 1, 1, NOON),
        (None, "2025-06-29", 1, 1, NOON),
    ]


def saved_models() -> list[tuple]:
    """Generate the five saved models, with components out of label order and one duplicate leaf centre."""
    rng = np.random.default_rng(2)
    scaler = [90.0, 8.0, 700.0, 4.0], [55.0, 7.0, 900.0, 2.5]

    def make_components(labels: list[int]) -> list[tuple]:
        return [(label, None, rng.normal(size=4).tolist(), None) for label in labels]

    covariances = [
        (factor @ factor.T / 4 + np.eye(4) / 2).ravel().tolist()
        for factor in rng.normal(size=(4, 4, 4))
    ]
    mixture = [
        (label, (label + 1) / 10, centre, covariances[label])
        for label, _, centre, _ in make_components([2, 0, 3, 1])
    ]
    leaves = make_components([0, 1, 2, 3] * 4)
    leaves.append((3, *leaves[0][1:]))
    return [
        ("KMeans", *scaler, make_components([3, 1, 0, 2])),
        ("GMM", *scaler, mixture),
        ("Agglomerative", *scaler, leaves),
        ("Hierarchical", *scaler, [(4 - label, *rest) for label, *rest in leaves]),
        (
            "SparkKMeans",
            scaler[0],
            [60.0, 8.0, 950.0, 3.0],
            make_components([0, 1, 2, 3]),
        ),
    ]


def _random_rfm_values(rng: random.Random) -> tuple:
    return (
        rng.choice([None, -1, 45, 46, 90, 270, 271, 9999, *rng.sample(range(300), 8)]),
        rng.choice([None, 0, 5, 10, *rng.sample(range(30), 8)]),
        rng.choice(
            [
                None,
                math.nan,
                math.inf,
                -50.0,
                1e3,
                3e3,
                2e7,
                *(rng.uniform(0, 4000) for _ in range(12)),
            ]
        ),
    )


def tables() -> dict[str, list[tuple]]:
    """Generate rows for every table except `upload_files`, keyed by table name."""
    rng = random.Random(3)

    def random_timestamp() -> datetime:
        return datetime(2025, 3, 5) + timedelta(seconds=rng.uniform(0, 9 * 86400))

    def maybe_corrupt(value: object, *edge_cases: object) -> object:
        return rng.choice([None, *edge_cases]) if rng.random() < 0.12 else value

    scores = [None, 0, 1, 2, 3, 4, 5]
    rfm_combinations = [(r, f, m) for r in scores for f in scores for m in scores]
    score_requests = [
        (i, random_timestamp(), *rfm, maybe_corrupt("plain", 'a "note",\nüber'))
        for i, rfm in enumerate(rfm_combinations)
    ]
    value_requests = [
        (i, random_timestamp(), *_random_rfm_values(rng), None) for i in range(300)
    ]
    catalogue = products()
    return {
        "purchase_lines": purchase_lines(),
        "products": catalogue,
        "uploaded_products": catalogue[8:]
        + catalogue[9:12]
        + [(9, "other", Decimal(5), "new"), (None, "x", 1, "x")],
        "score_requests": score_requests + score_requests[::9],
        "value_requests": value_requests + value_requests[::9],
        "new_customers": [
            (
                i,
                random_timestamp(),
                *_random_rfm_values(rng),
                maybe_corrupt(rng.randint(0, 9)),
            )
            for i in range(300)
        ],
        "saved_models": saved_models(),
        "segment_playbook": [
            ("VIP", 1, 'Say "hi",\nthen go'),
            ("VIP", 2, "Gift"),
            ("loyal customers", 1, "Unused"),
        ],
        "cluster_playbook": [(0, "Wait"), (1, "Write"), (3, "Call"), (9, "Unused")],
        "threshold_settings": [
            (1, 90, 10, 2000),
            (2, 90, 10, 2000),
            (3, 1, 1, 1),
            (4, 45, 7, 301),
            (5, 2**31 - 1, 3, 2**31 - 1),
            (6, 0, 10, 2000),
            (7, 30, None, -5),
        ],
        "events": [
            (
                maybe_corrupt(random_timestamp()),
                maybe_corrupt(rng.randint(0, 90)),
                maybe_corrupt("view"),
                maybe_corrupt(rng.random(), math.nan),
            )
            for _ in range(300)
        ]
        + [
            (None, 500, None, math.nan),
            (datetime(2025, 3, 9, 2, 30), 501, "view", 1.0),
        ],
        "orders": [
            (
                i,
                maybe_corrupt(rng.randint(0, 120)),
                maybe_corrupt(random_timestamp() + timedelta(i % 90)),
                price,
            )
            for i, price in enumerate(
                [None, math.nan, math.inf, -2.675, *(7.125 * n for n in range(396))]
            )
        ],
        "lineitem": [
            (
                rng.randint(20, 420),
                maybe_corrupt(rng.randint(0, 22)),
                maybe_corrupt(rng.uniform(-2, 9), math.nan, math.inf),
            )
            for _ in range(1200)
        ],
        "part": [
            (
                i,
                "part",
                maybe_corrupt(f"brand {i % 5}"),
                maybe_corrupt(i + 1.005, math.nan, math.inf),
            )
            for i in range(20)
        ],
    }
