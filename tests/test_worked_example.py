"""Check the reports against hand-calculated results for six synthetic members.

    member  recency  frequency  monetary  diversity    r f m   tier
    1             1         10      3040          2    4 4 4   VIP
    2            10          5       580          2    4 4 1   Loyal Customers
    3, 4         89          3      1200          1    3 2 3   Loyal Customers
    5           335          2      1000          1    1 1 2   Ordinary Buyers
    6           361          1        10          1    1 1 1   Lost Customers

The quartile boundaries are 29.75, 89, 273.5 for recency; 2.25, 3, 4.5 for frequency; 685, 1100, 1200 for spend; and
5, 8, 8.75 for the total score. Members 3 and 4 tie and fall on a boundary of each metric. Member 2 is equidistant
from two k-means centroids. Members 1, 2 and 5 are boundary cases for the threshold rule.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import numpy as np
import pytest

from tests import shop
from tests.support import assert_same_rows, collect_rows
from tillmark.cli import discover_jobs

VIP = "VIP"
LOYAL = "Loyal Customers"
ORDINARY = "Ordinary Buyers"
LOST = "Lost Customers"
AT_RISK = "At Risk/ Lost"
REGULAR = "New/ Regular Customers"
BREAD, WINE, UNPRICED, UNLISTED = 1, 2, 3, 99

# Member, date, product, quantity and expected line amount.
LINES = [
    *[(1, date(2024, 1, 10), BREAD, 1, 10)] * 4,
    *[(1, date(2024, 12, 30), WINE, 1, 500)] * 6,
    *[(2, date(2024, 10, 2), BREAD, 2, 20)] * 4,
    (2, date(2024, 12, 21), WINE, 1, 500),
    *[(3, date(2024, 1, 20), BREAD, 1, 10)] * 2,
    (3, date(2024, 10, 3), BREAD, 118, 1180),
    (4, date(2024, 10, 3), BREAD, 120, 1200),
    (4, date(2024, 10, 3), UNLISTED, 1, None),
    (4, None, UNPRICED, 1, None),
    (5, date(2024, 1, 31), WINE, 3, 1500),
    (5, date(2024, 1, 31), WINE, -1, -500),
    (6, date(2024, 1, 5), BREAD, 1, 10),
    (6, None, None, 1, None),
    (None, date(2024, 12, 31), BREAD, 1, 10),
]

# Each member's label under KMeans, GMM, Agglomerative, Hierarchical, RFM and SparkKMeans.
LABELS = {
    1: (2, 2, 0, 1, 3, 0),
    2: (0, 2, 0, 1, 3, 0),
    3: (1, 1, 3, 4, 1, 1),
    4: (1, 1, 3, 4, 1, 1),
    5: (1, 1, 3, 4, 0, 2),
    6: (0, 0, 3, 4, 0, 3),
}

# Keyed by the cluster's member IDs: size, mean recency, frequency and spend, percentage of members, and caption body.
CLUSTER_SUMMARIES = {
    "1": (1, 1.0, 10.0, 3040.0, 16.67, "1 days\n10 orders\n$3040\n1 customers (16.7%)"),
    "5": (
        1,
        335.0,
        2.0,
        1000.0,
        16.67,
        "335 days\n2 orders\n$1000\n1 customers (16.7%)",
    ),
    "6": (1, 361.0, 1.0, 10.0, 16.67, "361 days\n1 orders\n$10\n1 customers (16.7%)"),
    "12": (2, 5.5, 7.5, 1810.0, 33.33, "6 days\n8 orders\n$1810\n2 customers (33.3%)"),
    "26": (
        2,
        185.5,
        3.0,
        295.0,
        33.33,
        "186 days\n3 orders\n$295\n2 customers (33.3%)",
    ),
    "34": (
        2,
        89.0,
        3.0,
        1200.0,
        33.33,
        "89 days\n3 orders\n$1200\n2 customers (33.3%)",
    ),
    "345": (
        3,
        171.0,
        8 / 3,
        3400 / 3,
        50.0,
        "171 days\n3 orders\n$1133\n3 customers (50.0%)",
    ),
    "3456": (
        4,
        218.5,
        2.25,
        852.5,
        66.67,
        "218 days\n2 orders\n$852\n4 customers (66.7%)",
    ),
}
CLUSTER_MEMBERS = {
    "KMeans": {0: "26", 1: "345", 2: "1"},
    "GMM": {0: "6", 1: "345", 2: "12"},
    "Agglomerative": {0: "12", 3: "3456"},
    "Hierarchical": {1: "12", 4: "3456"},
    "SparkKMeans": {0: "12", 1: "34", 2: "5", 3: "6"},
}
CLUSTERS = [
    (method, label, CLUSTER_SUMMARIES[members])
    for method, clusters in CLUSTER_MEMBERS.items()
    for label, members in clusters.items()
]
TIERS = [
    (VIP, 1, 1.0, 10.0, 3040.0, 2.0, 100 / 6),
    (LOYAL, 3, 188 / 3, 11 / 3, 2980 / 3, 4 / 3, 50.0),
    (ORDINARY, 1, 335.0, 2.0, 1000.0, 1.0, 100 / 6),
    (LOST, 1, 361.0, 1.0, 10.0, 1.0, 100 / 6),
]

EXPECTED = {
    "rfm_tier_report": TIERS,
    "order_tier_report": TIERS,
    "input_shapes": [
        ("purchase_lines", 26, 5, 3),
        ("products", 3, 4, 1),
        ("uploaded_products", 0, 4, 0),
    ],
    "score_distribution": [
        *[("R", 1, 2), ("R", 3, 2), ("R", 4, 2)],
        *[("F", 1, 2), ("F", 2, 2), ("F", 4, 2)],
        *[("M", 1, 2), ("M", 2, 1), ("M", 3, 2), ("M", 4, 1)],
    ],
    "tier_shares": [
        *[(1, VIP, 1, 100 / 6), (5, ORDINARY, 1, 100 / 6), (6, LOST, 1, 100 / 6)],
        *[(member, LOYAL, 3, 50.0) for member in (2, 3, 4)],
    ],
    # The 2 October cutoff includes member 2 but excludes member 4 by a day. Total scores at cutoff: 7, 10, 5, -, 9, 3.
    "tier_migration": [
        *[(LOYAL, VIP, 1), (VIP, LOYAL, 1), (ORDINARY, LOYAL, 1)],
        *[("New", LOYAL, 1), (LOYAL, ORDINARY, 1), (LOST, LOST, 1)],
    ],
    # Total scores: 9, -, 7, -, 10, 3 in January; 6, 9, 11, 9, 6, 3 in October; 12, 9, 9, 7, 4, 3 in December.
    "monthly_tier_backfill": [
        *[("2024-01", *row) for row in [(VIP, 1, 1000), (LOYAL, 2, 60), (LOST, 1, 10)]],
        *[
            ("2024-10", *row)
            for row in [
                (VIP, 1, 1200),
                (LOYAL, 2, 1280),
                (ORDINARY, 2, 1040),
                (LOST, 1, 10),
            ]
        ],
        *[
            ("2024-12", *row)
            for row in [
                (VIP, 1, 3040),
                (LOYAL, 3, 2980),
                (ORDINARY, 1, 1000),
                (LOST, 1, 10),
            ]
        ],
    ],
    "rfm_codes_by_cohort": [
        (1, "2024-01", 0, 3, 3, 6, 3, False),
        (3, "2024-01", 1, 2, 2, 5, 2, False),
        (5, "2024-01", 2, 1, 1, 4, 1, False),
        (6, "2024-01", 3, 0, 0, 3, 0, False),
        (2, "2024-10", 0, 3, 0, 3, 0, False),
        (4, "2024-10", 3, 0, 3, 6, 3, False),
    ],
    "rfm_scores_by_category": [
        ("Bakery", 1, 356, 4, 40, 2, 3, 1, ORDINARY),
        ("Bakery", 2, 90, 4, 80, 3, 3, 2, LOYAL),
        ("Bakery", 3, 89, 3, 1200, 4, 2, 3, LOYAL),
        ("Bakery", 4, 89, 1, 1200, 4, 1, 3, LOYAL),
        ("Bakery", 6, 361, 1, 10, 1, 1, 1, LOST),
        ("Drinks", 1, 0, 6, 3000, 4, 4, 4, VIP),
        ("Drinks", 2, 9, 1, 500, 3, 1, 1, ORDINARY),
        ("Drinks", 5, 334, 2, 1000, 1, 2, 2, ORDINARY),
    ],
    "threshold_sweep": [
        *[
            (1, VIP, 1, 3040),
            (1, LOYAL, 1, 580),
            (1, REGULAR, 2, 2400),
            (1, AT_RISK, 2, 1010),
        ],
        *[
            (2, VIP, 1, 3040),
            (2, LOYAL, 3, 2980),
            (2, REGULAR, 1, 1000),
            (2, AT_RISK, 1, 10),
        ],
    ],
    "rule_crosstab": [
        (VIP, VIP, VIP, 1, 3040),
        (LOYAL, REGULAR, LOYAL, 1, 580),
        (LOYAL, REGULAR, REGULAR, 2, 2400),
        (ORDINARY, REGULAR, AT_RISK, 1, 1000),
        (LOST, REGULAR, AT_RISK, 1, 10),
    ],
    "segment_actions": [
        (1, VIP, 1, 'Say "hi"'),
        (1, VIP, 2, "Gift"),
        *[(m, REGULAR, None, None) for m in range(2, 7)],
    ],
    "seven_segment_sizes": [
        ("Champions", 1, 3040),
        (LOYAL, 1, 580),
        ("Regular", 2, 2400),
        (LOST, 2, 1010),
    ],
    "member_advice": [
        (1, 1, 10, 3040, 2, None),
        (2, 10, 5, 580, 0, "Wait"),
        (3, 89, 3, 1200, 1, "Write"),
        (4, 89, 3, 1200, 1, "Write"),
        (5, 335, 2, 1000, 1, "Write"),
        (6, 361, 1, 10, 0, "Wait"),
    ],
    "label_lines": [
        (m, day, product, amount, *LABELS[m])
        for m, day, product, _, amount in LINES[:-1]
    ],
    "method_summaries": [
        *[
            (method, str(label), summary[0], summary[4])
            for method, label, summary in CLUSTERS
        ],
        *[("RFM", label, 2, 33.33) for label in "013"],
    ],
    "method_share_matrix": [
        (0, 33.33, 16.67, 33.33, 33.33, 33.33, 33.33),
        (1, 50.0, 50.0, 66.67, 66.67, 33.33, 33.33),
        (2, 16.67, 33.33, None, None, 33.33, 16.67),
        (3, None, None, None, None, None, 16.67),
    ],
    "cluster_profiles": [
        (method, label, *summary[:5]) for method, label, summary in CLUSTERS
    ],
    "export_assignments": [
        (1, *LABELS[1], 12, VIP, 16.67, 33.33, 33.33, 33.33, 33.33, 33.33),
        (2, *LABELS[2], 9, LOYAL, 33.33, 33.33, 33.33, 33.33, 33.33, 33.33),
        (3, *LABELS[3], 8, LOYAL, 50.0, 50.0, 66.67, 66.67, 33.33, 33.33),
        (4, *LABELS[4], 8, LOYAL, 50.0, 50.0, 66.67, 66.67, 33.33, 33.33),
        (5, *LABELS[5], 4, ORDINARY, 50.0, 50.0, 66.67, 66.67, 33.33, 16.67),
        (6, *LABELS[6], 3, LOST, 33.33, 16.67, 66.67, 66.67, 33.33, 16.67),
    ],
    "profile_bubbles": [
        *[
            ("Tiers", tier, recency, monetary, frequency)
            for tier, _, recency, frequency, monetary, *_ in TIERS
        ],
        *[
            (method, f"Cluster {label}", summary[1], summary[3], 3 * summary[2])
            for method, label, summary in CLUSTERS
        ],
    ],
    "profile_captions": [
        ("Tiers", VIP, 1, "VIP\n1 days\n10 orders\n3040 $\n1 customers (16.67%)"),
        (
            "Tiers",
            LOYAL,
            3,
            "Loyal Customers\n63 days\n4 orders\n993 $\n3 customers (50.00%)",
        ),
        (
            "Tiers",
            ORDINARY,
            1,
            "Ordinary Buyers\n335 days\n2 orders\n1000 $\n1 customers (16.67%)",
        ),
        (
            "Tiers",
            LOST,
            1,
            "Lost Customers\n361 days\n1 orders\n10 $\n1 customers (16.67%)",
        ),
        *[
            (method, f"Cluster {label}", summary[0], f"Cluster {label}\n{summary[5]}")
            for method, label, summary in CLUSTERS
        ],
    ],
    "cluster_tier_overlap": [
        (method, label, *row)
        for method, clusters in {
            **CLUSTER_MEMBERS,
            "RFM": {0: "56", 1: "34", 3: "12"},
        }.items()
        for label, members in clusters.items()
        for row in {
            "1": [(VIP, 1, 1.0, True)],
            "5": [(ORDINARY, 1, 1.0, True)],
            "6": [(LOST, 1, 1.0, True)],
            "12": [(VIP, 1, 0.5, True), (LOYAL, 1, 0.5, False)],
            "26": [(LOYAL, 1, 0.5, True), (LOST, 1, 0.5, False)],
            "34": [(LOYAL, 2, 1.0, True)],
            "56": [(ORDINARY, 1, 0.5, True), (LOST, 1, 0.5, False)],
            "345": [(LOYAL, 2, 2 / 3, True), (ORDINARY, 1, 1 / 3, False)],
            "3456": [
                (LOYAL, 2, 0.5, True),
                (ORDINARY, 1, 0.25, False),
                (LOST, 1, 0.25, False),
            ],
        }[members]
    ],
    "cluster_category_spend": [
        *[(0, "Bakery", 5, 2, 90), (0, "Drinks", 1, 1, 500), (0, None, 1, 1, 0)],
        *[(1, "Bakery", 4, 2, 2400), (1, "Drinks", 2, 1, 1000), (1, None, 2, 1, 0)],
        *[(2, "Bakery", 4, 1, 40), (2, "Drinks", 6, 1, 3000)],
    ],
    "member_product_recommendations": [
        (6, 1, 0, WINE, "Wine", "Drinks", 1, 1 / 2),
        (3, 1, 1, WINE, "Wine", "Drinks", 1, 1 / 3),
        (4, 1, 1, WINE, "Wine", "Drinks", 1, 1 / 3),
        (5, 1, 1, BREAD, "Bread", "Bakery", 2, 2 / 3),
        *[(member, 2, 1, UNPRICED, None, None, 1, 1 / 3) for member in (3, 5)],
    ],
    "winback_offers": [
        (5, 336, 1000, WINE, "Wine", 500, 2, date(2024, 1, 31)),
        (6, 362, 10, BREAD, "Bread", 10, 1, date(2024, 1, 5)),
    ],
}


def make_single_axis_model(method, axis, positions):
    """Build an unscaled model whose centroids differ along a single feature axis."""
    weight, covariance = (
        (0.25, np.eye(4).ravel().tolist()) if method == "GMM" else (None, None)
    )
    components = [
        (label, weight, (np.eye(4)[axis] * position).tolist(), covariance)
        for label, position in positions.items()
    ]
    return method, [0.0] * 4, [1.0] * 4, components


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently and yield futures of their rows, keyed by job name."""
    orders = [
        (i, member, day and datetime(*day.timetuple()[:3], 23), 1.0)
        for i, (member, day, *_) in enumerate(LINES)
    ]
    line_items = [
        (i, product, count + 0.9 * np.sign(count))
        for i, (_, _, product, count, _) in enumerate(LINES)
    ]
    data_dir = shop.write_tables(
        tmp_path_factory.mktemp("worked"),
        purchase_lines=[
            (member, day and str(day), *item_fields, shop.NOON)
            for member, day, *item_fields, _ in LINES
        ],
        products=[
            (BREAD, "Bread", 10, "Bakery"),
            (WINE, "Wine", 500, "Drinks"),
            (UNPRICED, None, None, None),
        ],
        uploaded_products=[],
        orders=[*orders, (100, 7, shop.NOON, 1.0)],
        lineitem=[*line_items, (101, WINE, 5.0)],
        part=[
            (BREAD, "", "Bakery", 9.995),
            (WINE, "", "Drinks", 500.004),
            (UNPRICED, "", None, np.nan),
        ],
        threshold_settings=[(1, 90, 10, 2000), (2, 90, 6, 1999), (3, None, 10, 2000)],
        segment_playbook=[
            (VIP, 2, "Gift"),
            (VIP, 1, 'Say "hi"'),
            ("new/ regular customers", 1, "Unused"),
        ],
        cluster_playbook=[(0, "Wait"), (1, "Write"), (3, "Unused")],
        saved_models=[
            make_single_axis_model("KMeans", 2, {1: 1160, 0: 0, 2: 3000, 3: 99_999}),
            make_single_axis_model("GMM", 1, {0: 1, 1: 2.5, 2: 6, 3: 50}),
            make_single_axis_model("Agglomerative", 3, {3: 1, 0: 2, 1: 8, 2: 9}),
            make_single_axis_model("Hierarchical", 3, {4: 1, 1: 2, 2: 8, 3: 9}),
            make_single_axis_model("SparkKMeans", 0, {0: 0, 1: 100, 2: 330, 3: 370}),
        ],
    )
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda job: collect_rows(job(spark, data_dir)), discover_jobs()[name]
            )
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
