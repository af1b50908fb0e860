"""Business rules for assigning customers to segments.

Conditions are evaluated in order and the first match applies. In the segment rules, comparisons with
null or NaN never match, so incomplete rows are assigned the default segment instead of being dropped.
"""

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from tillmark.functions import ColumnOrName, as_column
from tillmark.functions.numbers import without_nan

# Tiers and marketing segments, highest ranked first.
TIERS = ("VIP", "Loyal Customers", "Ordinary Buyers", "Lost Customers")
SEGMENTS = ("VIP", "Loyal Customers", "At Risk/ Lost", "New/ Regular Customers")
AT_RISK = SEGMENTS[2]

# Decision boundaries of `threshold_segment`, as multiples of each threshold.
THRESHOLD_MULTIPLES = {
    "recency": (0.5, 1, 3),
    "frequency": (0.5, 1),
    "monetary": (0.5, 1.5),
}


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for recency (days), frequency (purchase lines) and monetary value (spend). Each must be at least 1."""

    recency: float = 90
    frequency: float = 10
    monetary: float = 2000

    def __post_init__(self) -> None:
        for metric, value in asdict(self).items():
            if value is None or not 1 <= value < math.inf:
                raise ValueError(
                    f"the {metric} threshold must be a number of at least 1, not {value}"
                )

    def segment(
        self,
        recency: ColumnOrName = "recency",
        frequency: ColumnOrName = "frequency",
        monetary: ColumnOrName = "monetary",
    ) -> Column:
        """Apply `threshold_segment` with these thresholds."""
        return threshold_segment(
            recency, frequency, monetary, self.recency, self.frequency, self.monetary
        )


DEFAULT_THRESHOLDS = Thresholds()


def tier(rfm_score: ColumnOrName = "rfm_score") -> Column:
    """Map a total RFM score from 3 to 12 to a tier, returning null for a null score."""
    score = as_column(rfm_score)
    vip, loyal, ordinary, lost = TIERS
    return (
        when(score >= 10, vip)
        .when(score >= 7, loyal)
        .when(score >= 4, ordinary)
        .when(score < 4, lost)
    )


def score_segment(
    r: ColumnOrName = "r", f: ColumnOrName = "f", m: ColumnOrName = "m"
) -> Column:
    """Assign a marketing segment from R, F and M scores of 1 to 4, where 4 is best.

    The at-risk rule requires a recency score of exactly 2, so scores 1, 1, 1 fall into the default segment.
    """
    r, f, m = map(without_nan, (r, f, m))
    vip, loyal, at_risk, regular = SEGMENTS
    return (
        when((r >= 3) & (f >= 3) & (m == 4), vip)
        .when((r >= 2) & (f >= 3) & (m >= 2), loyal)
        .when((r == 2) & (f <= 1) & (m <= 1), at_risk)
        .otherwise(regular)
    )


def threshold_segment(
    recency: ColumnOrName,
    frequency: ColumnOrName,
    monetary: ColumnOrName,
    r_threshold: Column | float,
    f_threshold: Column | float,
    m_threshold: Column | float,
) -> Column:
    """Assign a marketing segment by comparing raw RFM values to thresholds, given as numbers or double columns."""
    recency, frequency, monetary = map(without_nan, (recency, frequency, monetary))
    vip, loyal, at_risk, regular = SEGMENTS
    return (
        when(
            (recency <= r_threshold / 2)
            & (frequency >= f_threshold)
            & (monetary >= m_threshold * 1.5),
            vip,
        )
        .when((recency <= r_threshold) & (frequency >= f_threshold / 2), loyal)
        .when(
            (recency > r_threshold * 3)
            & (frequency <= f_threshold / 2)
            & (monetary <= m_threshold / 2),
            at_risk,
        )
        .otherwise(regular)
    )


def detailed_segment(
    r: ColumnOrName = "r", f: ColumnOrName = "f", m: ColumnOrName = "m"
) -> Column:
    """Assign one of seven detailed segments from R, F and M scores."""
    r, f, m = map(without_nan, (r, f, m))
    return (
        when((r == 4) & (f == 4) & (m == 4), "Champions")
        .when(r == 1, "Lost Customers")
        .when((r >= 3) & (f >= 3), "Loyal Customers")
        .when(f == 4, "Frequent Buyers")
        .when(m == 4, "Big Spenders")
        .when((r == 2) & (f <= 2) & (m <= 2), "At Risk")
        .otherwise("Regular")
    )
