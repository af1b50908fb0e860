"""DuckDB reference queries for the rule-based segmentation jobs."""

from tillmark.plans.features_sql import FEATURES
from tillmark.plans.scores_sql import SCORED, SCORING

SCORE_SEGMENT = """
CASE WHEN r >= 3 AND f >= 3 AND m = 4 THEN 'VIP'
     WHEN r >= 2 AND f >= 3 AND m >= 2 THEN 'Loyal Customers'
     WHEN r = 2 AND f <= 1 AND m <= 1 THEN 'At Risk/ Lost'
     ELSE 'New/ Regular Customers' END
"""


def threshold_segment_sql(
    recency_expr: str,
    r_threshold: str = "90",
    f_threshold: str = "10",
    m_threshold: str = "2000",
) -> str:
    """Build the threshold segment CASE expression from `recency_expr` and the `frequency` and `monetary` columns."""
    return f"""
    CASE WHEN {recency_expr} <= {r_threshold} * 0.5 AND frequency >= {f_threshold} AND monetary >= {m_threshold} * 1.5 THEN 'VIP'
         WHEN {recency_expr} <= {r_threshold} AND frequency >= {f_threshold} * 0.5 THEN 'Loyal Customers'
         WHEN {recency_expr} > {r_threshold} * 3.0 AND frequency <= {f_threshold} * 0.5 AND monetary <= {m_threshold} * 0.5
         THEN 'At Risk/ Lost'
         ELSE 'New/ Regular Customers' END"""


SEGMENTS_BY_SCORES = f"WITH {SCORED} SELECT member_number, r, f, m, {SCORE_SEGMENT} AS segment FROM scored"

SEGMENTS_BY_THRESHOLDS = f"""
WITH {FEATURES}
SELECT member_number, recency + 1 AS recency, frequency, monetary, {threshold_segment_sql("features.recency + 1")} AS segment
FROM features
"""

_FINE_SEGMENT = """
CASE WHEN r = 4 AND f = 4 AND m = 4 THEN 'Champions'
     WHEN r = 1 THEN 'Lost Customers'
     WHEN r >= 3 AND f >= 3 THEN 'Loyal Customers'
     WHEN f = 4 THEN 'Frequent Buyers'
     WHEN m = 4 THEN 'Big Spenders'
     WHEN r = 2 AND f <= 2 AND m <= 2 THEN 'At Risk'
     ELSE 'Regular' END
"""

SEVEN_SEGMENTS = (
    f"SELECT request_id, r, f, m, note, {_FINE_SEGMENT} AS segment FROM score_requests"
)

SEVEN_SEGMENT_SIZES = f"""
WITH {SCORED} SELECT {_FINE_SEGMENT} AS segment, count(*) AS members, sum(monetary) AS monetary FROM scored GROUP BY 1
"""

SEGMENT_COUNTS = f"""
SELECT segment, count(*) AS members, (row_number() OVER (ORDER BY count(*) DESC, segment))::INT AS position
FROM ({SEGMENTS_BY_SCORES}) GROUP BY 1
"""

SEGMENT_ACTIONS = f"""
SELECT member_number, segment, action_no, action_text
FROM ({SEGMENTS_BY_SCORES}) LEFT JOIN segment_playbook USING (segment)
"""

RULE_CROSSTAB = f"""
WITH {SCORED}
SELECT tier, {SCORE_SEGMENT} AS score_segment, {threshold_segment_sql("recency + 1")} AS threshold_segment,
       count(*) AS members, sum(monetary) AS monetary
FROM scored GROUP BY 1, 2, 3
"""

THRESHOLD_SWEEP = f"""
WITH {FEATURES}
SELECT setting_id, {threshold_segment_sql("recency + 1", "r_thresh", "f_thresh", "m_thresh")} AS segment,
       count(*) AS members, sum(monetary) AS monetary
FROM features JOIN threshold_settings ON r_thresh >= 1 AND f_thresh >= 1 AND m_thresh >= 1 GROUP BY 1, 2
"""

RULE_DASHBOARD = f"""
WITH members AS (WITH {FEATURES} SELECT * FROM features),
features AS (SELECT part, member_number, recency + 1 AS recency, frequency, frequency AS monetary FROM members),
{SCORING}
SELECT *, {SCORE_SEGMENT} AS segment, {threshold_segment_sql("recency")} AS segment_raw
FROM (
    SELECT member_number, recency, frequency, monetary, r_code AS r, f_code AS f, m_code AS m
    FROM coded WHERE measures_split
)
"""

SCORED_ORDER_SNAPSHOT = f"""
WITH customers AS (
    SELECT o_custkey, (epoch_us(max(max(o_orderdate)) OVER ()) - epoch_us(max(o_orderdate))) // 86400000000 + 1 AS idle,
           count(o_orderkey) AS frequency, coalesce(sum(try_cast(o_totalprice::TEXT AS DECIMAL(38, 2))), 0) AS monetary
    FROM orders GROUP BY 1
),
features AS (
    SELECT 0 AS part, o_custkey AS customer_id, coalesce(idle, max(idle) OVER ()) AS recency, frequency, monetary
    FROM customers WHERE o_custkey IS NOT NULL
),
{SCORING}
SELECT *, {SCORE_SEGMENT} AS segment, {threshold_segment_sql("recency")} AS segment_raw
FROM (
    SELECT customer_id, recency, frequency, monetary, r_code AS r, f_code AS f, m_code AS m
    FROM coded WHERE measures_split
)
"""

ANSWER_VALUE_REQUESTS = f"""
WITH requests AS (
    SELECT DISTINCT request_id, recency, frequency, if(isnan(monetary), NULL, monetary) AS monetary, note
    FROM value_requests
),
segmented AS (
    SELECT *, coalesce(recency >= 0 AND frequency >= 0 AND monetary >= 0 AND isfinite(monetary), false) AS in_range,
           {threshold_segment_sql("recency")} AS segment
    FROM requests
)
SELECT segmented.*, string_agg(action_text, ' & ' ORDER BY action_no) AS actions, count(action_no) AS action_count
FROM segmented LEFT JOIN segment_playbook USING (segment) GROUP BY ALL
"""
