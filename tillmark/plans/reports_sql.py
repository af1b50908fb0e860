"""DuckDB reference queries for the cluster reports."""

from tillmark.names import METHODS, get_short_name
from tillmark.plans.prediction_sql import (
    LABEL_COLUMNS,
    LABELLED_CTE,
    MEMBER_ASSIGNMENTS_CTE,
)
from tillmark.plans.scores_sql import MEANS


def _round_half_even_sql(numerator: str, denominator: str) -> str:
    """Build SQL to round an integer ratio half to even: round half up, then subtract 1 if a tie rounded to odd."""
    abs_numerator = f"abs({numerator})::HUGEINT"
    divisor = f"({denominator})::HUGEINT"
    half_up = f"(2 * {abs_numerator} + {divisor}) // (2 * {divisor})"
    return f"(sign({numerator}) * ({half_up} - (2 * {abs_numerator} % (4 * {divisor}) = {divisor})::INT))"


_GROUPS_CTE = f"""
{LABELLED_CTE},
memberships AS (
    SELECT method, cluster, 'Cluster ' || cluster AS label, recency, frequency, monetary, category_diversity
    FROM labelled
    UNION ALL SELECT 'Tiers', NULL, tier, recency, frequency, monetary, category_diversity FROM scored
),
groups AS (
    SELECT *, {_round_half_even_sql("10000 * members", "population")} AS basis_points, basis_points / 100 AS percent
    FROM (
        SELECT method, cluster, label, count(*) AS members, sum(count(*)) OVER (PARTITION BY method) AS population,
               {MEANS}, sum(recency) AS days, sum(frequency) AS lines, sum(monetary) * 100 AS cents
        FROM memberships GROUP BY 1, 2, 3
    )
),
clusters AS (SELECT * FROM groups WHERE method != 'Tiers')
"""

METHOD_SUMMARIES = f"WITH {_GROUPS_CTE} SELECT method, cluster::VARCHAR AS cluster, members, percent FROM clusters"

METHOD_SHARE_MATRIX = f"""
WITH {_GROUPS_CTE}
SELECT position::INT AS position,
       max(percent) FILTER (method = 'KMeans') AS kmeans, max(percent) FILTER (method = 'GMM') AS gmm,
       max(percent) FILTER (method = 'Agglomerative') AS agglomerative,
       max(percent) FILTER (method = 'Hierarchical') AS hierarchical,
       max(percent) FILTER (method = 'RFM') AS rfm, max(percent) FILTER (method = 'SparkKMeans') AS spark_kmeans
FROM range(4) positions(position)
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY method ORDER BY cluster) - 1 AS position FROM clusters)
USING (position) GROUP BY 1
"""

CLUSTER_PROFILES = f"""
WITH {_GROUPS_CTE}
SELECT method, cluster, members, recency_mean, frequency_mean, monetary_mean, percent
FROM clusters WHERE method != 'RFM'
"""

STACKED_PROFILES = f"""
WITH {LABELLED_CTE} SELECT method, {LABEL_COLUMNS}, {MEANS} FROM labelled GROUP BY method, cluster
"""

_PERCENT_COLUMNS = ", ".join(
    f"max(percent) FILTER (method = '{method}') AS {get_short_name(method).lower()}_percent"
    for method in METHODS
)
EXPORT_ASSIGNMENTS = f"""
WITH {_GROUPS_CTE}
SELECT member_number, {LABEL_COLUMNS}, rfm_score, tier, {_PERCENT_COLUMNS}
FROM labelled JOIN clusters USING (method, cluster) GROUP BY member_number, rfm_score, tier
"""

PROFILE_BUBBLES = f"""
WITH {_GROUPS_CTE}
SELECT method AS chart, label, recency_mean AS x, monetary_mean AS y,
       if(method = 'Tiers', 1, 3) * frequency_mean AS size
FROM groups WHERE method != 'RFM'
"""

PROFILE_CAPTIONS = f"""
WITH {_GROUPS_CTE}
SELECT method AS chart, label, members, concat_ws(chr(10),
    label,
    {_round_half_even_sql("days", "members")} || ' days',
    {_round_half_even_sql("lines", "members")} || ' orders',
    format(if(method = 'Tiers', '{{}} $', '${{}}'), {_round_half_even_sql("cents", "100 * members")}),
    members || ' customers (' || if(
        method = 'Tiers', (basis_points::INT * 0.01)::VARCHAR, ({_round_half_even_sql("basis_points", "10")}::INT * 0.1)::VARCHAR
    ) || '%)'
) AS caption
FROM groups WHERE method != 'RFM'
"""

CLUSTER_TIER_OVERLAP = f"""
WITH {LABELLED_CTE}
SELECT method, cluster, tier, count(*) AS members,
       count(*) / sum(count(*)) OVER (PARTITION BY method, cluster) AS share,
       row_number() OVER (
           PARTITION BY method, cluster
           ORDER BY count(*) DESC, list_position(['VIP', 'Loyal Customers', 'Ordinary Buyers', 'Lost Customers'], tier)
       ) = 1 AS is_main
FROM labelled GROUP BY 1, 2, 3
"""

MONTHLY_SPEND_TREND = f"""
WITH {LABELLED_CTE}
SELECT method, strftime(day, '%Y-%m') AS year_month, cluster, coalesce(sum(amount), 0) AS amount
FROM priced JOIN labels USING (member_number) GROUP BY 1, 2, 3
"""

CLUSTER_CATEGORY_SPEND = f"""
WITH {MEMBER_ASSIGNMENTS_CTE}
SELECT cluster, category, count(*) AS lines, count(DISTINCT member_number) AS buyers, coalesce(sum(amount), 0) AS amount
FROM priced JOIN placed USING (member_number) WHERE method = 'KMeans' GROUP BY 1, 2
"""
