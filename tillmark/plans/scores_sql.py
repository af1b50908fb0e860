"""DuckDB reference queries for the scoring jobs, with exact quartiles computed from fully sorted values."""

from tillmark.plans.features_sql import (
    DATED_LINES,
    FEATURE_COLUMNS,
    FEATURES,
    MEASURE_VALUES,
    features_cte,
)

TIER = """
CASE WHEN rfm_score >= 10 THEN 'VIP' WHEN rfm_score >= 7 THEN 'Loyal Customers'
     WHEN rfm_score >= 4 THEN 'Ordinary Buyers' WHEN rfm_score < 4 THEN 'Lost Customers' END
"""
MEANS = """
avg(recency) AS recency_mean, avg(frequency) AS frequency_mean, sum(monetary)::DOUBLE / count(*) AS monetary_mean,
avg(category_diversity) AS diversity_mean
"""


def _quartile_edges_sql(values_table: str) -> str:
    """Build a subquery returning the five quartile `edges` and an `all_distinct` flag per `part` and `measure`."""
    edge_expr = """
        sorted[(len(sorted) - 1) * j // 4 + 1] * (1 - ((len(sorted) - 1) * j % 4)::INT * 0.25)
        + sorted[((len(sorted) - 1) * j + 3) // 4 + 1] * (((len(sorted) - 1) * j % 4)::INT * 0.25)"""
    return f"""(
        SELECT part, measure, [{edge_expr} FOR j IN range(5)] AS edges, len(list_distinct(edges)) = 5 AS all_distinct
        FROM (
            SELECT part, measure, list(value ORDER BY value) AS sorted
            FROM {values_table} WHERE value IS NOT NULL GROUP BY ALL
        )
    )"""


def code(value: str, edges: str) -> str:
    """Build the SQL expression for a zero-based quartile code: the number of inner edges strictly below `value`."""
    return f"({' + '.join(f'({value} > {edges}[{j}])::INT' for j in (2, 3, 4))})"


def _total_edges_sql(total_column: str, table: str) -> str:
    return _quartile_edges_sql(
        f"(SELECT part, 'total' AS measure, {total_column}::DECIMAL(38, 2) AS value FROM {table})"
    )


# CTEs that derive `coded` and `scored` from `features`, computing quartiles separately for each `part`.
SCORING = f"""
{MEASURE_VALUES},
edges AS {_quartile_edges_sql("measure_values")},
part_edges AS (
    SELECT part, max(edges) FILTER (measure = 'recency') AS r_edges,
           max(edges) FILTER (measure = 'frequency') AS f_edges,
           max(edges) FILTER (measure = 'monetary') AS m_edges, count(*) FILTER (all_distinct) = 3 AS measures_split
    FROM edges GROUP BY 1
),
coded AS (
    SELECT features.*, measures_split, {code("recency", "r_edges")} AS r_code, {code("frequency", "f_edges")} AS f_code,
           {code("monetary", "m_edges")} AS m_code, r_code + f_code + m_code AS code_total,
           4 - r_code AS r, f_code + 1 AS f, m_code + 1 AS m, r + f + m AS rfm_score, {TIER} AS tier
    FROM features JOIN part_edges ON features.part IS NOT DISTINCT FROM part_edges.part
),
score_edges AS {_total_edges_sql("rfm_score", "coded")},
scored AS (SELECT coded.*, {code("rfm_score", "edges")} AS cluster_rfm FROM coded LEFT JOIN score_edges USING (part))
"""
SCORED = f"{FEATURES}, {SCORING}"

_TIER_PROFILES = f"""
SELECT tier, count(*) AS members, {MEANS}, 100 * count(*) / sum(count(*)) OVER () AS percent FROM scored GROUP BY 1
"""
_CODES_OR_ZEROS = f"""
total_edges AS {_total_edges_sql("code_total", "coded")},
codes AS (
    SELECT member_number, coded.part, NOT coalesce(measures_split AND all_distinct, false) AS fell_back,
           if(fell_back, 0, r_code) AS r_code, if(fell_back, 0, f_code) AS f_code, if(fell_back, 0, m_code) AS m_code,
           if(fell_back, 0, code_total) AS code_total, if(fell_back, 0, {code("code_total", "edges")}) AS cluster_rfm
    FROM coded LEFT JOIN total_edges ON coded.part IS NOT DISTINCT FROM total_edges.part
)"""

RFM_TIER_REPORT = f"WITH {SCORED} {_TIER_PROFILES}"

ORDER_TIER_REPORT = f"""
WITH order_lines AS (
    SELECT o_custkey AS member_number, o_orderdate::DATE AS day, l_partkey AS product_id,
           try_cast(trunc(l_quantity) AS BIGINT) AS item_count
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
),
parts AS (
    SELECT p_partkey AS product_id, p_name AS product_name, p_brand AS category,
           try_cast(p_retailprice::VARCHAR AS DECIMAL(18, 2)) AS price
    FROM part
),
{features_cte("order_lines", "parts")}, {SCORING} {_TIER_PROFILES}
"""

QUARTILE_EDGES = f"""
WITH {SCORED}
SELECT measure, {", ".join(f"edges[{j + 1}]::DOUBLE AS q{j}" for j in range(5))},
       coalesce(all_distinct, false) AS all_distinct
FROM (SELECT unnest(['recency', 'frequency', 'monetary']) AS measure) LEFT JOIN edges found USING (measure)
"""

RFM_SCORES = f"WITH {SCORED} SELECT member_number, r, f, m, rfm_score, cluster_rfm, tier FROM scored"

MEMBER_PREVIEW = f"""
WITH {SCORED}
SELECT (row_number() OVER (ORDER BY member_number))::INT AS position, {FEATURE_COLUMNS}, rfm_score, tier
FROM scored ORDER BY member_number LIMIT 10
"""

RFM_SCORE_CODES = (
    f"WITH {SCORED}, {_CODES_OR_ZEROS} SELECT * EXCLUDE (part, fell_back) FROM codes"
)

RFM_CODES_BY_COHORT = f"""
WITH members AS (WITH {FEATURES} SELECT * FROM features),
features AS (SELECT * REPLACE (strftime(first_day, '%Y-%m') AS part) FROM members),
{SCORING}, {_CODES_OR_ZEROS}
SELECT member_number, part AS cohort, r_code, f_code, m_code, code_total, cluster_rfm, fell_back FROM codes
"""

RFM_SCORES_BY_CATEGORY = f"""
WITH {features_cte(by="category")}, {SCORING}
SELECT part AS category, member_number, recency, frequency, monetary, r, f, m, tier FROM coded WHERE part IS NOT NULL
"""

SCORE_DISTRIBUTION = f"""
WITH {SCORED}
SELECT score_name, score, count(*) AS members
FROM (SELECT unnest(['R', 'F', 'M']) AS score_name, unnest([r, f, m]) AS score FROM scored) GROUP BY ALL
"""

TIER_SHARES = f"""
WITH {SCORED}
SELECT member_number, tier, count(*) OVER (PARTITION BY tier) AS tier_members,
       100 * tier_members / count(*) OVER () AS percent
FROM scored
"""

TIER_MIGRATION = f"""
WITH earlier_lines AS (SELECT * FROM {DATED_LINES} QUALIFY day <= max(day) OVER () - 90),
earlier AS (WITH {features_cte("earlier_lines")}, {SCORING} SELECT member_number, tier FROM coded),
today AS (WITH {SCORED} SELECT member_number, tier FROM coded)
SELECT coalesce(earlier.tier, 'New') AS from_tier, today.tier AS to_tier, count(*) AS members
FROM today LEFT JOIN earlier USING (member_number) GROUP BY ALL
"""

MONTHLY_TIER_BACKFILL = f"""
WITH dated AS (SELECT *, strftime(day, '%Y-%m') AS own_month FROM {DATED_LINES}),
so_far AS (SELECT * FROM (SELECT DISTINCT own_month AS year_month FROM dated) JOIN dated ON own_month <= year_month),
{features_cte("so_far", by="year_month")}, {SCORING}
SELECT part AS year_month, tier, count(*) AS members, sum(monetary) AS monetary FROM coded GROUP BY ALL
"""
