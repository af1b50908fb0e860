"""DuckDB reference queries for the feature jobs, plus SQL fragments shared with the other reference queries."""

from tillmark import names

FEATURE_COLUMNS = "member_number, recency, frequency, monetary, category_diversity"

VALID_DAY = """
CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND purchase_date >= '0001'
     THEN try_cast(purchase_date AS DATE) END
"""
DATED_LINES = f"(SELECT *, {VALID_DAY} AS day FROM purchase_lines)"


def features_cte(
    lines: str = DATED_LINES, catalogue: str = "products", by: str = "0"
) -> str:
    """Build the `priced` and `features` CTEs, computing features separately for each value of `by` (`part`)."""
    return f"""
    priced AS (
        SELECT l.*, p.product_id AS listed_id, p.product_name, p.price, p.category,
               (l.item_count * p.price::DECIMAL(38, 2))::DECIMAL(38, 2) AS amount
        FROM {lines} l LEFT JOIN {catalogue} p ON l.product_id = p.product_id
    ),
    totals AS (
        SELECT {by} AS part, member_number, min(day) AS first_day, max(day) AS last_day,
               max(max(day)) OVER (PARTITION BY {by}) - max(day) AS idle,
               count(product_id) AS frequency,
               coalesce(sum(amount), 0)::DECIMAL(38, 2) AS monetary,
               count(DISTINCT category)::INT AS category_diversity,
               count(product_id) - count(listed_id) AS unmatched_lines
        FROM priced GROUP BY 1, 2
    ),
    features AS (
        SELECT *, coalesce(idle, max(idle) OVER (PARTITION BY part))::INT AS recency
        FROM totals WHERE member_number IS NOT NULL
    )"""


FEATURES = features_cte()

MEASURE_VALUES = """
measure_values AS (
    SELECT * FROM (
        SELECT part, 'recency' AS measure, recency::DECIMAL(38, 2) AS value FROM features
        UNION ALL SELECT part, 'frequency', frequency FROM features
        UNION ALL SELECT part, 'monetary', monetary FROM features
    ) WHERE value IS NOT NULL
)"""


def scaled_points_cte(stddev_func: str) -> str:
    """Build the `points` CTE, which standardises the features with the given standard deviation function."""
    scaled_columns = ", ".join(
        f"""CASE WHEN min({feature}) OVER () < max({feature}) OVER ()
                 THEN ({feature}::DOUBLE - avg({feature}::DOUBLE) OVER ()) / {stddev_func}({feature}::DOUBLE) OVER ()
                 ELSE 0 END AS {alias}"""
        for feature, alias in zip(names.FEATURES, names.SCALED_FEATURES, strict=True)
    )
    return f"points AS (SELECT member_number, {scaled_columns} FROM features)"


INPUT_SHAPES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
               (SELECT count(*) FROM (DESCRIBE {table}))::INT AS column_count,
               count(*) - (SELECT count(*) FROM {table} WHERE COLUMNS(*) IS NOT NULL) AS rows_with_null
        FROM {table}""" for table in ("purchase_lines", "products", "uploaded_products")
)

STRICT_DATE_CHECK = f"""
SELECT purchase_date AS date_text, count(*) AS lines, count(DISTINCT member_number) AS members
FROM {DATED_LINES} WHERE purchase_date IS NOT NULL AND day IS NULL GROUP BY 1
"""

ENRICH_LINES = f"""
WITH {FEATURES}
SELECT member_number, day AS purchase_date, strftime(day, '%Y-%m') AS year_month, product_id, item_count,
       product_name, price, category, amount
FROM priced
"""

CUSTOMER_FEATURES = f"WITH {FEATURES} SELECT {FEATURE_COLUMNS} FROM features"

FEATURES_UPLOADED_CATALOGUE = f"""
WITH {features_cte(catalogue="uploaded_products")} SELECT {FEATURE_COLUMNS}, unmatched_lines FROM features
"""

INCREMENTAL_FEATURE_MERGE = f"""
WITH received AS (SELECT *, strftime(received_at, '%Y-%m') AS own_load FROM {DATED_LINES}),
loads AS (
    SELECT own_load AS load_month, count(*) AS lines, count(DISTINCT member_number) AS touched FROM received GROUP BY 1
),
so_far AS (SELECT load_month, received.* FROM loads JOIN received ON own_load <= load_month),
{features_cte("so_far", by="load_month")},
sums AS (
    SELECT load_month, lines, touched, count(member_number) AS members,
           count(member_number) - lag(count(member_number), 1, 0) OVER (ORDER BY load_month) AS inserted,
           coalesce(sum(recency), 0)::BIGINT AS recency_sum, coalesce(sum(frequency), 0)::BIGINT AS frequency_sum,
           coalesce(sum(monetary), 0) AS monetary_sum, coalesce(sum(category_diversity), 0)::BIGINT AS diversity_sum
    FROM loads LEFT JOIN features ON part = load_month GROUP BY 1, 2, 3
)
SELECT load_month, lines, inserted, touched - inserted AS updated, members,
       recency_sum, frequency_sum, monetary_sum, diversity_sum
FROM sums
"""

RFM_SNAPSHOT_EVENTS = """
WITH users AS (
    SELECT user_id, (epoch_us(max(max(ts)) OVER ()) - epoch_us(max(ts))) // 86400000000 + 1 AS idle,
           count(event_type) AS frequency, coalesce(sum(value) FILTER (NOT isnan(value)), 0) AS monetary
    FROM events GROUP BY 1
)
SELECT user_id, coalesce(idle, max(idle) OVER ())::INT AS recency, frequency, monetary
FROM users WHERE user_id IS NOT NULL
"""

FEATURE_HISTOGRAMS = f"""
WITH {FEATURES}, {MEASURE_VALUES},
cents AS (SELECT measure, (value * 100)::HUGEINT AS value FROM measure_values),
ranges AS (
    SELECT measure, min(value) - if(min(value) = max(value), 50, 0) AS low,
           if(min(value) = max(value), 100, max(value) - min(value)) AS width
    FROM cents GROUP BY 1
),
counts AS (
    SELECT measure, least((value - low) * 20 // width + 1, 20) AS bin, count(*) AS members
    FROM cents JOIN ranges USING (measure) GROUP BY 1, 2
)
SELECT measure, bin::INT AS bin, (low * 20 + width * (bin - 1)) / 2000 AS lower_edge,
       (low * 20 + width * bin) / 2000 AS upper_edge, coalesce(members, 0) AS members
FROM (SELECT *, unnest(range(1, 21)) AS bin FROM ranges) LEFT JOIN counts USING (measure, bin)
"""

SCALE_POPULATION = (
    f"WITH {FEATURES}, {scaled_points_cte('stddev_pop')} SELECT * FROM points"
)

SCALE_SAMPLE = (
    f"WITH {FEATURES}, {scaled_points_cte('stddev_samp')} SELECT * FROM points"
)

RECOVER_PURCHASE_DATES = rf"""
WITH reordered AS (
    SELECT member_number, day AS strict_day, (trim(purchase_date, ' '))
           .regexp_replace('^(\d\d)/(\d\d)/(\d\d\d\d)$', '\3-\2-\1')
           .regexp_replace('^(\d\d)-(\d\d)-(\d\d\d\d)$', '\3-\2-\1')
           .regexp_replace('^(\d\d\d\d)(\d\d)(\d\d)$', '\1-\2-\3')
           .regexp_replace(' ([01]\d|2[0-3]):[0-5]\d$', '') AS purchase_date
    FROM {DATED_LINES}
),
members AS (
    SELECT member_number, max(day) AS last_date, max(max(day)) OVER () - max(day) AS idle,
           count(day) - count(strict_day) AS recovered_lines, count(*) - count(day) AS undated_lines
    FROM (SELECT *, {VALID_DAY} AS day FROM reordered) GROUP BY 1
)
SELECT member_number, last_date, coalesce(idle, max(idle) OVER ()) AS recency, recovered_lines, undated_lines
FROM members WHERE member_number IS NOT NULL
"""
