"""DuckDB reference queries for the offer jobs, using plain joins of members, products and baskets."""

from tillmark.plans.features_sql import DATED_LINES
from tillmark.plans.prediction_sql import MEMBER_ASSIGNMENTS_CTE
from tillmark.plans.segments_sql import SEGMENTS_BY_SCORES, SEGMENTS_BY_THRESHOLDS

MEMBER_PRODUCT_RECOMMENDATIONS = f"""
WITH {MEMBER_ASSIGNMENTS_CTE},
members AS (
    SELECT member_number, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM placed WHERE method = 'KMeans'
),
bought AS (
    SELECT DISTINCT member_number, cluster, product_id
    FROM purchase_lines JOIN products USING (product_id) JOIN members USING (member_number) WHERE item_count > 0
),
liked AS (SELECT cluster, product_id, count(*) AS buyers FROM bought GROUP BY ALL)
SELECT member_number, row_number() OVER (PARTITION BY member_number ORDER BY buyers DESC, product_id) AS position,
       cluster, product_id, product_name, category, buyers, buyers / size AS buyer_share
FROM members JOIN liked USING (cluster) JOIN products USING (product_id)
ANTI JOIN bought USING (member_number, product_id)
QUALIFY position <= 5
"""

SEGMENT_PRODUCT_BUNDLES = f"""
WITH entries AS (
    SELECT DISTINCT segment, member_number, day, product_id
    FROM {DATED_LINES} JOIN products USING (product_id) JOIN ({SEGMENTS_BY_SCORES}) USING (member_number)
    WHERE item_count > 0 AND day IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY segment, product_id) AS own,
           count(DISTINCT (member_number, day)) OVER (PARTITION BY segment) AS total
    FROM entries
)
SELECT segment, a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets, a.own AS baskets_a,
       b.own AS baskets_b, a.total AS segment_baskets, count(*) * a.total / (a.own * b.own) AS lift
FROM counted a JOIN counted b USING (segment, member_number, day)
WHERE a.product_id < b.product_id GROUP BY 1, 2, 3, 5, 6, 7 HAVING count(*) >= 3
"""

WINBACK_OFFERS = f"""
WITH favourites AS (
    SELECT member_number, product_id, product_name, price, sum(item_count) AS units,
           max(day) FILTER (item_count > 0) AS last_bought
    FROM {DATED_LINES} JOIN products USING (product_id) GROUP BY 1, 2, 3, 4 HAVING units > 0
    QUALIFY row_number() OVER (
        PARTITION BY member_number ORDER BY units DESC, last_bought DESC NULLS LAST, product_id
    ) = 1
)
SELECT member_number, recency, monetary, product_id, product_name, price, units, last_bought
FROM ({SEGMENTS_BY_THRESHOLDS}) LEFT JOIN favourites USING (member_number) WHERE segment = 'At Risk/ Lost'
"""
