"""DuckDB reference queries for the evaluation jobs with exact results."""

from tillmark.plans.features_sql import scaled_points_cte
from tillmark.plans.prediction_sql import MEMBER_ASSIGNMENTS_CTE

METHOD_AGREEMENT = f"""
WITH {MEMBER_ASSIGNMENTS_CTE},
shown(method, name, place) AS (
    VALUES ('KMeans', 'Kmeans', 1), ('GMM', 'Gmm', 2), ('Agglomerative', 'Agg', 3), ('Hierarchical', 'Hier', 4),
           ('SparkKMeans', 'Spark', 5)
),
named AS (SELECT member_number, name, place, cluster FROM placed JOIN shown USING (method)),
cells AS (
    SELECT a.name AS method_a, b.name AS method_b, count(*)::DOUBLE AS cell,
           sum(count(*)) OVER (PARTITION BY a.name, b.name, a.cluster)::DOUBLE AS size_a,
           sum(count(*)) OVER (PARTITION BY a.name, b.name, b.cluster)::DOUBLE AS size_b,
           sum(count(*)) OVER (PARTITION BY a.name, b.name)::DOUBLE AS n
    FROM named a JOIN named b ON a.member_number = b.member_number AND a.place < b.place
    GROUP BY a.name, b.name, a.cluster, b.cluster
),
sums AS (
    SELECT method_a, method_b, sum(cell * (cell - 1)) / 2 AS s, sum(cell * (size_a - 1)) / 2 AS a,
           sum(cell * (size_b - 1)) / 2 AS b, max(n * (n - 1)) / 2 AS t,
           sum(cell / n * ln(cell * n / (size_a * size_b))) AS information,
           -sum(cell / n * ln(size_a / n * size_b / n)) / 2 AS entropy
    FROM cells GROUP BY 1, 2
)
SELECT method_a, method_b,
       round_even(coalesce((s - a * b / nullif(t, 0)) / nullif((a + b) / 2 - a * b / nullif(t, 0), 0), 1), 4) AS ari,
       round_even(coalesce(information / nullif(entropy, 0), 1), 4) AS nmi
FROM sums
"""

ARI_MATRIX = f"""
SELECT method_a, max(ari) FILTER (method_b = 'Gmm') AS gmm, max(ari) FILTER (method_b = 'Agg') AS agg,
       max(ari) FILTER (method_b = 'Hier') AS hier, max(ari) FILTER (method_b = 'Spark') AS spark
FROM ({METHOD_AGREEMENT}) GROUP BY 1
"""

SQUARED_SILHOUETTES = f"""
WITH {MEMBER_ASSIGNMENTS_CTE}, {scaled_points_cte("stddev_pop")},
located AS (
    SELECT member_number, method, cluster, [recency_z, frequency_z, monetary_z, diversity_z] AS z
    FROM placed JOIN points USING (member_number)
),
moments AS (
    SELECT method, cluster AS other, count(*) AS size, [avg(z[1]), avg(z[2]), avg(z[3]), avg(z[4])] AS middle,
           var_pop(z[1]) + var_pop(z[2]) + var_pop(z[3]) + var_pop(z[4]) AS variance
    FROM located GROUP BY 1, 2
),
distances AS (
    SELECT method, cluster,
           max((list_distance(z, middle) ** 2 + variance) * size / nullif(size - 1, 0)) FILTER (other = cluster) AS a,
           min(list_distance(z, middle) ** 2 + variance) FILTER (other != cluster) AS b
    FROM located JOIN moments USING (method) GROUP BY member_number, method, cluster
)
SELECT method, cluster, count(*) AS members,
       avg(CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END) AS silhouette
FROM distances GROUP BY 1, 2
"""
