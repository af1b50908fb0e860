"""DuckDB reference queries for the prediction jobs, using a cross join of input rows and model components."""

from tillmark.names import METHODS
from tillmark.plans.features_sql import FEATURES
from tillmark.plans.scores_sql import SCORED, TIER, code

_FEATURES = ("recency", "frequency", "monetary", "category_diversity")


def _log_density_sql() -> str:
    """Build SQL that Cholesky-factors `covariance`, whitens `offsets` and computes the weighted `log_density`."""
    exprs = []
    for i in range(4):
        for j in range(i + 1):
            residual = f"covariance[{4 * i + j + 1}]" + "".join(
                f" - l{i}{k} * l{j}{k}" for k in range(j)
            )
            exprs.append(
                f"sqrt({residual}) AS l{i}{j}"
                if i == j
                else f"({residual}) / l{j}{j} AS l{i}{j}"
            )
        exprs.append(
            f"(offsets[{i + 1}]{''.join(f' - l{i}{k} * y{k}' for k in range(i))}) / l{i}{i} AS y{i}"
        )
    terms = "".join(f" - ln(l{i}{i}) - y{i} * y{i} / 2" for i in range(4))
    query = "pairs"
    for expr in [*exprs, f"ln(weight){terms} AS log_density"]:
        query = f"(SELECT *, {expr} FROM {query})"
    return query


def assignment_cte(table: str, key: str) -> str:
    """Build the `candidates` (all components per row and model) and `placed` (best component only) CTEs."""
    offsets = ", ".join(
        f"({feature}::DOUBLE - means[{i}]) / deviations[{i}] - centre[{i}]"
        for i, feature in enumerate(_FEATURES, 1)
    )
    all_finite = " AND ".join(f"isfinite({feature}::DOUBLE)" for feature in _FEATURES)
    return f"""
    model_parts AS (
        SELECT method_name AS method, means, deviations, generate_subscripts(components, 1) AS place,
               unnest(components, max_depth := 2)
        FROM saved_models
    ),
    pairs AS (
        SELECT {key}, method, place, cluster_label, weight, covariance,
               CASE WHEN {all_finite} THEN [{offsets}] END AS offsets,
               sqrt({" + ".join(f"offsets[{i}] ** 2" for i in range(1, 5))}) AS distance
        FROM {table}, model_parts
    ),
    candidates AS (
        SELECT *, odds / sum(odds) OVER (PARTITION BY {key}, method) AS probability
        FROM (
            SELECT {key}, method, place, cluster_label, distance, log_density,
                   exp(log_density - max(log_density) OVER (PARTITION BY {key}, method)) AS odds
            FROM {_log_density_sql()}
        )
    ),
    placed AS (
        SELECT {key}, method, distance, probability, CASE WHEN distance IS NOT NULL THEN place::INT END AS leaf_no,
               CASE WHEN distance IS NOT NULL THEN cluster_label::INT END AS cluster
        FROM candidates
        QUALIFY row_number() OVER (
            PARTITION BY {key}, method
            ORDER BY if(method = 'GMM', -log_density, distance),
                     if(method IN ('Agglomerative', 'Hierarchical'), place, cluster_label)
        ) = 1
    )"""


CUSTOMER_ASSIGNMENTS_CTE = assignment_cte("new_customers", "prospect_id")
MEMBER_ASSIGNMENTS_CTE = f"{FEATURES}, {assignment_cte('features', 'member_number')}"

# `labels` has six rows per member; `labelled` adds each member's features, scores and tier.
LABELLED_CTE = f"""
{SCORED}, {assignment_cte("features", "member_number")},
labels AS (
    SELECT member_number, method, cluster FROM placed UNION ALL SELECT member_number, 'RFM', cluster_rfm FROM scored
),
labelled AS (SELECT * FROM labels JOIN scored USING (member_number))
"""
LABEL_COLUMNS = ", ".join(
    f"max(cluster) FILTER (method = '{method}') AS {column}"
    for method, column in METHODS.items()
)

PREDICT_KMEANS = f"""
WITH {CUSTOMER_ASSIGNMENTS_CTE}
SELECT prospect_id, method, cluster, distance FROM placed WHERE method IN ('KMeans', 'SparkKMeans')
"""

PREDICT_GMM = f"WITH {CUSTOMER_ASSIGNMENTS_CTE} SELECT prospect_id, cluster, probability FROM placed WHERE method = 'GMM'"

PREDICT_WARD = f"""
WITH {CUSTOMER_ASSIGNMENTS_CTE}
SELECT prospect_id, method, leaf_no, cluster FROM placed WHERE method IN ('Agglomerative', 'Hierarchical')
"""

PREDICT_RFM = f"""
WITH {SCORED}
SELECT prospect_id, 4 - {code("recency", "r_edges")} AS r, {code("frequency", "f_edges")} + 1 AS f,
       CASE WHEN isfinite(monetary) THEN {code("monetary", "(m_edges::VARCHAR[]::DOUBLE[])")} + 1 END AS m,
       r + f + m AS rfm_score, {code("rfm_score", "edges")} AS cluster_rfm, {TIER} AS tier
FROM new_customers, part_edges, score_edges
"""

GMM_MEMBERSHIP = f"""
WITH {MEMBER_ASSIGNMENTS_CTE}
SELECT member_number, cluster_label::INT AS cluster, if(probability < 1e-9, 0, probability) AS probability
FROM candidates WHERE method = 'GMM'
"""

MEMBER_LABELS = f"WITH {LABELLED_CTE} SELECT * FROM labels"

MEMBER_ADVICE = f"""
WITH {MEMBER_ASSIGNMENTS_CTE}
SELECT member_number, recency, frequency, monetary, cluster, advice
FROM features JOIN placed USING (member_number) LEFT JOIN cluster_playbook ON cluster = cluster_label
WHERE method = 'KMeans'
"""

LABEL_LINES = f"""
WITH {LABELLED_CTE}, wide AS (SELECT member_number, {LABEL_COLUMNS} FROM labels GROUP BY 1)
SELECT member_number, day AS purchase_date, product_id, amount, {", ".join(METHODS.values())}
FROM priced JOIN wide USING (member_number)
"""
