"""Quartile scores and codes of recency, frequency and monetary value.

A *code* is the quartile bin, 0 to 3, in ascending order of the measure. A *score* ranges from 1 to 4 with
4 the best, so the order is reversed for recency.
"""

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit

from tillmark.frames import create_small_df
from tillmark.functions.dates import year_month
from tillmark.functions.literals import number
from tillmark.functions.money import spend
from tillmark.functions.rules import Thresholds, score_segment, tier
from tillmark.names import RFM_CODE_COLUMNS, MEASURES, MEMBER_KEY, SCORE_COLUMNS
from tillmark.operators.features import member_features, build_rfm_snapshot
from tillmark.operators.group_quartiles import with_group_codes
from tillmark.operators.joins import lookup_join, materialize_lookup
from tillmark.operators.lines import price_lines
from tillmark.operators.quartiles import Quartiles, compute_exact_quartiles
from tillmark.sources.storage import materialize

CODE_COLUMNS = (*RFM_CODE_COLUMNS, "code_total", "cluster_rfm")


class DuplicateEdgesError(ValueError):
    """A measure cannot be split into four bins because it has too many ties or no values."""


class DuplicateEdgesWarning(UserWarning):
    """A measure could not be split into four bins, so the job used its fallback."""


def describe_duplicate_edges(edges: Mapping[str, Quartiles]) -> str:
    """Describe the measures with missing or duplicate edges. Return an empty string if there are none."""
    return "; ".join(
        (
            f"the quartile edges of {measure} repeat ({', '.join(map(str, quartiles.edges))})"
            if quartiles.edges
            else f"{measure} has no values to take quartile edges from"
        )
        for measure, quartiles in edges.items()
        if not quartiles.all_distinct
    )


def build_edge_table(spark: SparkSession, edges: Mapping[str, Quartiles]) -> DataFrame:
    """Return one row per measure with its five edges as doubles, and as strings in `exact_edges`."""
    rows = [
        (
            measure,
            *([*map(float, quartiles.edges)] or [None] * 5),
            quartiles.all_distinct,
            [*map(str, quartiles.edges)],
        )
        for measure, quartiles in edges.items()
    ]
    edge_ddl = ", ".join(f"q{j} double" for j in range(5))
    return create_small_df(
        spark,
        rows,
        f"measure string, {edge_ddl}, all_distinct boolean, exact_edges array<string>",
    )


def build_inner_edge_table(df: DataFrame, edges: Mapping[str, Quartiles]) -> DataFrame:
    """Return one row per measure and `quartile` (1 to 3), with its `edge` and the non-null count in `members`."""
    stack_rows = [
        f"'{measure}', {j}, double({number(quartiles.edges[j]) if quartiles.edges else 'NULL'}), {measure}"
        for measure, quartiles in edges.items()
        for j in (1, 2, 3)
    ]
    counts = df.selectExpr(*(f"count({measure}) AS {measure}" for measure in edges))
    return counts.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (measure, quartile, edge, members)"
    )


def quartile_code_exprs(
    df: DataFrame, edges: Mapping[str, Quartiles], measures: Sequence[str] = MEASURES
) -> list[Column]:
    """Build a quartile code expression for each measure from its edges."""
    return [
        edges[measure].code(measure, df.schema[measure].dataType)
        for measure in measures
    ]


def with_scores(df: DataFrame, codes: Sequence[Column]) -> DataFrame:
    """Add r, f, m, their total `rfm_score` and its `tier`, given the codes of the three measures."""
    recency, frequency, monetary = codes
    return (
        df.withColumns({"r": 4 - recency, "f": frequency + 1, "m": monetary + 1})
        .withColumn("rfm_score", expr("r + f + m"))
        .withColumn("tier", tier())
    )


def with_codes_or_zeros(members: DataFrame) -> DataFrame:
    """Add the three codes, their sum `code_total` and its quartile code `cluster_rfm`.

    If any measure or the total cannot be split into quartiles, all five columns are 0 for every member and a
    DuplicateEdgesWarning is issued.
    """
    edges = compute_exact_quartiles(members, MEASURES)
    coded = members.withColumns(
        dict(zip(RFM_CODE_COLUMNS, quartile_code_exprs(members, edges), strict=True))
    )
    coded = coded.withColumn("code_total", expr(" + ".join(RFM_CODE_COLUMNS)))
    edges |= compute_exact_quartiles(coded, ["code_total"])
    if message := describe_duplicate_edges(edges):
        warnings.warn(
            f"{message}; all codes are 0", DuplicateEdgesWarning, stacklevel=2
        )
        return members.withColumns(dict.fromkeys(CODE_COLUMNS, lit(0)))
    return coded.withColumn(
        "cluster_rfm", *quartile_code_exprs(coded, edges, ["code_total"])
    )


def compute_codes_by_cohort(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute each member's quartile codes within their cohort, defined by month of first purchase.

    Members without a valid date share the null cohort. If a cohort cannot be split into quartiles,
    only that cohort falls back to zeros, and it is flagged in `fell_back`.
    """
    members = member_features(
        lines, catalogue, cohort=coalesce(year_month(F.min("purchase_date")), lit(""))
    )
    coded = with_group_codes(
        members,
        "cohort",
        dict(zip(MEASURES, RFM_CODE_COLUMNS, strict=True)),
        "measures_split",
    )
    coded = coded.withColumn("code_total", expr(" + ".join(RFM_CODE_COLUMNS)))
    coded = with_group_codes(
        coded, "cohort", {"code_total": "cluster_rfm"}, "total_splits"
    )
    return coded.withColumn(
        "fell_back", expr("NOT (measures_split AND total_splits)")
    ).selectExpr(
        MEMBER_KEY,
        "nullif(cohort, '') AS cohort",
        *(f"if(fell_back, 0, {column}) AS {column}" for column in CODE_COLUMNS),
        "fell_back",
    )


def with_group_scores(df: DataFrame, group_column: str) -> DataFrame:
    """Add scores and tier using per-group quartiles. Duplicate edges are allowed."""
    coded = with_group_codes(
        df, group_column, dict(zip(MEASURES, RFM_CODE_COLUMNS, strict=True))
    )
    return with_scores(coded, [*map(col, RFM_CODE_COLUMNS)]).drop(
        *RFM_CODE_COLUMNS, "all_distinct"
    )


def compute_scores_by_category(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute each member's RFM measures and scores independently within each category."""
    totals = materialize(
        price_lines(lines, catalogue)
        .where("category IS NOT NULL")
        .groupBy("category", MEMBER_KEY)
        .agg(
            expr("max(purchase_date) AS last_date"),
            expr("count(*) AS frequency"),
            spend().alias("monetary"),
        )
    )
    date_ranges = totals.groupBy("category").agg(
        expr("max(last_date) AS anchor"),
        expr(f"min(last_date) FILTER (WHERE {MEMBER_KEY} IS NOT NULL) AS oldest"),
    )
    date_ranges, size = materialize_lookup(date_ranges)
    members = lookup_join(
        totals.where(isnotnull(MEMBER_KEY)), date_ranges, "category", size=size
    )
    members = members.withColumn(
        "recency", expr("datediff(anchor, coalesce(last_date, oldest))")
    )
    return with_group_scores(members, "category").select(
        "category", MEMBER_KEY, *MEASURES, *SCORE_COLUMNS, "tier"
    )


def with_snapshot_codes(snapshot: DataFrame) -> DataFrame:
    """Add the quartile codes (0 to 3) of the three measures as r, f and m.

    If a measure cannot be split into quartiles, the result is empty and a DuplicateEdgesWarning is issued.
    """
    edges = compute_exact_quartiles(snapshot, MEASURES)
    coded = snapshot.withColumns(
        dict(zip(SCORE_COLUMNS, quartile_code_exprs(snapshot, edges), strict=True))
    )
    if message := describe_duplicate_edges(edges):
        warnings.warn(
            f"{message}; nobody is coded", DuplicateEdgesWarning, stacklevel=2
        )
        return coded.where(lit(False))
    return coded


def segment_snapshot(snapshot: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the quartile codes, the code-based `segment` and the threshold-based `segment_raw`."""
    return with_snapshot_codes(snapshot).withColumns(
        {"segment": score_segment(), "segment_raw": thresholds.segment()}
    )


def segment_without_prices(lines: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Compute both rule-based segments from purchase lines alone, using frequency as a proxy for spend.

    r, f and m are quartile codes (0 to 3) passed to the score rule unchanged, so that rule never assigns 'VIP'.
    """
    return segment_snapshot(
        build_rfm_snapshot(lines, MEMBER_KEY, "purchase_date", "product_id"), thresholds
    )
