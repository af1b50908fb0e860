"""Reports on scores and rule-based segments, and playbook lookups for recommended actions."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from operator import and_

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnan,
    lit,
    row_number,
    when,
)

from tillmark.frames import require_columns, create_small_df
from tillmark.functions.literals import array, number
from tillmark.functions.money import MONEY
from tillmark.functions.numbers import finite_or_null, without_nan
from tillmark.functions.rules import (
    DEFAULT_THRESHOLDS,
    THRESHOLD_MULTIPLES,
    Thresholds,
    threshold_segment,
)
from tillmark.names import MEASURES, SCORE_COLUMNS
from tillmark.operators.joins import lookup_join
from tillmark.operators.labels import unpivot_labels

SETTINGS_PER_PASS = 64

_THRESHOLD_COLUMNS = ("r_thresh", "f_thresh", "m_thresh")
_IS_VALID_SETTING = (
    f"coalesce({' AND '.join(f'{name} >= 1' for name in _THRESHOLD_COLUMNS)}, false)"
)


def count_scores(scored: DataFrame) -> DataFrame:
    """Count members for each value of r, f and m."""
    combinations = scored.groupBy(*SCORE_COLUMNS).count()
    scores = unpivot_labels(
        combinations,
        {score.upper(): score for score in SCORE_COLUMNS},
        ["count"],
        "score_name",
        "score",
    )
    return scores.groupBy("score_name", "score").agg(F.sum("count").alias("members"))


def rank_segments(members: DataFrame, segment_column: str = "segment") -> DataFrame:
    """Rank segments by descending member count, with a 1-based `position`. Ties are broken by name.

    The unpartitioned window covers only the few aggregated segment counts, not the member rows.
    """
    counts = members.groupBy(col(segment_column).alias("segment")).agg(
        count("*").alias("members")
    )
    return counts.withColumn(
        "position", row_number().over(Window.orderBy(desc("members"), "segment"))
    )


def aggregate_size_and_spend(members: DataFrame, *group_columns: str) -> DataFrame:
    """Return the member count and total spend for each observed combination of the group columns."""
    return members.groupBy(*group_columns).agg(
        count("*").alias("members"), F.sum("monetary").alias("monetary")
    )


def with_actions(members: DataFrame, playbook: DataFrame) -> DataFrame:
    """Join the playbook on `segment`, giving one row per member and action. Members without actions are kept."""
    return lookup_join(members, playbook, "segment").select(
        *members.columns, "action_no", "action_text"
    )


def classify_requests(
    requests: DataFrame,
    playbook: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add `in_range`, `segment`, `actions` and `action_count` to rows of raw measures.

    NaN becomes null. Rows with missing, negative or infinite values are out of range, but are still classified.
    """
    require_columns(requests, MEASURES, "requests")
    actions = playbook.groupBy("segment").agg(
        expr(
            "array_join(sort_array(collect_list((action_no, action_text))).action_text, ' & ') AS actions"
        ),
        expr("int(count(*)) AS action_count"),
    )
    in_range = coalesce(
        reduce(and_, (finite_or_null(measure) >= 0 for measure in MEASURES)), lit(False)
    )
    cleaned = {measure: when(~isnan(measure), col(measure)) for measure in MEASURES}
    segmented = requests.withColumns(
        {**cleaned, "in_range": in_range, "segment": thresholds.segment()}
    )
    enriched = lookup_join(segmented, actions, "segment").select(
        *segmented.columns, "actions", "action_count"
    )
    return enriched.fillna({"action_count": 0})


def classify_request(
    playbook: DataFrame,
    recency: float | None,
    frequency: float | None,
    monetary: float | None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Row:
    """Run `classify_requests` on a single set of recency, frequency and monetary values."""
    values = [
        None if value is None else float(value)
        for value in (recency, frequency, monetary)
    ]
    request = create_small_df(
        playbook.sparkSession,
        [values],
        ", ".join(f"{measure} double" for measure in MEASURES),
    )
    return classify_requests(request, playbook, thresholds).first()


def with_advice(df: DataFrame, playbook: DataFrame, labels: Sequence[int]) -> DataFrame:
    """Add the playbook's `advice` for each row's `cluster`, null if there is none.

    The playbook has one row per label and is filtered to the model's `labels` before it is broadcast.
    """
    advice = playbook.where(col("cluster_label").isin(*labels)).selectExpr(
        "int(cluster_label) AS cluster", "advice"
    )
    return df.join(broadcast(advice), "cluster", "left").select(*df.columns, "advice")


def refused_settings(settings: DataFrame) -> DataFrame:
    """Return the invalid threshold settings, each with a rejection `reason`."""
    reasons = ", ".join(
        f"CASE WHEN {name} IS NULL THEN '{name} is missing' WHEN {name} < 1 THEN '{name} is below 1' END"
        for name in _THRESHOLD_COLUMNS
    )
    return settings.where(f"NOT {_IS_VALID_SETTING}").withColumn(
        "reason", expr(f"concat_ws(', ', {reasons})")
    )


def sweep_thresholds(members: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute member count and spend per segment for every valid setting of the three thresholds.

    To avoid a cross join of members and settings, members are pre-aggregated into grid cells bounded by the
    cut points. Members in a cell share a segment under any setting, so settings are evaluated per cell.
    """
    batch_results = [
        _evaluate_settings(members, batch) for batch in _batch_settings(settings)
    ]
    if not batch_results:
        return members.sparkSession.createDataFrame(
            [], f"setting_id bigint, segment string, members bigint, monetary {MONEY}"
        )
    return reduce(DataFrame.unionByName, batch_results)


def _batch_settings(settings: DataFrame) -> Iterator[list[Row]]:
    valid_settings = (
        settings.where(_IS_VALID_SETTING)
        .select("setting_id", *_THRESHOLD_COLUMNS)
        .toLocalIterator()
    )
    while batch := list(islice(valid_settings, SETTINGS_PER_PASS)):
        yield batch


def _evaluate_settings(members: DataFrame, settings: Sequence[Row]) -> DataFrame:
    band_exprs = []
    for measure, threshold in zip(MEASURES, _THRESHOLD_COLUMNS, strict=True):
        cutoffs = sorted(
            {
                setting[threshold] * factor
                for setting in settings
                for factor in THRESHOLD_MULTIPLES[measure]
            }
        )
        cases = " ".join(
            f"WHEN {measure} <= {number(cutoff)} THEN {2 * index} + int({measure} = {number(cutoff)})"
            for index, cutoff in enumerate(cutoffs)
        )
        band_exprs.append(
            expr(f"CASE {cases} WHEN {measure} IS NULL THEN -1 END AS {measure}_band")
        )
    cells = (
        members.select(
            col("monetary").alias("spend"),
            *(without_nan(measure).alias(measure) for measure in MEASURES),
        )
        .groupBy(*band_exprs)
        .agg(
            count("*").alias("members"),
            F.sum("spend").alias("spend"),
            *(F.min(m).alias(m) for m in MEASURES),
        )
    )
    settings_sql = array(
        f"struct({setting_id}L, {', '.join(map(number, values))})"
        for setting_id, *values in settings
    )
    exploded = cells.selectExpr(
        "*", f"inline({settings_sql}) AS (setting_id, {', '.join(_THRESHOLD_COLUMNS)})"
    )
    segment = threshold_segment(*MEASURES, *map(col, _THRESHOLD_COLUMNS))
    return exploded.groupBy("setting_id", segment.alias("segment")).agg(
        F.sum("members").alias("members"), F.sum("spend").alias("monetary")
    )
