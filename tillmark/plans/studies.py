"""End-to-end jobs that fit, compare and apply multiple member segmentation methods."""

import warnings
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillmark.frames import collect_bounded, create_small_df
from tillmark.functions.dates import ISO_DATE_FORMAT
from tillmark.models.clusterings import with_labels
from tillmark.models.points import PointSet
from tillmark.models.segmenter import Segmenter, key_by_label_column, fit_clusterings
from tillmark.models.selection import Comparison
from tillmark.names import (
    CLUSTERINGS,
    DEFAULT_CLUSTERS,
    DEFAULT_SEED,
    FEATURES,
    MEMBER_KEY,
    METHODS,
    SCORE_COLUMNS,
)
from tillmark.operators import profiles
from tillmark.operators.agreement import (
    build_ari_matrix,
    get_labelings_by_short_name,
    compute_pairwise_agreement,
    join_method_metric,
)
from tillmark.operators.features import member_features, unmatched_lines
from tillmark.operators.labels import build_assignment_table, compute_spend_trend
from tillmark.operators.lines import count_by_date_string, filter_invalid_dates
from tillmark.operators.records import get_latest_products, parse_lines, parse_products
from tillmark.operators.scoring import with_codes_or_zeros
from tillmark.operators.silhouette import rank_methods
from tillmark.plans.features import customer_features
from tillmark.session import run_concurrently
from tillmark.sources.storage import Output, materialize
from tillmark.sources.tables import read_purchases, read_raw_table, read_table
from tillmark.sources.uploads import Uploads

_MEMBER_TABLE = "member_table"
_DEFAULT_TABLES = {"purchases": "purchase_lines", "products": "products"}
_STUDY_COLUMNS = (MEMBER_KEY, *FEATURES, *SCORE_COLUMNS, "rfm_score", *METHODS.values())


def six_method_study(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the full study: fit all six methods, label every member, compare the methods and export the results.

    Returns the members with their features, scores and labels. Writes the following to the output folder:

    - `invalid_dates`: the invalid date strings that were ignored, reported before any model is fitted
    - `saved_models` and `rfm_edges`: the models, for `Segmenter.load`
    - `member_table`: the returned rows plus tiers, for `report_study` and the reports' `features` option
    - `members.csv`, `assignments.csv`, `agreement.csv` and `profiles.csv`
    - `monthly_spend` per method and cluster, and `performance` with the silhouette scores and the best method
    - `study_status`: set to 'running' before any other write and to 'complete' after the last

    A rerun overwrites all outputs, so it also recovers from an interrupted run.
    """
    lines, catalogue = read_purchases(spark, data_dir)
    writer = Output(spark, output, "study")
    _write_status(writer, "running", clusters, seed)
    members, _ = run_concurrently(
        spark,
        lambda: member_features(lines, catalogue),
        lambda: _report_invalid_dates(lines, writer),
    )

    segmenter = Segmenter.fit(members, clusters, seed)
    labelled_df = _write_member_table(segmenter, members, writer)
    scaled_df = segmenter.clusterings["KMeans"].scaler.transform(labelled_df)
    run_concurrently(
        spark,
        lambda: writer.table(
            "performance",
            rank_methods(scaled_df, CLUSTERINGS, unscored={"RFM": METHODS["RFM"]}),
        ),
        lambda: writer.table(
            "monthly_spend", compute_spend_trend(lines, catalogue, labelled_df, METHODS)
        ),
        lambda: segmenter.save(writer),
        lambda: writer.csv("members", labelled_df.select(*_STUDY_COLUMNS)),
        lambda: writer.csv("assignments", build_assignment_table(labelled_df)),
        lambda: writer.csv(
            "agreement",
            compute_pairwise_agreement(
                labelled_df, get_labelings_by_short_name(CLUSTERINGS)
            ).drop("members"),
        ),
        lambda: writer.csv("profiles", profiles.profile_file(labelled_df, METHODS)),
    )
    _write_status(writer, "complete", clusters, seed)
    return labelled_df.select(*_STUDY_COLUMNS)


def study_cluster_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit all six methods, save the models and the labelled `member_table`, and run `report_study` on the output."""
    writer = Output(spark, output, "study-report")
    members = customer_features(spark, data_dir)
    segmenter = Segmenter.fit(members, clusters, seed)
    run_concurrently(
        spark,
        lambda: _write_member_table(segmenter, members, writer),
        lambda: segmenter.save(writer),
    )
    return report_study(spark, writer.folder, output=writer.folder)


def report_study(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Profile each cluster of the study saved in `data_dir`, without refitting or reading purchase lines.

    Returns each cluster's position, size, share, means, bubble size and caption. Writes `method_summaries`,
    `share_matrix` and `cluster_profiles`, plus `bubbles` and `captions`, which also include the tiers.
    """
    labelled_df = read_raw_table(spark, data_dir, _MEMBER_TABLE)
    tables = {
        "cluster_report": profiles.cluster_report(
            labelled_df, METHODS, charted=CLUSTERINGS
        ),
        "method_summaries": profiles.build_method_summaries(labelled_df),
        "share_matrix": profiles.build_share_table(labelled_df),
        "cluster_profiles": profiles.build_model_profiles(labelled_df),
        "bubbles": profiles.bubbles(labelled_df, CLUSTERINGS),
        "captions": profiles.captions(labelled_df, CLUSTERINGS),
    }
    return Output(spark, output, "study-report").tables(tables)[0]


def _write_member_table(
    segmenter: Segmenter, members: DataFrame, writer: Output
) -> DataFrame:
    return writer.table(
        _MEMBER_TABLE, segmenter.predict(members).select(*_STUDY_COLUMNS, "tier")
    )


def _write_status(writer: Output, status: str, clusters: int, seed: int) -> None:
    schema = "status string, since timestamp, clusters int, seed bigint"
    writer.table(
        "study_status",
        create_small_df(
            writer.spark, [(status, datetime.now(UTC), clusters, seed)], schema
        ),
    )


def _report_invalid_dates(lines: DataFrame, writer: Output) -> None:
    invalid_dates_df = writer.table(
        "invalid_dates", count_by_date_string(filter_invalid_dates(lines))
    )
    if invalid_count := invalid_dates_df.agg(F.sum("lines")).first()[0]:
        warnings.warn(
            f"{invalid_count} lines have an invalid date; see invalid_dates in {writer.folder}",
            stacklevel=2,
        )


def model_comparison_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit four clustering models using the uploaded catalogue and compare them pairwise.

    Returns each pair's agreement metrics and both silhouette scores. Writes `member_labels` with the features
    and the four labels, `silhouettes` with one row per method, `agreement` and `ari_matrix`.
    """
    members = member_features(*read_purchases(spark, data_dir, "uploaded_products"))
    return _compare_methods(
        members, Output(spark, output, "model-comparison"), clusters, seed
    ).report


def uploaded_files_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    date_layout: str = ISO_DATE_FORMAT,
    clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the full model comparison on uploaded purchase files and catalogues.

    Each product is taken from the latest catalogue that lists it. A slot without an accepted file falls back
    to its default table, and `input_sources` records the source used. Returns the members with their features,
    count of lines with no catalogue match, and five labels. Also writes `rejected_files` and the same tables as
    `model_comparison_report`.
    """
    writer = Output(spark, output, "upload-comparison")
    files_df = read_table(spark, data_dir, "upload_files").where(
        col("slot").isin(*_DEFAULT_TABLES)
    )
    with Uploads(files_df) as uploads:
        accepted_counts_df = (
            uploads.files().where("status = 'ok'").groupBy("slot").count()
        )
        accepted_counts = dict(
            collect_bounded(accepted_counts_df, len(_DEFAULT_TABLES), "slots")
        )
        sources = [
            (
                slot,
                "uploads" if slot in accepted_counts else "default",
                accepted_counts.get(slot, 0),
            )
            for slot in _DEFAULT_TABLES
        ]
        sources = create_small_df(
            spark, sources, "input string, source string, accepted_files bigint"
        )
        writer.tables({"rejected_files": uploads.rejected(), "input_sources": sources})

        def read_slot_or_default(
            slot: str, parse_records: Callable[[DataFrame], DataFrame]
        ) -> DataFrame:
            if slot in accepted_counts:
                return parse_records(uploads.records().where(col("slot") == slot))
            return read_table(
                spark, data_dir, _DEFAULT_TABLES[slot], without=("received_at",)
            )

        lines = read_slot_or_default(
            "purchases", lambda records: parse_lines(records, date_layout)
        )
        catalogue = read_slot_or_default(
            "products",
            lambda records: materialize(
                get_latest_products(parse_products(records), files_df)
            ),
        )
        members = member_features(lines, catalogue, unmatched_lines=unmatched_lines())
    rfm_labelled_df = with_codes_or_zeros(members).select(
        *members.columns, METHODS["RFM"]
    )
    return _compare_methods(rfm_labelled_df, writer, clusters, seed).labels


def _compare_methods(
    members: DataFrame, writer: Output, clusters: int, seed: int
) -> Comparison:
    points = PointSet.standardised(members)
    models = fit_clusterings(points, clusters, seed)
    label_columns = get_labelings_by_short_name(models)
    labelled_df = with_labels(points.rows, key_by_label_column(models), scaled=True)
    labelled_df = writer.table(
        "member_labels", labelled_df.select(*members.columns, *label_columns.values())
    )

    def write_agreement() -> DataFrame:
        agreement_df = writer.table(
            "agreement", compute_pairwise_agreement(labelled_df, label_columns)
        )
        writer.table("ari_matrix", build_ari_matrix(agreement_df, list(label_columns)))
        return agreement_df

    def write_silhouettes() -> DataFrame:
        return writer.table(
            "silhouettes",
            rank_methods(points.scaler.transform(labelled_df), label_columns),
        )

    report_df = join_method_metric(
        *run_concurrently(writer.spark, write_agreement, write_silhouettes),
        "silhouette",
    )
    columns = (
        "method_a",
        "method_b",
        "ari",
        "nmi",
        "silhouette_a",
        "silhouette_b",
        "members",
    )
    return Comparison(report_df.select(*columns), labelled_df)


def predict_saved(spark: SparkSession, data_dir: str, *, models: str) -> DataFrame:
    """Load a study's saved models from the `models` folder and label new customers with all six methods."""
    labelled_df = Segmenter.load(spark, models).predict(
        read_table(spark, data_dir, "new_customers")
    )
    return labelled_df.select("prospect_id", *METHODS.values())


def fit_save_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit all six methods on the members, save the models, then reload them to label new customers."""
    writer = Output(spark, output, "models")
    Segmenter.fit(customer_features(spark, data_dir), clusters, seed).save(writer)
    return predict_saved(spark, data_dir, models=writer.folder)
