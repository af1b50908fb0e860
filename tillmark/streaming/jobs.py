"""Streaming jobs. Each processes all available input from `inbox`, stops, and returns its stored result.

Rerunning a job with the same `output` resumes from its checkpoint and processes only new files.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.rules import DEFAULT_THRESHOLDS, Thresholds
from tillmark.models.store import load_clustering
from tillmark.plans.scores import rfm_scores
from tillmark.sources.storage import Output
from tillmark.sources.tables import DEFAULT_STREAM_SOURCE, Inbox, read_table
from tillmark.streaming.customers import (
    HALF_LIFE,
    PRIOR_WEIGHT,
    update_centres_online,
    advise_new_customers,
)
from tillmark.streaming.inbox import score_uploads
from tillmark.streaming.purchases import maintain_member_totals, maintain_monthly_spend
from tillmark.streaming.requests import answer_score_requests, count_value_requests


def stream_member_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: Inbox = DEFAULT_STREAM_SOURCE,
) -> DataFrame:
    """Incrementally update each member's last purchase date, frequency, spend and category diversity."""
    lines = inbox.read(spark, data_dir, "purchase_lines")
    catalogue = read_table(spark, data_dir, "products")
    return maintain_member_totals(
        lines, catalogue, Output(spark, output, "member-totals")
    ).catch_up()


def stream_monthly_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: Inbox = DEFAULT_STREAM_SOURCE,
) -> DataFrame:
    """Incrementally update monthly spend per tier, with tiers computed once from the purchase lines in `data_dir`."""
    lines = inbox.read(spark, data_dir, "purchase_lines")
    catalogue = read_table(spark, data_dir, "products")
    job_output = Output(spark, output, "monthly-spend")
    return maintain_monthly_spend(
        lines, catalogue, lambda: rfm_scores(spark, data_dir), job_output
    ).catch_up()


def stream_score_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: Inbox = DEFAULT_STREAM_SOURCE,
) -> DataFrame:
    """Assign a segment to each submitted set of RFM scores, deduplicating by request ID."""
    requests = inbox.read(spark, data_dir, "score_requests")
    return answer_score_requests(
        requests, Output(spark, output, "score-answers")
    ).catch_up()


def stream_value_segment_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: Inbox = DEFAULT_STREAM_SOURCE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count raw-value requests per day in each of the four threshold segments."""
    requests = inbox.read(spark, data_dir, "value_requests")
    return count_value_requests(
        requests, Output(spark, output, "daily-segments"), thresholds
    ).catch_up()


def stream_predict_kmeans(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: Inbox = DEFAULT_STREAM_SOURCE,
) -> DataFrame:
    """Predict each new customer's cluster with the saved k-means model and attach its playbook advice."""
    customers = inbox.read(spark, data_dir, "new_customers")
    model = load_clustering(spark, data_dir, "KMeans")
    playbook = read_table(spark, data_dir, "cluster_playbook")
    return advise_new_customers(
        customers, model, playbook, Output(spark, output, "customer-advice")
    ).catch_up()


def stream_kmeans_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: Inbox = DEFAULT_STREAM_SOURCE,
    half_life: float = HALF_LIFE,
    prior_weight: float = PRIOR_WEIGHT,
    max_pull: float = math.inf,
) -> DataFrame:
    """Update k-means centres online from new customers, starting from the saved model.

    Returns each cluster's cumulative customer count, its centre in unscaled units and its `drift` from the
    saved centre in standard deviations. A large drift means the playbook may no longer describe the cluster.
    Outliers are not clipped by default. Set `max_pull` to clip customers more than that many standard
    deviations from their centre; `clipped` counts them. Try 4 if the input has data entry errors.
    """
    customers = inbox.read(spark, data_dir, "new_customers")
    job_output = Output(spark, output, "adapting-centres").apart_from(data_dir)
    model = load_clustering(spark, data_dir, "KMeans")
    return update_centres_online(
        customers, model, job_output, half_life, prior_weight, max_pull
    ).catch_up()


def stream_upload_inbox(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: Inbox = DEFAULT_STREAM_SOURCE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Validate and score each file of scores or raw values as it is uploaded, and return the ledger."""
    uploads = inbox.read(spark, data_dir, "upload_files")
    return score_uploads(
        uploads, Output(spark, output, "upload-inbox"), thresholds
    ).catch_up()
