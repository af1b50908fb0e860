"""Jobs that assign new customers and members to clusters using saved models, without refitting."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillmark.frames import require_columns
from tillmark.models.clusterings import (
    ClusteringModel,
    distances_by_method,
    leaves_by_method,
    with_labels,
)
from tillmark.models.rfm import RfmModel, score_members
from tillmark.models.segmenter import key_by_label_column
from tillmark.models.store import load_clusterings, save_rfm
from tillmark.names import (
    CLUSTERINGS,
    FEATURES,
    MEASURES,
    MEMBER_KEY,
    METHODS,
    SCORE_COLUMNS,
)
from tillmark.operators.labels import unpivot_labels, join_labels_to_lines
from tillmark.operators.segments import with_advice
from tillmark.plans.features import customer_features
from tillmark.session import run_concurrently
from tillmark.sources.storage import Output
from tillmark.sources.tables import read_purchases, read_table

_PROSPECT = "prospect_id"


@dataclass(frozen=True)
class Stored:
    """Paths to artifacts from earlier runs that a job can use instead of the data directory.

    `models` is the output directory of a fitting job or a study. `features` is the path to a Parquet table of
    member features, such as a study's `member_table.parquet`. Setting it avoids re-aggregating the purchase lines.
    """

    models: str | None = None
    features: str | None = None

    def clusterings(
        self, spark: SparkSession, data_dir: str, methods: Iterable[str]
    ) -> dict[str, ClusteringModel]:
        """Load the saved models for the given methods."""
        return load_clusterings(spark, self.models or data_dir, methods)

    def clustering(
        self, spark: SparkSession, data_dir: str, method: str
    ) -> ClusteringModel:
        """Load the saved model for the given method."""
        return self.clusterings(spark, data_dir, [method])[method]

    def members(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read each member's four features from the stored table, or compute them if no path is set."""
        if not self.features:
            return customer_features(spark, data_dir)
        members_df = spark.read.parquet(str(self.features))
        require_columns(members_df, (MEMBER_KEY, *FEATURES), str(self.features))
        return members_df.select(MEMBER_KEY, *FEATURES)


NOTHING_STORED = Stored()


def predict_kmeans(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Return each new customer's cluster and distance to its centroid for both saved k-means models."""
    models = stored.clusterings(spark, data_dir, ["KMeans", "SparkKMeans"])
    return distances_by_method(
        read_table(spark, data_dir, "new_customers"), _PROSPECT, models
    )


def predict_gmm(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Assign each new customer to the most probable component of the saved Gaussian mixture."""
    predictions_df = stored.clustering(spark, data_dir, "GMM").predict(
        read_table(spark, data_dir, "new_customers")
    )
    return predictions_df.select(_PROSPECT, "cluster", "probability")


def predict_ward(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Assign each new customer to the cluster of the nearest leaf node in both saved Ward models."""
    models = stored.clusterings(spark, data_dir, ["Agglomerative", "Hierarchical"])
    return leaves_by_method(
        read_table(spark, data_dir, "new_customers"), _PROSPECT, models
    )


def predict_rfm(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score new customers against the members' quartile boundaries, which are written to `rfm_edges`."""
    customers_df = read_table(spark, data_dir, "new_customers")
    model = RfmModel.fit(customer_features(spark, data_dir))
    save_rfm(Output(spark, output, "rfm-edges"), model)
    return model.predict(customers_df).select(
        _PROSPECT, *SCORE_COLUMNS, "rfm_score", "cluster_rfm", "tier"
    )


def gmm_membership(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Return each member's probability of belonging to each component of the saved Gaussian mixture."""
    model = stored.clustering(spark, data_dir, "GMM")
    return model.memberships(stored.members(spark, data_dir)).select(
        MEMBER_KEY, "cluster", "probability"
    )


def clustered_members(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Return each member's features with a label column for each of the five saved clustering models."""
    models, members_df = run_concurrently(
        spark,
        lambda: stored.clusterings(spark, data_dir, CLUSTERINGS),
        lambda: stored.members(spark, data_dir),
    )
    return with_labels(members_df, key_by_label_column(models))


def labelled_members(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Return each member's features, RFM scores and tier with a label column for each of the six methods."""
    return score_members(clustered_members(spark, data_dir, stored=stored))


def member_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Relabel all members with the six methods, and write one row per member and method to `member_labels`."""
    labels_df = unpivot_labels(
        labelled_members(spark, data_dir, stored=stored), METHODS, [MEMBER_KEY]
    )
    return Output(spark, output, "member-labels").table("member_labels", labels_df)


def member_advice(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Assign each member a cluster with the saved k-means model and look up its playbook advice."""
    playbook_df = read_table(spark, data_dir, "cluster_playbook")
    model = stored.clustering(spark, data_dir, "KMeans")
    predictions_df = model.predict(stored.members(spark, data_dir)).select(
        MEMBER_KEY, *MEASURES, "cluster"
    )
    return with_advice(predictions_df, playbook_df, model.labels)


def label_lines(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Join each member's six labels to their purchase lines for line-level analysis."""
    return join_labels_to_lines(
        *read_purchases(spark, data_dir),
        labelled_members(spark, data_dir, stored=stored),
        METHODS
    )
