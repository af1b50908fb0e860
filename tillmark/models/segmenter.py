"""Fit, save and apply several segmentation methods as a single model."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillmark.frames import MissingColumnsError, create_small_df
from tillmark.models import store
from tillmark.models.clusterings import ClusteringModel, with_labels
from tillmark.models.kmeans import fit_kmeans, fit_single_runs
from tillmark.models.mixture import fit_mixture
from tillmark.models.points import PointSet
from tillmark.models.rfm import RfmModel
from tillmark.models.ward import fit_ward
from tillmark.names import (
    DEFAULT_CLUSTERS,
    DEFAULT_SEED,
    FEATURES,
    MEASURES,
    METHODS,
    resolve_method,
)
from tillmark.session import run_concurrently
from tillmark.sources.storage import Output


def fit_clusterings(
    points: PointSet, n_clusters: int = DEFAULT_CLUSTERS, seed: int = DEFAULT_SEED
) -> dict[str, ClusteringModel]:
    """Fit best-of-ten k-means, a Gaussian mixture and a Ward tree concurrently from a shared summary.

    The Ward cut is returned twice, with 0-based and 1-based labels.
    """
    kmeans, mixture, tree = run_concurrently(
        points.rows.sparkSession,
        lambda: fit_kmeans(points, n_clusters, seed),
        lambda: fit_mixture(points, n_clusters, seed),
        lambda: fit_ward(points),
    )
    return {
        "KMeans": kmeans,
        "GMM": mixture,
        "Agglomerative": tree.cut(n_clusters),
        "Hierarchical": tree.cut(n_clusters, first_label=1),
    }


def key_by_label_column(
    models: Mapping[str, ClusteringModel],
) -> dict[str, ClusteringModel]:
    """Return the models keyed by label column name instead of method name."""
    return {METHODS[method]: model for method, model in models.items()}


@dataclass(frozen=True)
class Segmenter:
    """Composite model holding the five clustering models and the RFM model."""

    clusterings: Mapping[str, ClusteringModel]
    rfm: RfmModel

    @classmethod
    def fit(
        cls,
        members: DataFrame,
        n_clusters: int = DEFAULT_CLUSTERS,
        seed: int = DEFAULT_SEED,
    ) -> "Segmenter":
        """Fit all six methods concurrently on a materialised feature table."""
        if n_clusters < 2:
            raise ValueError("a segmentation needs at least two clusters")
        rfm, clusterings, [single_run_model] = run_concurrently(
            members.sparkSession,
            lambda: RfmModel.fit(members),
            lambda: fit_clusterings(PointSet.standardised(members), n_clusters, seed),
            lambda: fit_single_runs(
                PointSet.standardised(members, sample=True), n_clusters, [seed]
            ),
        )
        return cls({**clusterings, "SparkKMeans": single_run_model}, rfm)

    def save(self, output: Output) -> None:
        """Save the scalers, models and quartile edges, overwriting any existing ones."""
        run_concurrently(
            output.spark,
            lambda: store.save_clusterings(output, self.clusterings),
            lambda: store.save_rfm(output, self.rfm),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Segmenter":
        """Load a segmenter written by `save`, without refitting."""
        return cls(
            store.load_clusterings(spark, model_dir), store.load_rfm(spark, model_dir)
        )

    def predict(self, df: DataFrame, methods: Iterable[str] = METHODS) -> DataFrame:
        """Add a label column per method; RFM also adds scores and tier. Unknown method names raise an error."""
        methods = [resolve_method(name) for name in methods]
        labelled_df = with_labels(
            df,
            {
                METHODS[name]: self.clusterings[name]
                for name in methods
                if name != "RFM"
            },
        )
        return self.rfm.predict(labelled_df) if "RFM" in methods else labelled_df

    def predict_one(
        self, spark: SparkSession, features: Mapping[str, float], method: str = "KMeans"
    ) -> int | None:
        """Predict the label for a single customer from a mapping of feature names to values."""
        method = resolve_method(method)
        required_cols = MEASURES if method == "RFM" else FEATURES
        if missing := [name for name in required_cols if name not in features]:
            raise MissingColumnsError(f"the customer lacks {', '.join(missing)}")
        values = [
            None if features[name] is None else float(features[name])
            for name in required_cols
        ]
        customer_df = create_small_df(
            spark, [values], ", ".join(f"{name} double" for name in required_cols)
        )
        return self.predict(customer_df, [method]).first()[METHODS[method]]
