"""Save and load models as plain Parquet tables that any engine can read."""

from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tillmark.frames import collect_bounded, create_small_df
from tillmark.models.clusterings import (
    KMeansModel,
    ClusteringModel,
    WardModel,
    MixtureModel,
)
from tillmark.models.rfm import RfmModel
from tillmark.models.scaler import Scaler
from tillmark.names import CLUSTERINGS
from tillmark.operators.scoring import build_edge_table
from tillmark.sources.storage import Output
from tillmark.sources.tables import TABLE_SCHEMAS, to_ddl, read_raw_table, read_table

_MODELS_TABLE = "saved_models"
_RFM_EDGES_TABLE = "rfm_edges"


def build_model_table(
    spark: SparkSession, models: Mapping[str, ClusteringModel]
) -> DataFrame:
    """Serialise clustering models to a DataFrame with the `saved_models` schema, one row per method."""
    rows = [
        (name, model.scaler.means, model.scaler.deviations, _components(model))
        for name, model in models.items()
    ]
    return create_small_df(spark, rows, to_ddl(TABLE_SCHEMAS[_MODELS_TABLE]))


def _components(model: ClusteringModel) -> list[tuple]:
    weights = covariances = [None] * len(model.labels)
    if isinstance(model, MixtureModel):
        weights = model.weights.tolist()
        covariances = [matrix.ravel().tolist() for matrix in model.covariances]
    return list(
        zip(model.labels, weights, model.centres.tolist(), covariances, strict=True)
    )


def save_clusterings(output: Output, models: Mapping[str, ClusteringModel]) -> None:
    """Write the models to the output folder's `saved_models` table, overwriting any existing table."""
    output.table(_MODELS_TABLE, build_model_table(output.spark, models))


def load_clusterings(
    spark: SparkSession, folder: str, methods: Iterable[str] = CLUSTERINGS
) -> dict[str, ClusteringModel]:
    """Load the models for `methods` from the `saved_models` table of a data or output folder, without refitting."""
    methods = list(methods)
    models_df = read_table(spark, folder, _MODELS_TABLE).where(
        col("method_name").isin(methods)
    )
    rows = {
        row.method_name: row
        for row in collect_bounded(
            models_df, len(methods), "saved models of these names"
        )
    }
    if missing := [method for method in methods if method not in rows]:
        raise ValueError(f"no saved model for {', '.join(missing)} in {folder}")
    return {method: _clustering_from_row(rows[method]) for method in methods}


def load_clustering(spark: SparkSession, folder: str, method: str) -> ClusteringModel:
    """Load the saved model for a single clustering method."""
    return load_clusterings(spark, folder, [method])[method]


def _clustering_from_row(row: Row) -> ClusteringModel:
    """Deserialise a model. Component order breaks ties, so trees keep leaf order and other models sort by label."""
    is_tree = row.method_name in ("Agglomerative", "Hierarchical")
    components = (
        row.components
        if is_tree
        else sorted(row.components, key=lambda c: c.cluster_label)
    )
    labels, weights, centres, covariances = zip(*components, strict=True)
    base_args = (
        Scaler(tuple(row.means), tuple(row.deviations)),
        labels,
        np.array(centres),
    )
    if row.method_name == "GMM":
        num_features = len(row.means)
        return MixtureModel(
            *base_args,
            np.array(weights),
            np.reshape(covariances, (-1, num_features, num_features)),
        )
    return WardModel(*base_args) if is_tree else KMeansModel(*base_args)


def save_rfm(output: Output, model: RfmModel) -> None:
    """Write the quartile edges to the output folder's `rfm_edges` table, overwriting any existing table."""
    output.table(_RFM_EDGES_TABLE, build_edge_table(output.spark, model.edges))


def load_rfm(spark: SparkSession, folder: str) -> RfmModel:
    """Load an RFM model from the quartile edges written by `save_rfm`."""
    return RfmModel.from_table(read_raw_table(spark, folder, _RFM_EDGES_TABLE))
