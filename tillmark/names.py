"""Column and method names shared across the library."""

MEMBER_KEY = "member_number"

MEASURES = ("recency", "frequency", "monetary")
FEATURES = (*MEASURES, "category_diversity")
SCORE_COLUMNS = ("r", "f", "m")
RFM_CODE_COLUMNS = ("r_code", "f_code", "m_code")

# Columns for the standardised features and the per-group feature means, in the same order as FEATURES.
SCALED_FEATURES = ("recency_z", "frequency_z", "monetary_z", "diversity_z")
MEAN_COLUMNS = ("recency_mean", "frequency_mean", "monetary_mean", "diversity_mean")

# Maps each segmentation method to its label column, in report order.
METHODS = {
    "KMeans": "cluster_kmeans",
    "GMM": "cluster_gmm",
    "Agglomerative": "cluster_agg",
    "Hierarchical": "cluster_hier",
    "RFM": "cluster_rfm",
    "SparkKMeans": "cluster_spark",
}
CLUSTERINGS = {method: column for method, column in METHODS.items() if method != "RFM"}

DEFAULT_CLUSTERS = 4
DEFAULT_SEED = 42


def get_short_name(method: str) -> str:
    """Return the short method name used in agreement tables, such as 'Agg' for 'Agglomerative'."""
    return METHODS[method].removeprefix("cluster_").capitalize()


def resolve_method(name: str) -> str:
    """Resolve a full or short method name to its canonical name, ignoring case."""
    for method in METHODS:
        if name.lower() in (method.lower(), get_short_name(method).lower()):
            return method
    raise ValueError(f"unknown method {name!r}; choose from {', '.join(METHODS)}")
