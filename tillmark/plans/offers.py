"""Jobs that generate product offers from segments and clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.functions.rules import AT_RISK, DEFAULT_THRESHOLDS, Thresholds
from tillmark.names import MEMBER_KEY
from tillmark.operators import products
from tillmark.plans.prediction import NOTHING_STORED, Stored
from tillmark.plans.segments import segments_by_scores, segments_by_thresholds
from tillmark.sources.tables import read_purchases


def member_product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    per_member: int = 5,
    stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Recommend the most popular products in each member's k-means cluster, excluding any they already bought."""
    members_df = stored.clustering(spark, data_dir, "KMeans").predict(
        stored.members(spark, data_dir)
    )
    return products.recommend_by_cluster(
        *read_purchases(spark, data_dir), members_df, per_member
    )


def segment_product_bundles(
    spark: SparkSession, data_dir: str, *, min_baskets: int = 3
) -> DataFrame:
    """Find the pairs of products that each marketing segment buys together, as candidates for bundle offers."""
    return products.find_segment_bundles(
        *read_purchases(spark, data_dir),
        segments_by_scores(spark, data_dir),
        min_baskets
    )


def winback_offers(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the win-back list of at-risk members, with each member's favourite product for a discount offer."""
    at_risk_df = segments_by_thresholds(spark, data_dir, thresholds=thresholds).where(
        col("segment") == AT_RISK
    )
    return products.with_favourite_product(
        at_risk_df.select(MEMBER_KEY, "recency", "monetary"),
        *read_purchases(spark, data_dir)
    )
