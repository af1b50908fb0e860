"""Jobs that validate the input data and aggregate it into member features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.dates import ISO_DATE_FORMAT, parse_date_with_formats
from tillmark.models.points import PointSet
from tillmark.names import MEASURES, MEMBER_KEY, SCALED_FEATURES
from tillmark.operators.features import (
    member_features,
    compute_recovered_recency,
    build_rfm_snapshot,
    unmatched_lines,
)
from tillmark.operators.histograms import compute_histograms
from tillmark.operators.incremental import FeatureTable
from tillmark.operators.lines import (
    count_by_date_string,
    enrich,
    filter_invalid_dates,
    compute_table_stats,
)
from tillmark.sources.csv_files import (
    read_catalogue_csv,
    read_lines_csv,
    run_with_csv_fallback,
)
from tillmark.sources.storage import Output
from tillmark.sources.tables import read_purchases, read_raw_table, read_table

# Known point-of-sale date formats, most likely first.
TILL_LAYOUTS = (
    ISO_DATE_FORMAT,
    "dd/MM/yyyy",
    "dd-MM-yyyy",
    "yyyyMMdd",
    "yyyy-MM-dd HH:mm",
)


class InvalidDatesError(ValueError):
    """Raised when invalid date strings are found in strict mode."""


def import_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    lines: str = "purchase_lines.csv",
    catalogue: str = "products.csv",
    date_layout: str | None = None,
) -> DataFrame:
    """Ingest CSV exports of purchase lines and products into a data directory for downstream jobs.

    `lines` and `catalogue` each name a CSV file with a header, or a directory of such files, in `data_dir`.
    Returns summary statistics for the two tables written to `output`.
    """
    tables = {
        "purchase_lines": read_lines_csv(spark, f"{data_dir}/{lines}", date_layout),
        "products": read_catalogue_csv(spark, f"{data_dir}/{catalogue}"),
    }
    return compute_table_stats(
        dict(
            zip(
                tables,
                Output(spark, output).apart_from(data_dir).tables(tables),
                strict=True,
            )
        )
    )


def input_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and completeness of the purchase lines and both catalogues, to catch a bad load early."""
    table_names = ("purchase_lines", "products", "uploaded_products")
    return compute_table_stats(
        {name: read_raw_table(spark, data_dir, name) for name in table_names}
    )


def strict_date_check(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count the purchase lines and members affected by each invalid date string.

    Invalid lines are written to `misdated_lines`. With `strict`, raises `InvalidDatesError` if any are found.
    """
    lines_df = read_table(spark, data_dir, "purchase_lines")
    invalid_df = Output(spark, output, "date-check").table(
        "misdated_lines", filter_invalid_dates(lines_df)
    )
    if strict and (example := invalid_df.first()):
        raise InvalidDatesError(
            f"{invalid_df.count()} lines have an invalid date, such as {example.purchase_date!r}"
        )
    return count_by_date_string(invalid_df)


def recover_purchase_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    layouts: Sequence[str] = TILL_LAYOUTS,
) -> DataFrame:
    """Parse each date with the first matching format in `layouts` and return each member's corrected recency.

    All lines are written to `dated_lines`, with the parsed `date_read` alongside the original string.
    Strings that match no format are listed in `unread_dates`.
    """
    lines_df = read_table(spark, data_dir, "purchase_lines")
    writer = Output(spark, output, "date-recovery")
    parsed_df = writer.table(
        "dated_lines",
        lines_df.withColumn(
            "date_read", parse_date_with_formats("purchase_date", layouts)
        ),
    )
    writer.table(
        "unread_dates",
        count_by_date_string(
            parsed_df.where("date_read IS NULL AND purchase_date IS NOT NULL")
        ),
    )
    return compute_recovered_recency(parsed_df)


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase line with its parsed date, month, product attributes and amount."""
    return enrich(*read_purchases(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase lines into recency, frequency, monetary value and category diversity per member."""
    return member_features(*read_purchases(spark, data_dir))


def features_uploaded_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features with a user-uploaded catalogue and count each member's unmatched lines."""
    return member_features(
        *read_purchases(spark, data_dir, "uploaded_products"),
        unmatched_lines=unmatched_lines(),
    )


def features_from_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    date_layout: str | None = None,
) -> DataFrame:
    """Build the features from `purchase_lines.csv` and `products.csv`, and export them as CSV.

    Each input is a CSV file with a header, or a directory of such files. Returns the rows of `customer_features.csv`.
    """

    def build_features(uniform: bool) -> DataFrame:
        lines_df = read_lines_csv(
            spark, f"{data_dir}/purchase_lines.csv", date_layout, uniform
        )
        catalogue_df = read_catalogue_csv(spark, f"{data_dir}/products.csv")
        return member_features(lines_df, catalogue_df)

    return Output(spark, output, "features").csv(
        "customer_features", run_with_csv_fallback(spark, build_features)
    )


def incremental_feature_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    through: str | None = None,
) -> DataFrame:
    """Upsert new data into the `member_features` table by arrival month and return statistics for each load.

    A rerun with the same `output` resumes after the last completed load and picks up any lines added to
    the latest month since then. Use `FeatureTable.features` to read the result.
    """
    table = FeatureTable(
        spark, Output(spark, output, "feature-merge").path("member_features")
    )
    table.merge(
        read_table(spark, data_dir, "purchase_lines"),
        read_table(spark, data_dir, "products"),
        through,
    )
    return table.loads()


def rfm_snapshot_events(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "events",
    customer: str = "user_id",
    time: str = "ts",
    counted: str = "event_type",
    amount: str | None = "value",
    date_layout: str = ISO_DATE_FORMAT,
) -> DataFrame:
    """Compute recency, frequency and monetary value from any timestamped event log, given four column names."""
    return build_rfm_snapshot(
        read_raw_table(spark, data_dir, table),
        customer,
        time,
        counted,
        amount,
        date_layout,
    )


def feature_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 20
) -> DataFrame:
    """Count members in equal-width bins of each measure, to show skew and outliers before clustering."""
    return compute_histograms(customer_features(spark, data_dir), MEASURES, bins)


def scale_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features with the population standard deviation, as used when comparing methods."""
    return PointSet.standardised(customer_features(spark, data_dir)).rows.select(
        MEMBER_KEY, *SCALED_FEATURES
    )


def scale_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features with the sample standard deviation, as used by the single k-means run."""
    return PointSet.standardised(
        customer_features(spark, data_dir), sample=True
    ).rows.select(MEMBER_KEY, *SCALED_FEATURES)
