"""Test method comparison on uploaded files and reports built from a study's saved output."""

from datetime import timedelta

import numpy as np
import pytest

from tests import brute_force, shop
from tests.support import (
    assert_same_rows,
    to_pandas_by_member,
    feature_matrix,
    collect_rows,
)
from tests.test_uploads import to_csv_bytes
from tillmark.names import MEAN_COLUMNS, METHODS
from tillmark.plans import features, reports, scores, studies
from tillmark.plans.prediction import Stored
from tillmark.sources.tables import read_raw_table

PRODUCT_HEADER = ["productId", "productName", "price", "Category"]


def test_comparison_uses_latest_uploaded_record_per_product(spark, shop_dir, tmp_path):
    products = shop.tables()["uploaded_products"]
    latest_rows = [row for row in products if row[0] in (9, 10)]
    older_rows = [row for row in products if row[0] not in (9, 10)]
    files = [
        (
            1,
            "products",
            "a.csv",
            shop.NOON,
            to_csv_bytes(PRODUCT_HEADER, [(10, "lower id", 77, "x")]),
        ),
        (2, "products", "b.csv", shop.NOON, to_csv_bytes(PRODUCT_HEADER, latest_rows)),
        (
            3,
            "products",
            "c.csv",
            shop.NOON - timedelta(1),
            to_csv_bytes(PRODUCT_HEADER, [*older_rows, (9, "earlier", 88, "y")]),
        ),
        (4, "purchases", "d.csv", shop.NOON, b"Date\n2024-01-01\n"),
    ]
    data_dir = shop.write_tables(
        tmp_path / "data", upload_files=files, purchase_lines=shop.purchase_lines()
    )
    result_df = studies.uploaded_files_comparison(spark, data_dir, output=tmp_path)
    assert_same_rows(
        result_df.select(result_df.columns[:6]),
        features.features_uploaded_catalogue(spark, shop_dir),
    )
    sources_df = read_raw_table(spark, tmp_path, "input_sources")
    assert_same_rows(
        sources_df, [("purchases", "default", 0), ("products", "uploads", 3)]
    )
    assert collect_rows(
        read_raw_table(spark, tmp_path, "rejected_files").select("file_id")
    ) == [(4,)]

    labels = to_pandas_by_member(result_df)
    points = brute_force.standardise(feature_matrix(result_df))
    for method, silhouette, *_ in collect_rows(
        read_raw_table(spark, tmp_path, "silhouettes")
    ):
        expected = brute_force.silhouettes(
            points, labels[f"cluster_{method.lower()}"]
        ).mean()
        assert silhouette == pytest.approx(expected, abs=0.002)
    pairs = read_raw_table(spark, tmp_path, "agreement").collect()
    assert (
        len(pairs) == 6 and read_raw_table(spark, tmp_path, "ari_matrix").count() == 3
    )
    for pair in pairs:
        pair_labels = (
            list(labels[f"cluster_{method.lower()}"])
            for method in (pair.method_a, pair.method_b)
        )
        assert (pair.ari, pair.nmi) == pytest.approx(
            brute_force.agreement(*pair_labels)
        )


def test_uploaded_sales_with_custom_date_format_join_default_catalogue(
    spark, shop_dir, tmp_path
):
    sales_df = features.enrich_lines(spark, shop_dir).selectExpr(
        "member_number",
        "date_format(purchase_date, 'dd/MM/yyyy')",
        "product_id",
        "item_count",
    )
    sales_csv = to_csv_bytes(
        ["Member_number", "Date", "productId", "items"], collect_rows(sales_df)
    )
    upload = (1, "purchases", "a.csv", shop.NOON, sales_csv)
    data_dir = shop.write_tables(
        tmp_path, upload_files=[upload], products=shop.products()
    )
    result_df = studies.uploaded_files_comparison(
        spark, data_dir, date_layout="dd/MM/yyyy"
    )
    assert_same_rows(
        result_df.select(result_df.columns[:5]),
        features.customer_features(spark, shop_dir),
    )
    cluster_columns = "member_number", "cluster_rfm"
    assert_same_rows(
        result_df.select(*cluster_columns),
        scores.rfm_score_codes(spark, shop_dir).select(*cluster_columns),
    )


def test_study_report_matches_saved_labels_and_models(spark, shop_dir, tmp_path):
    report = (
        studies.study_cluster_report(spark, shop_dir, output=tmp_path)
        .toPandas()
        .sort_values("cluster")
    )
    members_df = read_raw_table(spark, tmp_path, "member_table")
    labels = to_pandas_by_member(members_df)
    values = feature_matrix(members_df)
    for method, column in METHODS.items():
        method_rows = report[report.method == method]
        assert list(method_rows.members) == list(
            labels[column].value_counts().sort_index()
        )
        assert list(method_rows.position) == list(range(len(method_rows)))
        assert method_rows[list(MEAN_COLUMNS)].values == pytest.approx(
            brute_force.cluster_means(values, labels[column].values)
        )
    chart_rows = report.dropna()
    assert set(chart_rows.method) == set(METHODS) - {"RFM"}
    assert np.allclose(chart_rows.bubble_size, 3 * chart_rows.frequency_mean)
    assert set(chart_rows.caption) < {
        row.caption for row in read_raw_table(spark, tmp_path, "captions").collect()
    }

    artifacts = Stored(
        models=str(tmp_path), features=f"{tmp_path}/member_table.parquet"
    )
    jobs_by_table = {
        "method_summaries": reports.method_summaries,
        "share_matrix": reports.method_share_matrix,
        "cluster_profiles": reports.cluster_profiles,
        "bubbles": reports.profile_bubbles,
        "captions": reports.profile_captions,
    }
    for name, job in jobs_by_table.items():
        assert_same_rows(
            read_raw_table(spark, tmp_path, name),
            job(spark, "no data folder is read", stored=artifacts),
        )
