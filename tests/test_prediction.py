"""Test cluster prediction with fixed models, in the JVM and over Arrow batches."""

import math

import numpy as np
import pytest

from tests.support import to_pandas_by_member, make_members_df
from tillmark.frames import MissingColumnsError
from tillmark.models.clusterings import (
    KMeansModel,
    WardModel,
    MixtureModel,
    with_labels,
)
from tillmark.models.scaler import Scaler
from tillmark.models.store import load_clustering, load_clusterings, save_clusterings
from tillmark.sources.storage import Output

IDENTITY_SCALER = Scaler((0.0,) * 4, (1.0,) * 4)
CENTRES = np.array([[0.3, 0.7, -1, 0], [0.3, 0.7, 3, 0]])
MODELS = {
    "centres": KMeansModel(IDENTITY_SCALER, (5, 9), CENTRES),
    "leaves": WardModel(IDENTITY_SCALER, (5, 9), CENTRES),
    "mixture": MixtureModel(
        IDENTITY_SCALER,
        (5, 9),
        CENTRES,
        np.array([0.5, 0.5]),
        np.array([np.eye(4)] * 2),
    ),
}
LABEL_BY_SPEND = {
    0.9: 5,
    1: 5,
    1.1: 9,
    1e6: 9,
    1e300: 9,
    -1e300: 5,
    math.inf: -1,
    math.nan: -1,
}


@pytest.fixture(scope="module")
def customers(spark):
    return make_members_df(spark, [(2, -1, spend, 0) for spend in LABEL_BY_SPEND])


@pytest.mark.parametrize("name", MODELS)
def test_jvm_and_arrow_predictions_match_on_ties_extremes_and_non_finite_values(
    customers, name
):
    model = MODELS[name]
    for predictions_df in (
        model.predict(customers),
        with_labels(customers, {"cluster": model}),
    ):
        assert list(to_pandas_by_member(predictions_df).cluster.fillna(-1)) == list(
            LABEL_BY_SPEND.values()
        )


def test_outliers_have_finite_distances_and_probabilities(customers):
    assert list(
        to_pandas_by_member(MODELS["centres"].predict(customers)).distance[4:6]
    ) == pytest.approx([1e300, 1e300])
    assert list(
        to_pandas_by_member(MODELS["mixture"].predict(customers)).probability[
            [1, 3, 4, 5]
        ]
    ) == [0.5, 1, 1, 1]


def test_memberships_keep_one_row_per_component_for_non_finite_features(customers):
    memberships = to_pandas_by_member(MODELS["mixture"].memberships(customers)).groupby(
        "member_number"
    )
    assert list(memberships.cluster.apply(sorted)) == [[5, 9]] * 8
    assert list(memberships.probability.count()) == [2] * 6 + [0] * 2
    assert list(memberships.probability.sum()[:6]) == pytest.approx([1] * 6)


def test_missing_feature_error_includes_column_name(customers):
    with pytest.raises(MissingColumnsError, match="monetary"):
        MODELS["centres"].predict(customers.drop("monetary"))


def test_save_load_round_trip_preserves_parameters(spark, shop_dir, tmp_path):
    models = load_clusterings(spark, shop_dir)
    save_clusterings(Output(spark, tmp_path), models)
    for method, reloaded in load_clusterings(spark, tmp_path).items():
        assert type(reloaded) is type(models[method])
        np.testing.assert_equal(vars(reloaded), vars(models[method]))


def test_missing_model_error_includes_method_name(spark, tmp_path):
    save_clusterings(Output(spark, tmp_path), {"KMeans": MODELS["centres"]})
    with pytest.raises(ValueError, match="no saved model for GMM"):
        load_clustering(spark, tmp_path, "GMM")
