import numpy as np
import pytest
from pyspark.sql.functions import col

from cepmill.dataset import DataSet
from cepmill.models import queries
from cepmill.models.address_match import score_match_candidates
from cepmill.models.classifier import evaluate, train_and_score
from cepmill.models.lookups import score_invalid_risk
from cepmill.models.zones import assign_zones
from tests.support import fetch_sql_rows, make_df, values


def area_under_roc(scores_and_labels) -> float:
    scores, labels = map(np.array, zip(*scores_and_labels))
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def assert_classifier_quality(
    rows, score_col: str, ground_truth: list[tuple], min_auc: float | None
) -> None:
    """Check splits, scores and optionally test AUC against (key, split, label) ground truth."""
    assert sorted((row[0], row.data_split) for row in rows) == sorted(
        t[:2] for t in ground_truth
    )
    scores = {row[0]: row[score_col] for row in rows}
    assert all(0 <= score <= 1 for score in scores.values())
    if min_auc:
        held_out = [
            (scores[key], label)
            for key, split, label in ground_truth
            if split == "test"
        ]
        assert area_under_roc(held_out) >= min_auc


@pytest.fixture(params=["large", "awkward"])
def data(request, tables_root, awkward_dir) -> tuple[str, bool]:
    """Return a dataset directory and whether it has enough signal to evaluate a model."""
    return (
        (str(tables_root / "sf0.1"), True)
        if request.param == "large"
        else (awkward_dir, False)
    )


def test_address_match(spark, data):
    input_dir, has_signal = data
    rows = queries.learn_address_match(spark, input_dir).collect()
    ground_truth_sql = """
        SELECT review_id,
            if(is_match IS NULL, 'unlabelled', if(account_id % 5 = 0, 'test', 'train')), is_match
        FROM match_reviews
    """
    assert_classifier_quality(
        rows, "score", fetch_sql_rows(ground_truth_sql, input_dir), has_signal and 0.9
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)


def test_geocoder_hits(spark, data):
    input_dir, has_signal = data
    ground_truth_sql = """
        SELECT DISTINCT zipcode,
            if(openstreetmap_flag IS NULL, 'new', if(zipcode::INTEGER % 7 = 0, 'test', 'train')),
            openstreetmap_flag
        FROM addresses FULL JOIN postal_directory USING (zipcode)
        WHERE zipcode SIMILAR TO '[0-9]{8}'
    """
    rows = queries.learn_geocoder_hits(spark, input_dir).collect()
    assert_classifier_quality(
        rows, "score", fetch_sql_rows(ground_truth_sql, input_dir), has_signal and 0.65
    )


def test_flipping_test_labels_does_not_change_match_scores(spark, data_dir):
    dataset = DataSet(spark, data_dir)
    reviews_df = dataset["match_reviews"]
    flipped_df = reviews_df.withColumn(
        "is_match", col("is_match") != (col("account_id") % 5 == 0)
    )
    before, after = (
        score_match_candidates(df, dataset["accounts"], dataset["postal_directory"])
        for df in (reviews_df, flipped_df)
    )
    assert values(before.rows, "review_id", "score") == values(
        after.rows, "review_id", "score"
    )
    assert before.quality.area_under_roc == pytest.approx(
        1 - after.quality.area_under_roc
    )


def test_relabelling_test_codes_does_not_change_risk_scores(spark, data_dir):
    dataset = DataSet(spark, data_dir)
    addresses_df, invalid_df = (
        dataset[name].select("zipcode") for name in ("addresses", "invalid_codes")
    )
    is_held_out = col("zipcode").cast("int") % 7 == 0
    relabelled_dfs = addresses_df.filter(~is_held_out), invalid_df.union(
        addresses_df.filter(is_held_out)
    )
    before, after = (
        dict(
            values(
                score_invalid_risk(*dfs, dataset["accounts"], "cep").rows,
                "zipcode",
                "score",
            )
        )
        for dfs in ((addresses_df, invalid_df), relabelled_dfs)
    )
    assert after == pytest.approx(before, abs=1e-8)


def test_single_class_training_set_predicts_smoothed_base_rate(spark):
    rows = [
        ("train", True, 1.0),
        ("train", True, None),
        ("test", False, 3.0),
        ("new", None, 1.0),
    ]
    examples_df = make_df(spark, "data_split string, label boolean, x double", rows)
    assert (
        values(train_and_score(examples_df, "label", ["x"], 4).rows, "score")
        == [0.75] * 4
    )


def test_auc_counts_ties_as_half(spark):
    rows = [(0.1, False), (0.5, False), (0.5, True), (1.0, True)]
    assert evaluate(make_df(spark, "score double, y boolean", rows), "y") == (
        2,
        2,
        0.875,
        0.75,
    )


def assert_zones_converged(rows, points: dict, num_zones: int) -> float:
    """Assert that the zones form a converged k-means clustering and return its weighted cost."""
    coords = np.array([points[row.zipcode] for row in rows])
    weights, ids = (
        np.array([row[name] for row in rows]) for name in ("weight", "zone_id")
    )
    assert set(ids) == set(range(num_zones))
    means = np.array(
        [np.average(coords[ids == z], 0, weights[ids == z]) for z in range(num_zones)]
    )
    centroids = [(row.centre_latitude, row.centre_longitude) for row in rows]
    assert np.allclose(centroids, means[ids], rtol=0, atol=1e-9)
    squared_distances = ((coords[:, None] - means) ** 2).sum(axis=2)
    cost = weights @ squared_distances[np.arange(len(rows)), ids]
    assert weights @ squared_distances.min(axis=1) >= 0.99 * cost
    return cost


@pytest.mark.parametrize("close_points, zones", [(1, 2), (3, 4), (30, 6)])
def test_zones_are_non_empty_with_near_duplicate_points(spark, close_points, zones):
    points = {str(n): (-23.0 + n % close_points * 1e-6, -46.0) for n in range(60)}
    points["far"] = (0.0, -60.0)
    rows = [(code, 1 + 1000 * (code == "7"), *point) for code, point in points.items()]
    codes_df = make_df(
        spark, "zipcode string, weight long, latitude double, longitude double", rows
    )
    assert_zones_converged(assign_zones(codes_df, zones=6).collect(), points, zones)
