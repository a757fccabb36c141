"""Test the ML models against in-memory NumPy reference implementations."""

import math
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.jobs.calls import operator_hierarchy
from tallyworks.jobs.gym import cluster_distributions
from tallyworks.ml import classification, clustering
from tallyworks.ml.features import train_test_split
from tallyworks.plans import calls, gym
from tallyworks.sources.csv_files import write_csv
from tallyworks.sources.stored import read_published
from tallyworks.sources.tables import load_table
from tests import brute_force
from tests.comparison import assert_rows

FEATURES = list(gym.FEATURES)


@pytest.fixture(scope="module")
def members(small_dir):
    pdf = pd.read_parquet(f"{small_dir}/gym_members.parquet").dropna(subset=FEATURES)
    return pdf.sort_values("member_id").reset_index(drop=True)


@pytest.fixture(scope="module")
def points(members):
    return brute_force.standardize(members[FEATURES].to_numpy(float))


@pytest.fixture(scope="module")
def best_error(points):
    return brute_force.best_kmeans_sse(points, gym.SEGMENTS)


def to_sorted_pandas(df):
    return df.orderBy(df.columns[0]).toPandas()


def compute_reference_probabilities(members, split):
    values = members[FEATURES].to_numpy(float)
    is_train = (split == "train").to_numpy()
    scaled = brute_force.standardize(values, by=values[is_train])
    return brute_force.ridge_probabilities(
        scaled[is_train], members.churn[is_train].to_numpy(), scaled
    )


def assert_valid_clustering(result, points, k, max_sse):
    labels = result.cluster_no.to_numpy()
    assert set(labels) == set(range(k))
    distances = brute_force.squared_distances(
        points, brute_force.cluster_means(points, labels)
    )
    assert np.allclose(
        result.squared_distance, distances[np.arange(len(points)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert result.squared_distance.sum() <= max_sse


def test_standardization_uses_training_set_statistics(spark, small_dir, members):
    result = to_sorted_pandas(gym.split_standardize(spark, small_dir))
    values = members[members.churn.isin([0, 1])][FEATURES].to_numpy(float)
    expected = brute_force.standardize(values, by=values[result.split == "train"])
    assert np.allclose(result[FEATURES], expected, rtol=0, atol=1e-9)
    assert abs((result.split == "test").sum() - 0.3 * len(result)) <= 2 * math.sqrt(
        len(result)
    )


def test_split_assignment_is_stable_as_table_grows(spark):
    def collect_splits(n_rows):
        df = spark.range(n_rows).withColumn("y", F.col("id") % 3).repartition(3)
        return set(train_test_split(df, "id", "y").collect())

    assert collect_splits(100) < collect_splits(300)
    assert all(
        (row.split == "unlabelled") == (row.y == 2) for row in collect_splits(100)
    )


def test_logistic_regression_converges_to_optimum(spark, small_dir, members, tmp_path):
    result = to_sorted_pandas(gym.churn_logistic(spark, small_dir, str(tmp_path)))
    assert (
        np.abs(
            result.probability - compute_reference_probabilities(members, result.split)
        ).max()
        < 1e-3
    )
    test_set = result[result.split == "test"]
    metrics = read_published(spark, str(tmp_path), "metrics").first()
    assert metrics.accuracy == pytest.approx(
        (test_set.predicted == test_set.churn).mean()
    )


def test_random_forest_accuracy_is_close_to_logistic_baseline(
    spark, small_dir, members
):
    result = to_sorted_pandas(gym.churn_forest(spark, small_dir))
    is_test = result.split == "test"
    baseline_correct = (
        compute_reference_probabilities(members, result.split) > 0.5
    ) == members.churn
    forest_correct = result.predicted == members.churn
    assert forest_correct[is_test].mean() >= baseline_correct[is_test].mean() - 0.04
    assert (result.predicted == (result.probability > 0.5)).all()


def test_random_forest_is_independent_of_test_labels_and_row_order(spark):
    input_df = spark.range(200).select(
        "id", F.sin("id").alias("x"), (F.col("id") % 2).alias("y")
    )
    split_df = train_test_split(input_df, "id", "y")
    flipped_df = split_df.withColumn(
        "y", F.expr("if(split = 'test', 1 - y, y)")
    ).repartition(5)
    models = {"forest": classification.random_forest(trees=5, depth=3)}
    original_scores, flipped_scores = (
        classification.predict(df, "id", ["x"], "y", models)["forest"].select(
            "id", "probability"
        )
        for df in (split_df, flipped_df)
    )
    assert_rows(original_scores, flipped_scores.collect())


def test_seeded_fits_are_independent_of_shuffle_partitions(spark, shuffle_partitions):
    df = spark.range(12_000).selectExpr(
        "id", "sin(id) x", "cos(id * id) z", "int(id % 3 = 0) y"
    )
    models = {"forest": classification.random_forest(trees=3, depth=4)}

    def fit_predict(num_partitions):
        shuffle_partitions(num_partitions)
        split_df = train_test_split(df, "id", "y")
        scored = classification.predict(split_df, "id", ["x", "z"], "y", models)
        clusters = clustering.assign_kmeans_clusters(df, "id", ["x", "z"], 7)
        return (
            to_sorted_pandas(scored["forest"]).probability.tolist(),
            to_sorted_pandas(clusters).cluster_no.tolist(),
        )

    assert fit_predict(2) == fit_predict(6)


def test_default_forest_depth_fits_labels_requiring_deep_trees(spark):
    df = spark.range(3_100).selectExpr(
        "id", "id % 31 x", "int(x % 2) y", "'train' split"
    )
    models = {
        "deep": classification.random_forest(3),
        "cut": classification.random_forest(3, 8),
    }
    scored = classification.predict(df, "id", ["x"], "y", models)
    assert scored["deep"].where("predicted != y").isEmpty()
    assert not scored["cut"].where("predicted != y").isEmpty()


def test_kmeans_warns_when_not_converged(spark):
    df = spark.range(300).withColumn("x", F.sin("id"))
    single_iter_config = clustering.KMeansConfig(1, 1)
    with pytest.warns(UserWarning, match="did not converge"):
        clustering.assign_kmeans_clusters(df, "id", ["x"], 4, single_iter_config)


@pytest.mark.parametrize(
    ("side", "outcome"), [("train", (1.0, 1)), ("test", (None, 0))]
)
def test_predict_handles_single_class_or_empty_training_set(table, side, outcome):
    df = table(
        [(1, 0.5, 1, side), (2, 0.9, 0, "test")],
        "id int, x double, y int, split string",
    )
    models = {
        "logistic": classification.ridge_logistic(),
        "forest": classification.random_forest(),
    }
    for result in classification.predict(df, "id", ["x"], "y", models).values():
        assert_rows(result.select("probability", "predicted"), [outcome] * 2)


def test_precision_is_null_without_positive_predictions(table):
    rows = [("test", 1, 0), ("test", 0, 0), ("test", 0, 0), ("train", 1, 1)]
    metrics = classification.classification_metrics(
        table(rows, "split string, y int, predicted int"), "y"
    )
    assert_rows(metrics, [(3, 0, 0, 1, 2, 2 / 3, None, 0.0)])


def test_member_clusters_are_near_optimal(spark, small_dir, points, best_error):
    result = to_sorted_pandas(gym.kmeans_segments(spark, small_dir))
    assert_valid_clustering(result, points, gym.SEGMENTS, 1.10 * best_error)


def test_operator_clusters_are_near_optimal(spark, small_dir, tmp_path):
    features = to_sorted_pandas(calls.operator_features(spark, small_dir))
    points = brute_force.standardize(features[list(calls.FEATURES)].to_numpy(float))
    result = to_sorted_pandas(calls.operator_clusters(spark, small_dir, str(tmp_path)))
    best_sse = brute_force.best_kmeans_sse(points, calls.NUM_CLUSTERS)
    assert_valid_clustering(result, points, calls.NUM_CLUSTERS, 1.35 * best_sse)
    cluster_summary = to_sorted_pandas(read_published(spark, str(tmp_path), "clusters"))
    assert cluster_summary.operators.tolist() == np.bincount(result.cluster_no).tolist()
    assert cluster_summary.mean_penalty.between(0, 4).all()


def test_cluster_report_is_ordered_by_churn_and_matches_totals(
    spark, small_dir, members
):
    report = to_sorted_pandas(gym.cluster_report(spark, small_dir))
    assert report.cluster_no.tolist() == list(range(gym.SEGMENTS))
    assert report.churn_rate.is_monotonic_increasing
    assert (report.members.sum(), report.labelled.sum()) == (
        len(members),
        members.churn.count(),
    )
    weighted_means = np.average(report[FEATURES], axis=0, weights=report.members)
    assert np.allclose(weighted_means, members[FEATURES].mean())


def test_hierarchical_cuts_are_nested(spark, small_dir, points, best_error, tmp_path):
    result = to_sorted_pandas(
        gym.hierarchical_segments(spark, small_dir, str(tmp_path))
    )
    report = read_published(spark, str(tmp_path), "cuts").toPandas()
    for k in gym.CUT_CLUSTER_COUNTS:
        labels = result[f"cluster_{k}"].to_numpy()
        assert set(labels) == set(range(k))
        sse = brute_force.clustering_sse(points, labels)
        assert np.allclose(report[report.n_clusters == k].cut_error, sse)
    for coarse_k, fine_k in pairwise(gym.CUT_CLUSTER_COUNTS):
        assert (
            len(result[[f"cluster_{coarse_k}", f"cluster_{fine_k}"]].drop_duplicates())
            == fine_k
        )
    assert (
        brute_force.clustering_sse(points, result.cluster_5.to_numpy())
        <= 1.20 * best_error
    )


def test_operator_hierarchy_sse_is_close_to_ward_at_every_cut(
    spark, small_dir, tmp_path
):
    features = to_sorted_pandas(calls.operator_features(spark, small_dir))
    points = brute_force.standardize(features[list(calls.FEATURES)].to_numpy(float))
    write_csv(load_table(spark, small_dir, "call_stats"), f"{tmp_path}/calls")
    result = to_sorted_pandas(
        operator_hierarchy(spark, f"{tmp_path}/calls", str(tmp_path))
    )
    assert result.n_rows.equals(features.n_rows)

    ward_sse = brute_force.ward_sse_by_k(points)
    cuts = read_published(spark, str(tmp_path), "cuts")
    for k, reported_sse in cuts.select("n_clusters", "cut_error").distinct().collect():
        sse = brute_force.clustering_sse(points, result[f"cluster_{k}"].to_numpy())
        assert reported_sse == pytest.approx(sse) and sse <= 1.25 * ward_sse[k]
        assert len(result.loc[:, "cluster_2":f"cluster_{k}"].drop_duplicates()) == k


def test_distributions_match_published_clusters(spark, tiny_dir, tmp_path):
    input_df = load_table(spark, tiny_dir, "gym_members").withColumn("phone", F.lit(1))
    write_csv(input_df, f"{tmp_path}/members")
    result = cluster_distributions(spark, f"{tmp_path}/members", str(tmp_path))
    members = read_published(spark, str(tmp_path), "member_clusters").toPandas()
    expected = []
    for (cluster_no, group), feature in product(
        members.groupby("cluster_no"), FEATURES
    ):
        edges = np.linspace(members[feature].min(), members[feature].max(), 51)
        bins = np.searchsorted(edges, group[feature] + 1e-9).clip(
            1, 1 if feature == "phone" else 50
        )
        expected += [
            (
                cluster_no,
                feature,
                bin_no,
                edges[bin_no - 1],
                edges[bin_no],
                n,
                group[feature].mean(),
            )
            for bin_no, n in zip(*np.unique(bins, return_counts=True))
        ]
    assert_rows(result, expected)
    clusters = to_sorted_pandas(read_published(spark, str(tmp_path), "clusters"))
    assert np.allclose(clusters.churn_rate, members.groupby("cluster_no").churn.mean())


def test_ward_linkage_weights_distance_by_cluster_size():
    means = np.array([[0.0], [2.0], [5.0]])
    assert clustering.compute_ward_labels(means, np.array([1, 1, 1]), [2, 4]) == {
        2: [0, 0, 1],
        4: [0, 1, 2],
    }
    assert clustering.compute_ward_labels(means, np.array([100, 100, 1]), [2]) == {
        2: [0, 1, 1]
    }


def test_rare_points_among_duplicates_get_separate_clusters(table):
    values = [0.0] * 300 + [1e-3, 1.0, 1e3] + [1e6] * 300
    df = table(
        [(i, value, 7) for i, value in enumerate(values)], "id int, x double, same int"
    )
    clusters = clustering.assign_kmeans_clusters(df, "id", ["x", "same"], 5)
    assert clusters.select("cluster_no").distinct().count() == 5
    assert clusters.select("x", "cluster_no").distinct().count() == 5


@pytest.mark.parametrize("rows", [[], [(1, 2.0)]], ids=["none", "one"])
def test_fewer_rows_than_clusters(table, rows):
    df = table(rows, "id int, x double")
    assert_rows(
        clustering.assign_kmeans_clusters(df, "id", ["x"], 3),
        [(*row, 0, 0.0) for row in rows],
    )
    assert_rows(
        clustering.assign_hierarchical_clusters(df, "id", ["x"], [2]),
        [(*row, 0) for row in rows],
    )
