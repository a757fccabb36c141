"""Gym membership analysis: member profiling, churn prediction and segmentation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.core import all_not_null
from tallyworks.ml import classification, clustering
from tallyworks.ml.classification import MAX_DEPTH, EstimatorFactory
from tallyworks.ml.features import TRAIN, UNLABELLED, Scaler, train_test_split
from tallyworks.operators import correlation
from tallyworks.operators.aggregates import profile_segments, compute_target_rate
from tallyworks.operators.histograms import compute_histogram, spanning_bins
from tallyworks.operators.quantiles import describe
from tallyworks.sources.stored import publish
from tallyworks.sources.tables import load_table
from tallyworks.workspace import make_run_path

KEY, LABEL = "member_id", "churn"
CATEGORICAL_FEATURES = (
    "gender",
    "near_location",
    "partner",
    "promo_friends",
    "phone",
    "contract_period",
    "group_visits",
)
NUMERIC_FEATURES = (
    "age",
    "avg_additional_charges_total",
    "month_to_end_contract",
    "lifetime",
    "avg_class_frequency_total",
    "avg_class_frequency_current_month",
)
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES

SEGMENTS = 5
CUT_CLUSTER_COUNTS = range(2, 9)
HISTOGRAM_BINS = 10


def split_members(members: DataFrame) -> DataFrame:
    """Drop members with any null feature and add the train/test ``split`` column."""
    return train_test_split(members.filter(all_not_null(FEATURES)), KEY, LABEL)


def predict_churn(
    members: DataFrame, estimator_factories: Mapping[str, EstimatorFactory]
) -> dict[str, DataFrame]:
    """Predict churn probabilities with each named model, for members with no null features."""
    return classification.predict(
        split_members(members), KEY, FEATURES, LABEL, estimator_factories
    )


def segment_members(members: DataFrame) -> DataFrame:
    """Drop members with any null feature and assign the rest to k-means clusters."""
    return clustering.assign_kmeans_clusters(
        members.filter(all_not_null(FEATURES)), KEY, FEATURES, SEGMENTS
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation and exact quartiles for each feature and churn."""
    return describe(_load_members(spark, data_dir), [*FEATURES, LABEL])


def churn_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature means between churned and retained members."""
    return profile_segments(_load_members(spark, data_dir), [LABEL], FEATURES)


def churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate, as a percentage, for each value of each categorical feature."""
    factors = {name: name for name in CATEGORICAL_FEATURES}
    return compute_target_rate(
        _load_members(spark, data_dir), factors, LABEL
    ).withColumnsRenamed(
        {"n": "members", "positives": "churned", "percent": "churn_pct"}
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric feature histograms for churned and retained members, using shared bins."""
    members = _load_members(spark, data_dir)
    return compute_histogram(
        members, spanning_bins(members, NUMERIC_FEATURES, HISTOGRAM_BINS), [LABEL]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and churn."""
    return correlation.compute_correlation_matrix(
        _load_members(spark, data_dir), [*FEATURES, LABEL]
    )


def split_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled members into train and test sets and standardize with training statistics."""
    members = split_members(_load_members(spark, data_dir))
    scaler = Scaler.fit(members.filter(members["split"] == TRAIN), FEATURES)
    labelled = members.filter(members["split"] != UNLABELLED)
    return labelled.withColumns(scaler.standardized()).select(
        KEY, "split", LABEL, *FEATURES
    )


def churn_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict churn with logistic regression and publish ``predictions`` and test ``metrics``."""
    return _predict_and_evaluate(
        spark, data_dir, classification.ridge_logistic(), output_dir
    )


def churn_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depth: int = MAX_DEPTH,
) -> DataFrame:
    """Predict churn with a random forest and publish ``predictions`` and test ``metrics``."""
    estimator_factory = classification.random_forest(depth=depth)
    return _predict_and_evaluate(spark, data_dir, estimator_factory, output_dir)


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's k-means cluster and squared distance to its centroid."""
    return _load_segmented_members(spark, data_dir).select(
        KEY, "cluster_no", "squared_distance"
    )


def cluster_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the clusters, numbered by ascending churn rate, and publish ``members``."""
    members = publish(
        clustering.relabel_clusters_by_outcome(
            _load_segmented_members(spark, data_dir), LABEL
        ),
        output_dir or make_run_path(spark, "member-segments"),
        "members",
    )
    cluster_summary = clustering.summarize_clusters(members, FEATURES, LABEL)
    return cluster_summary.withColumnRenamed("mean_outcome", "churn_rate")


def hierarchical_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each member's cluster at each dendrogram cut and publish ``cuts`` for comparison."""
    assignments = clustering.assign_hierarchical_clusters(
        _load_complete_members(spark, data_dir), KEY, FEATURES, CUT_CLUSTER_COUNTS
    )
    cut_summary = clustering.summarize_cuts(assignments, FEATURES, CUT_CLUSTER_COUNTS)
    publish(cut_summary, output_dir or make_run_path(spark, "member-hierarchy"), "cuts")
    return assignments.drop(*FEATURES, LABEL)


def _load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "gym_members")


def _load_complete_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_members(spark, data_dir).filter(all_not_null(FEATURES))


def _load_segmented_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_members(_load_members(spark, data_dir))


def _predict_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    estimator_factory: EstimatorFactory,
    output_dir: str | None,
) -> DataFrame:
    output_dir = output_dir or make_run_path(spark, "churn")
    scored = predict_churn(_load_members(spark, data_dir), {LABEL: estimator_factory})[
        LABEL
    ]
    predictions = publish(scored, output_dir, "predictions")
    publish(
        classification.classification_metrics(predictions, LABEL), output_dir, "metrics"
    )
    return predictions
