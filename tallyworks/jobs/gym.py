"""Gym jobs: churn model comparison and member segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.core import all_not_null
from tallyworks.jobs.ingest import parsed_once
from tallyworks.ml.classification import (
    MIN_LEAF_FRACTION,
    MAX_DEPTH,
    classification_metrics,
    random_forest,
    ridge_logistic,
)
from tallyworks.ml.clustering import summarize_clusters
from tallyworks.ml.features import TEST
from tallyworks.operators.histograms import compute_histogram, spanning_bins
from tallyworks.operators.reshape import melt, union_labelled
from tallyworks.plans.gym import FEATURES, KEY, LABEL, predict_churn, segment_members
from tallyworks.sources import schemas
from tallyworks.sources.csv_files import read_csv
from tallyworks.sources.stored import publish, publish_all

DISTRIBUTION_BINS = 50


def churn_model_report(
    spark: SparkSession,
    members_csv: str,
    output_dir: str,
    forest_depth: int = MAX_DEPTH,
    min_leaf_share: float = MIN_LEAF_FRACTION,
) -> DataFrame:
    """Train a logistic regression and a random forest, and evaluate both on the same test set.

    Publishes ``left_out`` (excluded members), ``logistic_predictions``, ``forest_predictions``
    and ``metrics``. Returns ``metrics``.
    """
    forest = random_forest(depth=forest_depth, min_leaf_share=min_leaf_share)
    models = {"logistic": ridge_logistic(), "forest": forest}
    raw_members = read_csv(
        spark, members_csv, schemas.GYM_MEMBERS_SCHEMA, line_breaks=False
    )
    with parsed_once(raw_members) as (members,):
        outputs = {
            f"{model}_predictions": predictions.filter(F.col("split") == TEST)
            for model, predictions in predict_churn(members, models).items()
        }
        published = publish_all(
            spark, {**outputs, "left_out": _get_excluded_members(members)}, output_dir
        )
    metrics = {
        model: classification_metrics(published[f"{model}_predictions"], LABEL)
        for model in models
    }
    return publish(union_labelled(metrics, "model"), output_dir, "metrics")


def cluster_distributions(
    spark: SparkSession, members_csv: str, output_dir: str
) -> DataFrame:
    """Cluster members into five behavioural segments and compute feature histograms for each.

    All segments use the same bins for a feature, and empty bins are omitted. Publishes
    ``member_clusters``, ``clusters`` (size, churn rate and means) and ``distributions``.
    Returns ``distributions``.
    """
    raw_members = read_csv(
        spark, members_csv, schemas.GYM_MEMBERS_SCHEMA, line_breaks=False
    )
    with parsed_once(raw_members) as (members,):
        assignments = publish(segment_members(members), output_dir, "member_clusters")
    cluster_profiles = summarize_clusters(assignments, FEATURES, LABEL)
    clusters = publish(
        cluster_profiles.withColumnRenamed("mean_outcome", "churn_rate"),
        output_dir,
        "clusters",
    )

    bins = spanning_bins(assignments, FEATURES, DISTRIBUTION_BINS, margin=0)
    counts = compute_histogram(assignments, bins, ["cluster_no"]).withColumnRenamed(
        "column_name", "feature"
    )
    means = melt(clusters, FEATURES, "feature", "cluster_mean", keep=["cluster_no"])
    distributions = counts.filter("n > 0").join(means, ["cluster_no", "feature"])
    return publish(distributions, output_dir, "distributions")


def _get_excluded_members(members: DataFrame) -> DataFrame:
    has_invalid_label = F.col(LABEL).isNull() | ~F.col(LABEL).isin(0, 1)
    reason = F.when(~all_not_null(FEATURES), "missing_feature").when(
        has_invalid_label, "missing_label"
    )
    return members.select(KEY, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
