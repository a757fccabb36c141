"""Call-centre data quality reports and operator behaviour analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.categories import indicator
from tallyworks.ml.clustering import (
    KMeansConfig,
    summarize_clusters,
    assign_kmeans_clusters,
)
from tallyworks.ml.features import Scaler, build_feature_aggregates
from tallyworks.operators import quality, scorecards
from tallyworks.operators.correlation import compute_correlation_matrix
from tallyworks.operators.quantiles import compute_box_stats
from tallyworks.operators.reshape import melt, union_labelled
from tallyworks.sources.stored import publish, publish_all
from tallyworks.sources.tables import load_table
from tallyworks.workspace import materialize, make_run_path

# Composite key that is expected to uniquely identify a row.
CALL_RECORD_KEY = (
    "user_id",
    "call_date",
    "direction",
    "internal",
    "operator_id",
    "is_missed_call",
)

FEATURES = (
    "n_rows",
    "inbound_share",
    "internal_share",
    "missed_share",
    "mean_calls",
    "mean_duration",
)
NUM_CLUSTERS = 4

# Use extra k-means restarts because a few high-volume operators create many poor local optima.
KMEANS_CONFIG = KMeansConfig(starts=6)


def build_operator_profiles(clean_calls: DataFrame) -> DataFrame:
    """Compute each operator's features and scorecard in a single aggregation."""
    feature_aggs = build_feature_aggregates(
        {
            "inbound_share": indicator("direction", "in"),
            "internal_share": "internal",
            "missed_share": "is_missed_call",
            "mean_calls": "calls_count",
            "mean_duration": "total_call_duration",
        }
    )
    totals = scorecards.aggregate_operator_totals(clean_calls, feature_aggs)
    return scorecards.with_penalty_score(scorecards.with_operator_kpis(totals))


def duplicate_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count duplicates by full row and by record key. Publishes ``repeated_<basis>`` for both."""
    calls = load_table(spark, data_dir, "call_stats")
    dedup_keys = {"whole_row": calls.columns, "bundle": CALL_RECORD_KEY}
    duplicates = publish_all(
        spark,
        {
            f"repeated_{basis}": quality.repeated_keys(calls, key)
            for basis, key in dedup_keys.items()
        },
        output_dir or make_run_path(spark, "call-duplicates"),
    )
    reports = [quality.duplicate_report(calls, df) for df in duplicates.values()]
    return union_labelled(dict(zip(dedup_keys, reports)), "basis")


def indicator_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each KPI across operators, used to set penalty thresholds."""
    scores = scorecards.scorecard(_load_clean_calls(spark, data_dir))
    kpi_values = melt(scores, scorecards.KPI_COLUMNS, "indicator", "value")
    return compute_box_stats(kpi_values, "value", ["indicator"]).withColumnRenamed(
        "n", "operators"
    )


def penalty_z_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether penalties differ for external vs. internal and inbound vs. outbound calls."""
    is_internal = F.col("internal")
    direction = F.col("direction")
    comparisons = {
        "internal": (~is_internal, is_internal),
        "direction": (direction == "in", direction == "out"),
    }
    return scorecards.run_penalty_z_tests(
        _load_clean_calls(spark, data_dir), comparisons
    )


def operator_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's behaviour features as raw values and z-scores."""
    operators = materialize(
        _load_operator_profiles(spark, data_dir).select("operator_id", *FEATURES)
    )
    return operators.withColumns(Scaler.fit(operators, FEATURES).standardized("z_"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between operator features to find redundant ones before clustering."""
    return compute_correlation_matrix(
        _load_operator_profiles(spark, data_dir), FEATURES
    )


def operator_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster operators by behaviour. Publishes a ``clusters`` summary with mean penalties."""
    operators = materialize(
        _load_operator_profiles(spark, data_dir).select(
            "operator_id", *FEATURES, "penalty"
        )
    )
    assignments = assign_kmeans_clusters(
        operators, "operator_id", FEATURES, NUM_CLUSTERS, KMEANS_CONFIG
    )
    cluster_summary = summarize_clusters(assignments, FEATURES, "penalty").drop(
        "labelled"
    )
    publish(
        cluster_summary.withColumnsRenamed(
            {"members": "operators", "mean_outcome": "mean_penalty"}
        ),
        output_dir or make_run_path(spark, "operator-clusters"),
        "clusters",
    )
    return assignments.select("operator_id", "n_rows", "cluster_no", "squared_distance")


def _load_clean_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.clean_calls(load_table(spark, data_dir, "call_stats"))


def _load_operator_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_operator_profiles(_load_clean_calls(spark, data_dir))
