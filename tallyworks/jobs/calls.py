"""Call centre jobs: ingestion, operator scorecard, hierarchical clustering and dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.temporal import strip_offset
from tallyworks.jobs.ingest import parsed_once
from tallyworks.ml.clustering import summarize_cuts, assign_hierarchical_clusters
from tallyworks.operators import dashboards
from tallyworks.operators.aggregates import aggregate, with_share
from tallyworks.operators.quality import assert_no_violations
from tallyworks.operators.reshape import union_all
from tallyworks.operators.scorecards import CleaningAudit, clean_calls, scorecard
from tallyworks.plans.calls import FEATURES, build_operator_profiles
from tallyworks.sources import schemas
from tallyworks.sources.csv_files import read_csv
from tallyworks.sources.stored import publish_all
from tallyworks.workspace import materialize

CLUSTER_COUNTS = range(2, 9)

# A few operators are extreme outliers, and each needs a separate leaf cluster.
HIERARCHY_LEAVES = 256


def clean_ingest(spark: SparkSession, calls_csv: str, output_dir: str) -> DataFrame:
    """Load raw call statistics into a cleaned, typed table, accounting for every row.

    Publishes ``clean_calls``, ``set_aside`` (rejected rows) and ``stages``. Returns ``stages``.
    In the cleaned table, ``call_date`` is the local timestamp and ``call_date_text`` the raw value.
    """
    audit = CleaningAudit(read_csv(spark, calls_csv, schemas.CALL_STATS_SCHEMA))
    date_columns = {
        "call_date": strip_offset("call_date"),
        "call_date_text": F.col("call_date"),
    }
    outputs = {
        "clean_calls": audit.clean().withColumns(date_columns),
        "set_aside": audit.set_aside(),
        "stages": audit.counts(),
    }
    return publish_all(spark, outputs, output_dir)["stages"]


def operator_scorecard(
    spark: SparkSession, calls_csv: str, output_dir: str
) -> DataFrame:
    """Score operators on missed calls, long wait times and low outbound call volume.

    Publishes ``stages`` (rows dropped during cleaning), ``penalties`` and ``scorecard``. Returns
    ``scorecard``. Nothing is published unless every operator is scored exactly once.
    """
    audit = CleaningAudit(read_csv(spark, calls_csv, schemas.CALL_STATS_SCHEMA))
    scores = materialize(scorecard(audit.clean()))
    operator_rows = union_all([audit.clean().select("operator_id"), scores])
    violations = aggregate(
        operator_rows,
        ["operator_id"],
        {"scores": F.count("penalty")},
        having=F.col("scores") != 1,
    )
    assert_no_violations(violations, "an operator is not scored exactly once")

    penalty_counts = aggregate(scores, ["penalty"], {"operators": F.count("*")})
    outputs = {
        "stages": audit.counts(),
        "penalties": with_share(penalty_counts, "operators"),
        "scorecard": scores,
    }
    return publish_all(spark, outputs, output_dir)["scorecard"]


def operator_hierarchy(
    spark: SparkSession, calls_csv: str, output_dir: str
) -> DataFrame:
    """Cluster operators hierarchically by behaviour for k = 2 to 8, to help choose k.

    Publishes ``assignments`` and ``cuts`` (cluster sizes and error per k). Returns ``assignments``.
    """
    calls = clean_calls(read_csv(spark, calls_csv, schemas.CALL_STATS_SCHEMA))
    profiles = materialize(
        build_operator_profiles(calls).select("operator_id", *FEATURES)
    )
    assignments = assign_hierarchical_clusters(
        profiles, "operator_id", FEATURES, CLUSTER_COUNTS, HIERARCHY_LEAVES
    )
    outputs = {
        "cuts": summarize_cuts(assignments, FEATURES, CLUSTER_COUNTS),
        "assignments": assignments.select(
            "operator_id", "n_rows", *(f"cluster_{k}" for k in CLUSTER_COUNTS)
        ),
    }
    return publish_all(spark, outputs, output_dir)["assignments"]


def dashboard_panels(
    spark: SparkSession,
    calls_csv: str,
    output_dir: str,
    directions: Sequence[str] = ("in", "out"),
    internal: Sequence[bool] = (False,),
) -> DataFrame:
    """Build the call centre dashboard panels, filtered by call direction and internal flag.

    Publishes ``unreadable_dates`` and ``panels``, and returns the latter.
    """
    with parsed_once(read_csv(spark, calls_csv, schemas.CALL_STATS_SCHEMA)) as (calls,):
        outputs = {
            "unreadable_dates": dashboards.find_invalid_call_dates(calls),
            "panels": dashboards.build_call_overview(calls, directions, internal),
        }
        return publish_all(spark, outputs, output_dir)["panels"]
