"""Call-centre statistics: cleaning, operator KPIs and penalty scores.

Each row of ``calls`` aggregates calls of the same type handled by one operator on one day.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.core import all_not_null
from tallyworks.functions.numeric import ratio, row_sum
from tallyworks.functions.temporal import SECONDS_PER_UNIT
from tallyworks.operators.aggregates import aggregate
from tallyworks.operators.filters import within_bounds
from tallyworks.operators.quality import reconcile_counts
from tallyworks.operators.reshape import aggregate_cases, melt, repeat_rows
from tallyworks.operators.significance import proportion_z_test
from tallyworks.workspace import materialize_table

VALID_DURATION_BOUNDS = dict.fromkeys(
    ("call_duration", "total_call_duration"), (None, SECONDS_PER_UNIT["day"])
)
KPI_COLUMNS = ("outbound_calls", "calls_per_row", "missed_ratio", "wait_share")


@dataclass(frozen=True)
class PenaltyThresholds:
    """KPI thresholds. An operator gets one penalty point for each threshold violated."""

    most_missed_ratio: float = 0.12
    most_wait_share: float = 0.34
    least_outbound_calls: int = 11
    least_calls_per_row: float = 1.6


def filter_valid_calls(calls: DataFrame) -> DataFrame:
    """Drop rows with nulls or durations over one day from a batch or streaming DataFrame."""
    return calls.filter(
        all_not_null(calls.columns) & within_bounds(VALID_DURATION_BOUNDS)
    )


def clean_calls(calls: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate the rest."""
    return filter_valid_calls(calls).distinct()


class CleaningAudit:
    """Apply the same rules as :func:`clean_calls` and track every rejected row.

    Duplicate rows are grouped and counted in a single shuffle shared by all three outputs.
    """

    def __init__(self, calls: DataFrame) -> None:
        self._columns = calls.columns
        self._counted = materialize_table(
            calls.groupBy(*calls.columns).agg(F.count("*").alias("copies"))
        )
        copies = F.col("copies")
        is_complete = all_not_null(calls.columns)
        self._rows_left = {
            "raw": copies,
            "has_operator": copies * F.col("operator_id").isNotNull().cast("int"),
            "complete": copies * is_complete.cast("int"),
            "distinct": is_complete.cast("int"),
            "plausible": (is_complete & within_bounds(VALID_DURATION_BOUNDS)).cast(
                "int"
            ),
        }

    def clean(self) -> DataFrame:
        """Return the rows that pass every cleaning stage."""
        return self._counted.filter(self._rows_left["plausible"] > 0).select(
            *self._columns
        )

    def set_aside(self) -> DataFrame:
        """Return rejected rows, including duplicates, with the ``stage`` that removed each one."""
        removed_counts = {
            stage: self._rows_left[prev_stage] - self._rows_left[stage]
            for prev_stage, stage in pairwise(self._rows_left)
        }
        return repeat_rows(
            melt(self._counted, removed_counts, "stage", "lost", self._columns), "lost"
        )

    def counts(self) -> DataFrame:
        """Count the remaining rows, remaining operators and removed rows at each stage."""
        stage_counts = reconcile_counts(self._counted, self._rows_left, "operator_id")
        return stage_counts.withColumnRenamed("keys", "operators")


def aggregate_operator_totals(
    calls: DataFrame, extra_aggs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Aggregate the KPI inputs per operator. Totals are additive across disjoint sets of rows."""
    agg_exprs = {
        "n_rows": F.count("*"),
        "calls": F.sum("calls_count"),
        "missed_rows": F.count_if("is_missed_call"),
        "outbound_calls": F.sum(
            F.when(F.col("direction") == "out", F.col("calls_count"))
        ),
        "wait_seconds": F.sum(F.col("total_call_duration") - F.col("call_duration")),
        "total_seconds": F.sum("total_call_duration"),
    }
    return aggregate(calls, ["operator_id"], {**agg_exprs, **(extra_aggs or {})})


def with_operator_kpis(totals: DataFrame) -> DataFrame:
    """Add calls per row, missed rows per call and the share of time that callers waited."""
    return totals.withColumns(
        {
            "calls_per_row": ratio("calls", "n_rows"),
            "missed_ratio": ratio("missed_rows", "calls"),
            "wait_share": ratio("wait_seconds", "total_seconds"),
        }
    )


def with_penalty_score(
    kpis: DataFrame, thresholds: PenaltyThresholds = PenaltyThresholds()
) -> DataFrame:
    """Add ``penalty``, the number of thresholds violated. A null KPI is not a violation."""
    violations = [
        F.col("missed_ratio") > thresholds.most_missed_ratio,
        F.col("wait_share") > thresholds.most_wait_share,
        F.col("outbound_calls") < thresholds.least_outbound_calls,
        F.col("calls_per_row") < thresholds.least_calls_per_row,
    ]
    return kpis.withColumn(
        "penalty", row_sum(violation.cast("int") for violation in violations)
    )


def scorecard(
    calls: DataFrame, thresholds: PenaltyThresholds = PenaltyThresholds()
) -> DataFrame:
    """Compute each operator's KPIs and penalty score from cleaned calls."""
    scored = with_penalty_score(
        with_operator_kpis(aggregate_operator_totals(calls)), thresholds
    )
    return scored.select(
        "operator_id", "n_rows", "calls", "missed_rows", *KPI_COLUMNS, "penalty"
    )


def run_penalty_z_tests(
    calls: DataFrame,
    comparisons: Mapping[str, tuple[Column, Column]],
    thresholds: PenaltyThresholds = PenaltyThresholds(),
) -> DataFrame:
    """Run a z-test on the proportion of operators with each penalty score, per comparison.

    A comparison is a pair of filters on calls. Operators with calls matching each filter are
    included in both samples.
    """
    membership_flags = {
        f"_{name}_{side}": F.max(condition)
        for name, conditions in comparisons.items()
        for side, condition in zip("ab", conditions, strict=True)
    }
    scored = with_penalty_score(
        with_operator_kpis(aggregate_operator_totals(calls, membership_flags)),
        thresholds,
    )

    cases = {}
    for name, penalty in product(
        comparisons, range(len(fields(PenaltyThresholds)) + 1)
    ):
        agg_exprs = {"comparison": F.lit(name), "penalty": F.lit(penalty)}
        for side in "ab":
            in_sample = F.col(f"_{name}_{side}")
            agg_exprs[f"operators_{side}"] = F.count_if(in_sample)
            agg_exprs[f"scored_{side}"] = F.count_if(
                in_sample & (F.col("penalty") == penalty)
            )
        cases[len(cases)] = agg_exprs
    return proportion_z_test(
        aggregate_cases(scored, "_test", cases), "scored", "operators"
    ).drop("_test")
