"""Grouped aggregations: frequencies, modes, moments, segment means and rates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.core import (
    ColumnOrName,
    all_not_null,
    as_column,
    alias_columns,
    has_multiple_values,
)
from tallyworks.functions.numeric import divide_half_even, ratio
from tallyworks.operators.joins import LookupTable
from tallyworks.operators.ordered import with_prefix_sum
from tallyworks.operators.ranking import build_descending_order
from tallyworks.operators.reshape import explode_cases, melt
from tallyworks.workspace import materialize


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute named aggregates, dropping rows with a null key.

    ``having`` filters the aggregated groups, like a SQL HAVING clause.
    """
    aggregated_df = (
        df.filter(all_not_null(keys)).groupBy(*keys).agg(*alias_columns(aggregates))
    )
    return aggregated_df if having is None else aggregated_df.filter(having)


def with_global_aggregate(df: DataFrame, name: str, agg_expr: Column) -> DataFrame:
    """Add a global aggregate to every row without shuffling the rows into a single partition."""
    return df.withColumn(name, df.agg(agg_expr).scalar())


def with_share(df: DataFrame, amount: str, name: str = "share") -> DataFrame:
    """Add each row's fraction of the total ``amount``."""
    return with_global_aggregate(df, name, F.sum(amount)).withColumn(
        name, ratio(amount, name)
    )


def value_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return each column's distinct non-null values as strings, with count, share and rank."""
    string_cols = {name: F.col(name).cast("string") for name in columns}
    counts_df = aggregate(
        melt(df, string_cols, "column_name", "value_text"),
        ["column_name", "value_text"],
        {"n": F.count("*"), "values": F.lit(1)},
    )
    sort_order = build_descending_order("n", "value_text")
    return with_prefix_sum(
        counts_df, ["column_name"], sort_order, ["n", "values"]
    ).select(
        "column_name",
        "value_text",
        "n",
        ratio("n", "n_overall").alias("share"),
        (F.col("values_before") + 1).alias("place"),
    )


def compute_mean_and_modes(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return each group's non-null count ``n``, ``mean`` and sorted array of all ``modes``."""
    non_null_df = df.filter(all_not_null([value]))
    counts_df = materialize(
        non_null_df.groupBy(*by, value).agg(F.count("*").alias("_uses"))
    )
    summary_df = counts_df.groupBy(*by).agg(
        F.sum("_uses").alias("n"),
        ratio(
            F.sum(F.col(value).cast("double") * F.col("_uses")), F.sum("_uses")
        ).alias("mean"),
        F.max("_uses").alias("_uses"),
    )
    modes_df = LookupTable(summary_df).join_onto(
        counts_df, [*by, "_uses"], null_safe=True
    )
    return modes_df.groupBy(*by, "n", "mean").agg(
        F.sort_array(F.collect_list(value)).alias("modes")
    )


def sample_variance(value: ColumnOrName) -> Column:
    """Build a sample variance aggregate: exactly 0 if constant, null for fewer than two values."""
    return F.when(has_multiple_values(value), F.var_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def compute_group_stats(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Return the count, mean, sample variance and standard deviation per group and ``measure``."""
    measure_cols = {
        name: as_column(value).cast("double") for name, value in measures.items()
    }
    return aggregate(
        melt(df, measure_cols, "measure", "_value", keep=keys),
        [*keys, "measure"],
        {
            "n": F.count("_value"),
            "mean_value": F.avg("_value"),
            "variance_value": sample_variance("_value"),
            "std_value": F.sqrt(sample_variance("_value")),
        },
    )


def profile_segments(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return the non-null count and mean per segment and ``feature``, with the overall mean."""
    sums = {f"_sum_{name}": F.sum(F.col(name).cast("double")) for name in features}
    counts = {f"_n_{name}": F.count(name) for name in features}
    segments_df = aggregate(df, keys, sums | counts)
    overall_means = {
        name: ratio(F.sum(f"_sum_{name}"), F.sum(f"_n_{name}")) for name in features
    }
    cases = {
        name: {
            "n": f"_n_{name}",
            "segment_mean": ratio(f"_sum_{name}", f"_n_{name}"),
            "overall_mean": F.col("_overall")[name],
        }
        for name in features
    }
    profile_df = with_global_aggregate(
        segments_df, "_overall", F.struct(*alias_columns(overall_means))
    )
    return profile_df.select(*keys, explode_cases("feature", cases))


def compute_target_rate(
    df: DataFrame, factors: Mapping[str, ColumnOrName], target: str
) -> DataFrame:
    """Return the positive rate of a binary target (e.g. loan default) per non-null factor level.

    Rows whose target is not 0 or 1 are excluded. ``percent`` is rounded half-even to one decimal.
    """
    factor_cols = {
        name: as_column(value).cast("string") for name, value in factors.items()
    }
    outcomes_df = melt(
        df.filter(F.col(target).isin(0, 1)),
        factor_cols,
        "factor",
        "label",
        keep=[target],
    )
    counts_df = aggregate(
        outcomes_df,
        ["factor", "label"],
        {"n": F.count("*"), "positives": F.sum(target)},
    )
    return counts_df.withColumn(
        "percent", divide_half_even(F.col("positives") * 100, "n", 1)
    )
