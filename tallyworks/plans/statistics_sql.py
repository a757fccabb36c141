"""Shared DuckDB SQL builders for statistical queries.

DuckDB has no distribution functions, so tail probabilities are computed with Simpson's rule.
"""

INTEGRATION_STEPS = 20_000
_SIMPSON_WEIGHT = (
    f"(CASE WHEN i IN (0, {INTEGRATION_STEPS}) THEN 1 ELSE 2 + 2 * (i % 2) END)"
)


def integral_sql(density: str, start: str, width: str) -> str:
    """Build SQL to integrate ``density``, a template in ``{x}``, over ``width`` from ``start``."""
    integrand = density.format(x=f"({start} + {width} * i / {INTEGRATION_STEPS})")
    terms = f"list_transform(range({INTEGRATION_STEPS + 1}), lambda i: {_SIMPSON_WEIGHT} * {integrand})"
    return f"(list_sum({terms}) * {width} / {INTEGRATION_STEPS} / 3)"


def normal_upper_tail_sql(z: str) -> str:
    """Build SQL for the standard normal upper-tail probability at ``abs(z)``."""
    return integral_sql("exp(-{x} * {x} / 2) / sqrt(2 * pi())", f"abs({z})", "10.0")


def t_two_sided_p_value_sql(t: str, dof: str) -> str:
    """Build SQL for the two-sided Student's t p-value, substituting ``t = sqrt(dof) * tan(x)``."""
    angle = f"atan(abs({t}) / sqrt({dof}))"
    area = integral_sql(
        f"pow(abs(cos({{x}})), {dof} - 1)", angle, f"(pi() / 2 - {angle})"
    )
    return f"2 * exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2)) / sqrt(pi()) * {area}"


def with_significance_sql(stats_query: str, p_value: str) -> str:
    """Build a query that appends ``p_value`` and ``reject`` columns to ``stats_query``."""
    return f"""
    SELECT * EXCLUDE (p), CASE WHEN p < 1e-12 THEN 0 ELSE p END AS p_value, p < 0.05 AS reject
    FROM (SELECT *, {p_value} AS p FROM ({stats_query}))
    """


def z_test_sql(counts_query: str, successes: str, trials: str) -> str:
    """Build a query that runs a pooled two-proportion z-test on each row of ``counts_query``."""
    n_a = f"nullif({trials}_a, 0)"
    n_b = f"nullif({trials}_b, 0)"
    pooled = f"(({successes}_a + {successes}_b) / ({n_a} + {n_b}))"
    std_error = f"nullif(sqrt({pooled} * (1 - {pooled}) * (1 / {n_a} + 1 / {n_b})), 0)"
    stats_query = f"SELECT *, ({successes}_a / {n_a} - {successes}_b / {n_b}) / {std_error} AS z FROM ({counts_query})"
    return with_significance_sql(stats_query, f"2 * {normal_upper_tail_sql('z')}")


def t_test_sql(table: str, value: str, condition_a: str, condition_b: str) -> str:
    """Build a pooled-variance t-test query comparing the rows that match each condition."""
    stats_query = f"""
    SELECT n_a, n_b, mean_a, mean_b,
        (mean_a - mean_b) / nullif(
            sqrt(squares / nullif(n_a + n_b - 2, 0) * (1 / nullif(n_a, 0) + 1 / nullif(n_b, 0))), 0
        ) AS t
    FROM (
        SELECT count(a) AS n_a, count(b) AS n_b, avg(a) AS mean_a, avg(b) AS mean_b,
            var_pop(a) * count(a) + var_pop(b) * count(b) AS squares
        FROM (SELECT if({condition_a}, {value}, NULL) AS a, if({condition_b}, {value}, NULL) AS b FROM {table})
    )
    """
    return with_significance_sql(
        stats_query, t_two_sided_p_value_sql("t", "greatest(n_a + n_b - 2, 1)")
    )


def correlation(x: str, y: str) -> str:
    """Build aggregates for ``n`` (non-null pairs) and ``correlation`` (null unless both vary)."""
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    both_vary = f"count(DISTINCT {x}) {non_null_filter} > 1 AND count(DISTINCT {y}) {non_null_filter} > 1"
    return f"count(*) {non_null_filter} AS n, if({both_vary}, corr({x}, {y}), NULL) AS correlation"


def correlation_matrix_sql(table: str, columns: list[str]) -> str:
    """Build a correlation matrix query with one row per ordered pair of columns."""
    return " UNION ALL ".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, {correlation(a, b)} FROM {table}"
        for a in columns
        for b in columns
    )


def unpivot_sql(table: str, columns: list[str], data_type: str = "DOUBLE") -> str:
    """Build SQL to unpivot ``columns`` into ``column_name`` and ``v``, keeping input columns."""
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS column_name, {name}::{data_type} AS v FROM {table}"
        for name in columns
    )


def rule_counts_sql(table: str, rules: dict[str, str]) -> str:
    """Build a query that counts passing, failing and unchecked (null result) rows per rule."""
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS rule_name, count(*) FILTER ({predicate}) AS passed,
            count(*) FILTER (NOT ({predicate})) AS violations,
            count(*) FILTER (({predicate}) IS NULL) AS unchecked
        FROM {table}
        """ for name, predicate in rules.items())


def box_stats_sql(values_query: str, group_by: str, count_alias: str) -> str:
    """Build SQL for per-group box plot statistics of the non-null ``v`` in ``values_query``."""
    within_fences = (
        "v BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9"
    )
    return f"""
    SELECT {group_by}, count(*) AS {count_alias}, q1, q2, q3, min(v) FILTER ({within_fences}) AS low_whisker,
        max(v) FILTER ({within_fences}) AS high_whisker, count(*) FILTER (NOT {within_fences}) AS outliers
    FROM (
        SELECT *, quantile_cont(v, 0.25) OVER box AS q1, quantile_cont(v, 0.5) OVER box AS q2,
            quantile_cont(v, 0.75) OVER box AS q3
        FROM ({values_query}) WHERE v IS NOT NULL WINDOW box AS (PARTITION BY {group_by})
    )
    GROUP BY {group_by}, q1, q2, q3
    """


def bin_grid_sql(specs_query: str) -> str:
    """Build a query that expands bin specs (``bins``, ``low``, ``high``) into one row per bin."""
    return f"""
    SELECT *, low + (high - low) * (bin_no - 1) / bins AS lower_edge,
        low + (high - low) * bin_no / bins AS upper_edge
    FROM (SELECT *, unnest(range(1, bins + 1))::INT AS bin_no FROM ({specs_query}))
    """


def bin_specs_sql(table: str, n_bins: int) -> str:
    """Build a query with one bin spec per ``column_name``, spanning the range of its ``v``."""
    margin = "if(min(v) < max(v), 0, 0.5)"
    return f"""
    SELECT column_name, {n_bins} AS bins, coalesce(min(v), 0) - {margin} AS low,
        coalesce(max(v), 0) + {margin} AS high
    FROM {table} GROUP BY column_name
    """


def grouped_histograms_sql(
    table: str, columns: list[str], group_by: str, n_bins: int
) -> str:
    """Build SQL for per-group histograms of each column, with bin edges from the whole table."""
    groups_query = f"SELECT list(DISTINCT {group_by}) FROM long WHERE {group_by} IS NOT NULL AND v IS NOT NULL"
    return f"""
    FROM (
        WITH long AS ({unpivot_sql(table, columns)}),
        grid AS (
            SELECT *, unnest(({groups_query})) AS {group_by}
            FROM ({bin_grid_sql(bin_specs_sql("long", n_bins))})
        )
        SELECT g.{group_by}, g.column_name, bin_no, lower_edge, upper_edge, count(v) AS n
        FROM grid g LEFT JOIN long l
            ON l.{group_by} = g.{group_by} AND l.column_name = g.column_name AND {VALUE_IN_BIN_PREDICATE}
        GROUP BY ALL
    )
    """


def divide_half_even_sql(dividend: str, divisor: str) -> str:
    """Build SQL to divide two integers and round to the nearest integer, with ties to even."""
    is_tie = f"abs(2 * ({dividend} % {divisor})) = {divisor}"
    return f"if({is_tie}, 2 * round({dividend} / {divisor} / 2), round({dividend} / {divisor}))"


VALUE_IN_BIN_PREDICATE = """
    v >= lower_edge - 1e-9 AND (v < upper_edge - 1e-9 OR bin_no = bins AND v <= upper_edge + 1e-9)
"""

NUMERIC_SUMMARY_EXPRS = """
    count(v) AS n, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
    quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3,
    max(v) AS max_value
"""
