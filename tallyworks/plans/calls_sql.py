"""DuckDB reference queries for :mod:`tallyworks.plans.calls`."""

from tallyworks.plans.statistics_sql import (
    box_stats_sql,
    correlation_matrix_sql,
    unpivot_sql,
    z_test_sql,
)

CALL_CTES = """
WITH complete AS (FROM call_stats WHERE COLUMNS(*) IS NOT NULL),
clean AS (
    SELECT DISTINCT * FROM complete WHERE call_duration <= 86400 AND total_call_duration <= 86400
),
scorecard AS (
    SELECT *,
        if(missed_ratio > 0.12, 1, 0) + if(wait_share > 0.34, 1, 0)
        + if(outbound_calls < 11, 1, 0) + if(calls_per_row < 1.6, 1, 0) AS penalty
    FROM (
        SELECT operator_id, count(*) AS n_rows, sum(calls_count)::BIGINT AS calls,
            count(*) FILTER (is_missed_call) AS missed_rows,
            (sum(calls_count) FILTER (direction = 'out'))::BIGINT AS outbound_calls,
            calls / n_rows AS calls_per_row, missed_rows / nullif(calls, 0) AS missed_ratio,
            sum(total_call_duration - call_duration) / nullif(sum(total_call_duration), 0)
                AS wait_share
        FROM clean GROUP BY operator_id
    )
),
features AS (
    SELECT operator_id, count(*) AS n_rows, avg((direction = 'in')::INT) AS inbound_share,
        avg(internal::INT) AS internal_share, avg(is_missed_call::INT) AS missed_share,
        avg(calls_count) AS mean_calls, avg(total_call_duration) AS mean_duration
    FROM clean GROUP BY operator_id
)
"""

_FEATURES = (
    "n_rows inbound_share internal_share missed_share mean_calls mean_duration".split()
)
_KPI_COLUMNS = ["outbound_calls", "calls_per_row", "missed_ratio", "wait_share"]

DUPLICATE_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{basis}' AS basis, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS distinct_keys,
        n_rows - distinct_keys AS repeats, repeats / nullif(n_rows, 0) AS repeat_share,
        count(*) FILTER (n > 1) AS repeated_keys
    FROM (SELECT {key}, count(*) AS n FROM call_stats GROUP BY ALL)
    """
    for basis, key in (
        ("whole_row", "*"),
        (
            "bundle",
            "user_id, call_date, direction, internal, operator_id, is_missed_call",
        ),
    )
)

INDICATOR_BOX_STATS = CALL_CTES + box_stats_sql(
    f"SELECT column_name AS indicator, v FROM ({unpivot_sql('scorecard', _KPI_COLUMNS)})",
    "indicator",
    "operators",
)

PENALTY_Z_TESTS = CALL_CTES + z_test_sql(
    " UNION ALL ".join(
        f"""
        SELECT '{comparison}' AS comparison, {points} AS penalty,
            count(DISTINCT operator_id) FILTER ({a}) AS operators_a,
            count(DISTINCT operator_id) FILTER ({a} AND s.penalty = {points}) AS scored_a,
            count(DISTINCT operator_id) FILTER ({b}) AS operators_b,
            count(DISTINCT operator_id) FILTER ({b} AND s.penalty = {points}) AS scored_b
        FROM clean JOIN scorecard s USING (operator_id)
        """
        for comparison, a, b in (
            ("internal", "NOT internal", "internal"),
            ("direction", "direction = 'in'", "direction = 'out'"),
        )
        for points in range(5)
    ),
    "scored",
    "operators",
)

_Z_SCORE = "coalesce(({0} - avg({0}) OVER ()) / nullif(stddev_pop({0}) OVER (), 0), 0) AS z_{0}"

OPERATOR_FEATURES = f"""
{CALL_CTES} SELECT *, {", ".join(_Z_SCORE.format(name) for name in _FEATURES)} FROM features
"""

FEATURE_CORRELATIONS = CALL_CTES + correlation_matrix_sql("features", _FEATURES)
