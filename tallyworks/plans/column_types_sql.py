"""DuckDB reference queries for :mod:`tallyworks.plans.column_types`."""

from tallyworks.plans.games_sql import NUMERIC_USER_SCORE

_INTEGER_TARGET_COLUMNS = """
    total_area floors_total balcony airports_nearest parks_around3000 ponds_around3000
    days_exposition
""".split()

_INTEGER_REPORTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, 'integer' AS target_type, count(*) - count(v) AS n_null,
        count(*) FILTER (NOT fits) AS n_failed, count(*) FILTER (fits) AS n_converted,
        count(*) FILTER (fits AND v <> trunc(v)) AS n_truncated,
        n_converted = count(*) AS convertible
    FROM (
        SELECT {name}::DOUBLE AS v, v >= -pow(2, 63) AND v < pow(2, 63) AS fits FROM flat_listings
    )
    """ for name in _INTEGER_TARGET_COLUMNS)

CASTABILITY_REPORT = f"""
{_INTEGER_REPORTS}
UNION ALL
SELECT 'user_score', 'number', count(*) - count(user_score), count(user_score) - count(v),
    count(v), 0, count(user_score) = count(v)
FROM (SELECT user_score, {NUMERIC_USER_SCORE} AS v FROM game_titles)
"""

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_CALL_TIME = rf"""
    if(
        regexp_full_match(call_date, '\d\d\d\d-\d\d-\d\d {_HOUR_MINUTE_PATTERN}:[0-5]\d[+-]{_HOUR_MINUTE_PATTERN}'),
        try_strptime(call_date[:19], '%Y-%m-%d %H:%M:%S'), NULL
    )
"""
_TIME_COLUMNS = [
    ("site_visits", "start_ts", "start_ts"),
    ("site_visits", "end_ts", "end_ts"),
    ("site_orders", "buy_ts", "buy_ts"),
    ("ad_costs", "dt", "dt"),
    ("call_stats", "call_date", _CALL_TIME),
]

TIME_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(v) AS n,
        count(*) - count({name}) AS n_null, count({name}) - count(v) AS n_unreadable,
        count(DISTINCT v) AS n_distinct, count(DISTINCT v::DATE) AS n_dates,
        first(v ORDER BY uses DESC, v) AS top_ts, coalesce(max(uses), 0) AS top_count,
        min(v) AS first_ts, max(v) AS last_ts, (max(v)::DATE - min(v)::DATE)::INT AS span_days
    FROM (SELECT *, {ts_expr}::TIMESTAMP AS v, count(v) OVER (PARTITION BY v) AS uses FROM {table})
    """ for table, name, ts_expr in _TIME_COLUMNS)
