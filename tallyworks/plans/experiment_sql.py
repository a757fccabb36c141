"""DuckDB reference queries for :mod:`tallyworks.plans.experiment`."""

from tallyworks.plans.statistics_sql import NUMERIC_SUMMARY_EXPRS, z_test_sql

EXPERIMENT_CTES = """
WITH placed AS (
    SELECT DISTINCT *, buy_ts::DATE AS on_day FROM site_orders WHERE test_group IN ('A', 'B')
),
visitor_days AS (
    SELECT DISTINCT test_group, uid, start_ts::DATE AS on_day
    FROM site_visits WHERE test_group IN ('A', 'B') AND uid IS NOT NULL
),
buyers AS (
    SELECT test_group, uid, count(*) AS n_orders, max(revenue) AS dearest FROM placed GROUP BY ALL
),
non_buyers AS (
    SELECT test_group,
        count(*) - (SELECT count(*) FROM buyers b WHERE b.test_group = v.test_group) AS weight
    FROM visitor_days v GROUP BY test_group
),
cumulative AS (
    SELECT *, revenue / n_orders AS avg_check, n_orders / nullif(visitors, 0) AS conversion
    FROM (
        SELECT d.test_group, d.on_day AS order_date, count(*) AS n_orders,
            count(DISTINCT uid) AS buyers, sum(revenue) AS revenue,
            (
                SELECT count(*) FROM visitor_days v
                WHERE v.test_group = d.test_group AND v.on_day <= d.on_day
            ) AS visitors
        FROM (SELECT DISTINCT test_group, on_day FROM placed) d
        JOIN placed p ON p.test_group = d.test_group AND p.on_day <= d.on_day
        GROUP BY d.test_group, d.on_day
    )
)
"""

CUMULATIVE_METRICS = f"{EXPERIMENT_CTES} FROM cumulative"

LIFT_SERIES = f"""
{EXPERIMENT_CTES}
SELECT a.order_date, b.avg_check / nullif(a.avg_check, 0) - 1 AS avg_check_lift,
    b.conversion / nullif(a.conversion, 0) - 1 AS conversion_lift
FROM cumulative a LEFT JOIN cumulative b ON b.order_date = a.order_date AND b.test_group = 'B'
WHERE a.test_group = 'A'
"""

_DAILY_METRICS = """
    o{side}.n AS orders_{side}, o{side}.total AS revenue_{side}, v{side}.n AS visitors_{side},
    o{side}.n_orders AS cum_orders_{side}, o{side}.revenue AS cum_revenue_{side},
    v{side}.so_far AS cum_visitors_{side}
"""

DAILY_REPORT = f"""
{EXPERIMENT_CTES},
ordered AS (
    FROM (
        SELECT test_group, on_day AS order_date, count(*) AS n, sum(revenue) AS total
        FROM placed GROUP BY ALL
    )
    JOIN cumulative USING (test_group, order_date)
),
visited AS (
    SELECT test_group, on_day, count(*) AS n,
        (sum(count(*)) OVER (PARTITION BY test_group ORDER BY on_day))::BIGINT AS so_far
    FROM visitor_days GROUP BY test_group, on_day
)
SELECT oa.order_date AS report_date,
    {_DAILY_METRICS.format(side="a")}, {_DAILY_METRICS.format(side="b")}
FROM ordered oa
LEFT JOIN ordered ob ON ob.order_date = oa.order_date AND ob.test_group = 'B'
LEFT JOIN visited va ON va.on_day = oa.order_date AND va.test_group = 'A'
LEFT JOIN visited vb ON vb.on_day = oa.order_date AND vb.test_group = 'B'
WHERE oa.test_group = 'A'
"""

USER_SAMPLE = f"""
{EXPERIMENT_CTES}
SELECT test_group, n_orders, count(*) AS weight FROM buyers GROUP BY ALL
UNION ALL SELECT test_group, 0, weight FROM non_buyers WHERE weight > 0
"""

SAMPLE_SUMMARY = f"""
{EXPERIMENT_CTES},
observed AS (
    SELECT 'conversion' AS metric, test_group, uid, n_orders::DOUBLE AS v FROM buyers
    UNION ALL SELECT 'conversion', test_group, NULL, 0 * unnest(range(weight)) FROM non_buyers
    UNION ALL SELECT 'order_value', test_group, uid, revenue FROM placed
    UNION ALL SELECT metric, unnest(['A', 'B']), NULL, NULL
    FROM (VALUES ('conversion'), ('order_value')) metrics(metric)
)
SELECT metric, variant, test_group, {NUMERIC_SUMMARY_EXPRS}
FROM (
    SELECT *, 'raw' AS variant FROM observed
    UNION ALL SELECT *, 'filtered'
    FROM observed ANTI JOIN (FROM buyers WHERE n_orders > 4 OR dearest > 28000) USING (uid)
)
GROUP BY ALL
"""

ORDER_PERCENTILES = f"""
{EXPERIMENT_CTES}
SELECT measure, count(*) AS n, quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99
FROM (
    SELECT 'orders_per_buyer' AS measure, count(*)::DOUBLE AS v FROM placed GROUP BY uid
    UNION ALL SELECT 'order_revenue', revenue FROM placed
)
GROUP BY measure
"""

ABNORMAL_USERS = f"""
{EXPERIMENT_CTES},
bounds AS (
    SELECT 'fixed' AS limits, 4::DOUBLE AS order_limit, 28000::DOUBLE AS revenue_limit
    UNION ALL SELECT 'percentile',
        (SELECT quantile_cont(n, 0.99) FROM (SELECT count(*) AS n FROM placed GROUP BY uid)),
        (SELECT quantile_cont(revenue, 0.95) FROM placed)
)
SELECT limits, peaks.*, order_limit, revenue_limit
FROM (
    SELECT uid, max(n_orders) AS max_group_orders, max(dearest) AS max_revenue
    FROM buyers GROUP BY uid
) peaks
JOIN bounds ON max_group_orders > order_limit OR max_revenue > revenue_limit
"""

FUNNEL_Z_TEST = EXPERIMENT_CTES + z_test_sql(
    " UNION ALL ".join(f"""
        SELECT '{step}' AS step,
            count(*) FILTER (test_group = 'A') AS users_a,
            count(*) FILTER (test_group = 'A' AND n_orders >= {min_orders}) AS reached_a,
            count(*) FILTER (test_group = 'B') AS users_b,
            count(*) FILTER (test_group = 'B' AND n_orders >= {min_orders}) AS reached_b
        FROM (SELECT DISTINCT test_group, uid FROM visitor_days)
        LEFT JOIN buyers USING (test_group, uid)
        """ for step, min_orders in (("ordered", 1), ("ordered_again", 2))),
    "reached",
    "users",
)
