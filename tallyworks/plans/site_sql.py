"""DuckDB SQL equivalents of :mod:`tallyworks.plans.site`, written for clarity over speed."""

from tallyworks.plans.statistics_sql import divide_half_even_sql

SHOP_CTES = f"""
WITH placed AS (SELECT DISTINCT * FROM site_orders),
sessions AS (
    SELECT *, date_trunc('month', start_ts)::DATE AS visit_month,
        min(start_ts) OVER (PARTITION BY uid) AS first_ts
    FROM site_visits WHERE uid IS NOT NULL
),
first_visits AS (
    FROM sessions QUALIFY row_number() OVER (
        PARTITION BY uid ORDER BY start_ts, source_id NULLS LAST, device NULLS LAST
    ) = 1
),
waits AS (
    SELECT uid, trunc((epoch_us(min(buy_ts)) - epoch_us(min(start_ts))) / 3.6e9) AS waited
    FROM first_visits JOIN placed USING (uid) GROUP BY uid
),
aged_orders AS (
    SELECT *, date_diff('month', cohort_month, order_month)::INT AS age
    FROM (
        SELECT *, date_trunc('month', buy_ts)::DATE AS order_month,
            date_trunc('month', min(buy_ts) OVER (PARTITION BY uid))::DATE AS cohort_month
        FROM placed
    )
),
expenses AS (SELECT source_id, dt, round(coalesce(costs, 0) * 100)::BIGINT AS cents FROM ad_costs),
source_spend AS (SELECT source_id, sum(cents) / 100 AS spend FROM expenses GROUP BY source_id),
cohorts AS (
    SELECT cohort_month, cohort_size, cents / 100 AS spend,
        {divide_half_even_sql("cents", "cohort_size")} / 100 AS cac
    FROM (SELECT cohort_month, count(DISTINCT uid) AS cohort_size FROM aged_orders GROUP BY ALL)
    LEFT JOIN (
        SELECT date_trunc('month', dt)::DATE AS cohort_month, sum(cents) AS cents
        FROM expenses GROUP BY ALL
    ) USING (cohort_month)
),
cohort_economics AS (
    SELECT *, ltv / nullif(cac, 0) AS romi
    FROM (
        SELECT cohort_month, age, cohort_size, revenue,
            sum(revenue) OVER (PARTITION BY cohort_month ORDER BY age) / cohort_size AS ltv, cac
        FROM (SELECT cohort_month, age, sum(revenue) AS revenue FROM aged_orders GROUP BY ALL)
        JOIN cohorts USING (cohort_month)
    )
)
"""

ACTIVE_USERS_SQL = """
SELECT *, floor(avg(active_users) OVER (PARTITION BY grain))::BIGINT AS mean_active_users
FROM (
    SELECT grain, date_trunc(grain, start_ts)::DATE AS period_start,
        count(DISTINCT uid) AS active_users
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM site_visits)
    WHERE uid IS NOT NULL GROUP BY ALL
)
"""

SESSIONS_PER_USER_SQL = """
SELECT *, avg(sessions_per_user) OVER () AS mean_sessions_per_user
FROM (
    SELECT start_ts::DATE AS visit_date, count(*) AS sessions, count(DISTINCT uid) AS users,
        count(*) / count(DISTINCT uid) AS sessions_per_user
    FROM site_visits WHERE uid IS NOT NULL GROUP BY ALL
)
"""

_SESSION_SECONDS_EXPR = "trunc((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6)"

SESSION_LENGTH_SQL = f"""
WITH lengths AS (
    SELECT *, {_SESSION_SECONDS_EXPR}::BIGINT AS length, strftime(start_ts, '%Y-%m') AS period
    FROM site_visits WHERE end_ts IS NOT NULL
),
frequencies AS (
    SELECT *, count(*) AS uses, max(count(*)) OVER (PARTITION BY dimension, segment, period) AS top
    FROM (
        SELECT 'device' AS dimension, device AS segment, period, length FROM lengths
        UNION ALL SELECT 'source', source_id::VARCHAR, period, length FROM lengths
        UNION ALL SELECT 'all', 'all', 'all', length FROM lengths
    )
    WHERE segment IS NOT NULL GROUP BY dimension, segment, period, length
)
SELECT dimension, segment, period, sum(uses)::BIGINT AS sessions,
    sum(length * uses) / sum(uses) AS mean_seconds,
    string_agg(length, ',' ORDER BY length) FILTER (uses = top) AS mode_seconds
FROM frequencies GROUP BY ALL
"""

SESSION_LENGTH_HISTOGRAM_SQL = f"""
SELECT bin::INT AS bin_no, if(bin > 0, 60 * (bin - 1), NULL)::DOUBLE AS lower_edge,
    if(bin <= 60, 60 * bin, NULL)::DOUBLE AS upper_edge, count(v) AS n
FROM range(62) bins(bin) LEFT JOIN (SELECT {_SESSION_SECONDS_EXPR} AS v FROM site_visits) ON bin = CASE
    WHEN v < 0 THEN 0 WHEN v < 3600 THEN floor(v / 60) + 1 WHEN v = 3600 THEN 60 ELSE 61
END
GROUP BY bin
"""

COHORT_RETENTION_SQL = f"""
{SHOP_CTES}
SELECT *, active_users / cohort_size AS retention
FROM (
    SELECT date_trunc('month', first_ts)::DATE AS cohort_month,
        date_diff('month', first_ts, start_ts)::INT AS age, count(DISTINCT uid) AS active_users
    FROM sessions GROUP BY ALL
)
JOIN (
    SELECT visit_month AS cohort_month, count(*) AS cohort_size FROM first_visits GROUP BY ALL
) USING (cohort_month)
"""

COHORT_ORDERS_SQL = f"""
{SHOP_CTES}
SELECT cohort_month, order_month, count(*) AS n_orders, count(DISTINCT uid) AS buyers,
    sum(revenue) AS revenue, sum(revenue) / count(DISTINCT uid) AS revenue_per_buyer,
    avg(revenue) AS revenue_per_order
FROM aged_orders GROUP BY ALL
"""

LTV_MATRIX_SQL = f"""
{SHOP_CTES}
SELECT strftime(cohort_month, '%Y-%m') AS cohort,
    {", ".join(f"max(ltv) FILTER (age = {age}) AS age_{age}" for age in range(12))}
FROM cohort_economics GROUP BY ALL
"""

TIME_TO_FIRST_PURCHASE_SQL = f"""
{SHOP_CTES}
SELECT cohort, count(*) AS buyers, median(waited) AS median_hours
FROM (
    SELECT unnest([strftime(first_ts, '%Y-%m'), 'all']) AS cohort, waited
    FROM first_visits JOIN waits USING (uid)
)
GROUP BY ALL
"""

TIME_TO_FIRST_PURCHASE_BY_AGE_SQL = f"""
{SHOP_CTES}
SELECT cohort_month, age, count(*) AS buyers, median(waited) AS median_hours
FROM (
    SELECT DISTINCT uid, date_trunc('month', first_ts)::DATE AS cohort_month,
        date_diff('month', first_ts, start_ts)::INT AS age, waited
    FROM sessions JOIN waits USING (uid)
)
GROUP BY ALL
"""

MARKETING_SPEND_SQL = f"""
{SHOP_CTES}
SELECT *, CASE WHEN ad_source = 'all' AND period = 'all'
    THEN (SELECT coalesce(sum(revenue), 0) FROM placed) / nullif(spend, 0) END AS romi
FROM (
    SELECT coalesce(source, 'all') AS ad_source, coalesce(on_day, in_month, 'all') AS period,
        sum(cents) / 100 AS spend
    FROM (
        SELECT coalesce(source_id::VARCHAR, 'unknown') AS source, dt::VARCHAR AS on_day,
            strftime(dt, '%Y-%m') AS in_month, cents
        FROM expenses
    )
    GROUP BY CUBE (source), ROLLUP (in_month, on_day) HAVING count(*) > 0
)
"""

CAC_BY_COHORT_SQL = f"{SHOP_CTES} FROM cohorts"

PAYBACK_CURVE_SQL = f"""
{SHOP_CTES}
SELECT *, min(age) FILTER (mean_romi >= 1) OVER () AS payback_age
FROM (
    SELECT age, count(*) AS cohorts, avg(romi) AS mean_romi
    FROM cohort_economics WHERE cac <> 0 GROUP BY age
)
"""

SOURCE_ECONOMICS_SQL = f"""
{SHOP_CTES}
SELECT source_id, coalesce(n, 0) AS buyers, coalesce(total, 0) AS revenue,
    coalesce(spend, 0) AS spend, coalesce(spend, 0) / n AS cac, total / n AS ltv
FROM (
    SELECT source_id, count(DISTINCT uid) AS n, sum(revenue) AS total
    FROM first_visits JOIN placed USING (uid) GROUP BY source_id
)
FULL JOIN source_spend USING (source_id)
WHERE source_id IS NOT NULL
"""

SOURCE_ALL_VISITS_SQL = f"""
{SHOP_CTES}
SELECT source_id, count(*) AS pairs, count(DISTINCT uid) AS buyers, sum(revenue) AS paired_revenue,
    sum(revenue) / count(DISTINCT uid) AS ltv, max(spend) / count(DISTINCT uid) AS cac
FROM sessions JOIN placed USING (uid) LEFT JOIN source_spend USING (source_id)
WHERE source_id IS NOT NULL GROUP BY source_id
"""

_SEGMENT_EXPRS = """
    unnest(['device', 'source']) AS dimension,
    unnest([coalesce(device, 'unknown'), coalesce(source_id::VARCHAR, 'unknown')]) AS segment
"""

SEGMENT_TREND_SQL = f"""
{SHOP_CTES}
SELECT dimension, segment, visit_month, count(DISTINCT uid) AS buyers, sum(revenue) AS revenue
FROM (SELECT uid, visit_month, {_SEGMENT_EXPRS} FROM first_visits) JOIN placed USING (uid)
GROUP BY ALL
"""

SEGMENT_TREND_ALL_VISITS_SQL = f"""
{SHOP_CTES}
SELECT dimension, segment, visit_month, count(DISTINCT uid) AS buyers,
    sum(revenue) AS paired_revenue
FROM (SELECT uid, visit_month, {_SEGMENT_EXPRS} FROM sessions) JOIN placed USING (uid)
GROUP BY ALL
"""
