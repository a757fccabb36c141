"""DuckDB SQL equivalents of the :mod:`tallyworks.plans.mobile` queries."""

from tallyworks.plans.statistics_sql import (
    VALUE_IN_BIN_PREDICATE,
    bin_grid_sql,
    grouped_histograms_sql,
    unpivot_sql,
    normal_upper_tail_sql,
    bin_specs_sql,
    t_test_sql,
)

BILLING_CTES = """
WITH metered AS (
    SELECT user_id, date_trunc('month', usage_date)::DATE AS usage_month, city, tariff,
        count(*) FILTER (service = 'call') AS calls,
        sum(if(service = 'call', ceil(amount), 0))::BIGINT AS minutes,
        count(*) FILTER (service = 'message') AS messages,
        count(*) FILTER (service = 'internet') AS sessions,
        sum(if(service = 'internet', ceil(amount), 0))::BIGINT AS mb
    FROM mobile_usage LEFT JOIN mobile_users USING (user_id)
    WHERE usage_date IS NOT NULL
        AND (service = 'message' OR service IN ('call', 'internet') AND amount > 0)
    GROUP BY ALL
),
bills AS (
    SELECT user_id, usage_month AS bill_month, city, tariff, calls, minutes, messages, mb,
        round_even(100 * CASE tariff
            WHEN 'smart' THEN 550 + 3 * greatest(minutes - 500, 0) + 3 * greatest(messages - 50, 0)
                + 200 * greatest(mb - 15360, 0) / 1024
            ELSE 1950 + greatest(minutes - 3000, 0) + greatest(messages - 1000, 0)
                + 150 * greatest(mb - 30720, 0) / 1024
        END, 0) / 100 AS revenue
    FROM metered WHERE least(minutes, messages, mb) > 0 AND tariff IN ('smart', 'ultra')
)
"""

USAGE_METER_SQL = f"{BILLING_CTES} FROM metered"

TARIFF_STATS_SQL = f"""
{BILLING_CTES}, measured AS (SELECT *, round_even(mb / 1024 * 1000, 0) / 1000 AS gb FROM bills)
SELECT bill_month, tariff, column_name AS measure, count(*) AS bills, avg(v) AS mean_value,
    var_samp(v) AS variance_value, stddev_samp(v) AS std_value
FROM ({unpivot_sql("measured", ["minutes", "messages", "revenue", "gb"])}) GROUP BY ALL
"""

USAGE_HISTOGRAMS_SQL = BILLING_CTES + grouped_histograms_sql(
    "bills", ["minutes", "messages", "mb"], "tariff", 20
)

AMOUNT_HISTOGRAMS_SQL = f"""
{BILLING_CTES},
recorded AS (
    SELECT service AS column_name, amount AS v
    FROM mobile_usage WHERE service IN ('call', 'internet') AND amount IS NOT NULL
),
amounts AS (
    FROM recorded
    UNION ALL SELECT column_name || '_metered', ceil(v) FROM recorded WHERE v > 0
    UNION ALL SELECT 'bill', revenue FROM bills
)
SELECT grid.column_name AS measure, bin_no, lower_edge, upper_edge, count(v) AS n
FROM ({bin_grid_sql(bin_specs_sql("amounts", 100))}) grid
LEFT JOIN amounts ON amounts.column_name = grid.column_name AND {VALUE_IN_BIN_PREDICATE}
GROUP BY ALL
"""

_TARIFF_T_TEST_SQL = t_test_sql(
    "bills", "revenue", "tariff = 'ultra'", "tariff = 'smart'"
)
_CITY_T_TEST_SQL = t_test_sql(
    "bills", "revenue", "city = 'Korvessa'", "city IS DISTINCT FROM 'Korvessa'"
)

REVENUE_T_TESTS_SQL = f"""
{BILLING_CTES}
SELECT 'tariff' AS comparison, * FROM ({_TARIFF_T_TEST_SQL}) UNION ALL SELECT 'city', * FROM ({_CITY_T_TEST_SQL})
"""

_UPPER_TAIL_EXPR = normal_upper_tail_sql(
    "(typical - mean_revenue) / nullif(std_revenue, 0)"
)

REVENUE_NORMAL_PROBABILITY_SQL = f"""
{BILLING_CTES}
SELECT *, if(typical < mean_revenue, {_UPPER_TAIL_EXPR}, 1 - {_UPPER_TAIL_EXPR}) AS probability
FROM (
    SELECT if(city = 'Korvessa', 'capital', 'other') AS area, count(*) AS bills,
        avg(revenue) AS mean_revenue, stddev_samp(revenue) AS std_revenue,
        (
            SELECT avg(mean)
            FROM (SELECT avg(revenue) AS mean FROM bills GROUP BY bill_month, tariff)
        ) AS typical
    FROM bills GROUP BY area
)
"""
