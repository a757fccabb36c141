"""DuckDB SQL equivalents of the :mod:`tallyworks.plans.feed` queries, where expressible in SQL."""

from tallyworks.plans.statistics_sql import z_test_sql

FEED_CTES = """
WITH timed AS (
    SELECT *, date_trunc('second', epoch_ms(ts)) AS event_time,
        date_trunc('minute', event_time) + to_minutes(
            (second(event_time) > 30 OR second(event_time) = 30 AND minute(event_time) % 2 = 1)::INT
        ) AS dt,
        max(ts) OVER (ORDER BY event_id) - ts AS late_by_ms
    FROM feed_log WHERE ts IS NOT NULL
),
visits AS (
    SELECT dt, item_topic, source_topic, age_segment, count(*) AS visits,
        count(*) FILTER (late_by_ms <= 600000) AS on_time
    FROM timed WHERE item_topic || source_topic || age_segment IS NOT NULL GROUP BY ALL
),
engagement AS (
    SELECT dt, item_topic, event_name, age_segment, count(DISTINCT user_id) AS unique_users
    FROM timed WHERE item_topic || event_name || age_segment IS NOT NULL GROUP BY ALL
)
"""

_IN_PEAK_HOUR = "dt BETWEEN '2019-09-24 18:00' AND '2019-09-24 19:00'"
_PEAK_FILTER_PREDICATE = f"""
    item_topic IN ('gardening', 'recipes', 'рукоделие') AND age_segment IN ('18-25', '26-30')
    AND {_IN_PEAK_HOUR}
"""

VISITS_ROLLUP = f"{FEED_CTES} SELECT * EXCLUDE (on_time) FROM visits"

ENGAGEMENT_ROLLUP = f"{FEED_CTES} FROM engagement"

DASHBOARD_CHOICES = f"""
{FEED_CTES}
SELECT selector, choice, sum(visits)::BIGINT AS visits,
    (SELECT min(dt) FROM visits) AS first_dt, (SELECT max(dt) FROM visits) AS last_dt
FROM (UNPIVOT visits ON item_topic, age_segment INTO NAME selector VALUE choice)
GROUP BY selector, choice
"""

PRODUCT_FUNNEL = """
SELECT *, users / nullif(first(users) OVER (ORDER BY step_no), 0) AS share_of_first,
    users / nullif(lag(users) OVER (ORDER BY step_no), 0) AS share_of_previous
FROM (
    SELECT step_no, event_name, count(DISTINCT user_id) AS users
    FROM (VALUES (1, 'show'), (2, 'click'), (3, 'view')) steps(step_no, event_name)
    LEFT JOIN feed_log USING (event_name) GROUP BY ALL
)
"""

FUNNEL_Z_TESTS = z_test_sql(
    """
    WITH shares AS (
        SELECT age_segment, step, count(DISTINCT user_id) AS users,
            count(DISTINCT user_id) FILTER (event_name = step) AS reached
        FROM (SELECT *, unnest(['show', 'click', 'view']) AS step FROM feed_log)
        WHERE user_id IS NOT NULL GROUP BY ALL
    )
    SELECT a.age_segment AS segment_a, b.age_segment AS segment_b, a.step AS event_name,
        a.users AS users_a, a.reached AS reached_a, b.users AS users_b, b.reached AS reached_b
    FROM shares a JOIN shares b ON a.step = b.step AND a.age_segment < b.age_segment
    """,
    "reached",
    "users",
)

LATE_ARRIVALS = f"""
{FEED_CTES}
SELECT dt, count(*) AS late_events, max(late_by_ms) AS max_late_by_ms
FROM timed WHERE late_by_ms > 600000 GROUP BY dt
"""

APPENDED_RANGES = FEED_CTES + " UNION ALL ".join(f"""
    SELECT {load_no} AS load_no, event_id, event_time, event_name, item_id, user_id
    FROM timed WHERE event_time BETWEEN '2019-09-24 {start}' AND '2019-09-24 {end}'
    """ for load_no, start, end in ((1, "18:00", "18:30"), (2, "18:30", "19:00")))

REFRESHED_ROLLUPS = f"""
{FEED_CTES}
SELECT 'visits' AS rollup_name, dt, item_topic, age_segment, source_topic AS detail, visits AS total
FROM visits WHERE {_IN_PEAK_HOUR}
UNION ALL
SELECT 'engagement', dt, item_topic, age_segment, event_name, unique_users
FROM engagement WHERE {_IN_PEAK_HOUR}
"""

DASHBOARD_PANELS = f"""
{FEED_CTES}
SELECT 'history' AS panel, item_topic AS label, dt, sum(visits)::DOUBLE AS amount, NULL AS share
FROM visits WHERE {_PEAK_FILTER_PREDICATE} GROUP BY item_topic, dt
UNION ALL
SELECT 'sources', source_topic, TIMESTAMP '2019-09-24 18:00', sum(visits),
    sum(visits) / sum(sum(visits)) OVER ()
FROM visits WHERE {_PEAK_FILTER_PREDICATE} GROUP BY source_topic
UNION ALL
SELECT 'depth', event_name, TIMESTAMP '2019-09-24 18:00', avg(unique_users),
    round_even(avg(unique_users) / nullif(max(avg(unique_users)) OVER (), 0) * 100, 0) / 100
FROM engagement WHERE {_PEAK_FILTER_PREDICATE} GROUP BY event_name
"""

BACKFILL_CHANGES = f"""
{FEED_CTES}
SELECT dt, item_topic, source_topic, age_segment, on_time AS visits_before, visits AS visits_after
FROM visits WHERE on_time < visits
"""
