"""DuckDB SQL equivalents of the :mod:`tallyworks.plans.games` queries."""

from tallyworks.plans.statistics_sql import (
    box_stats_sql,
    correlation_matrix_sql,
    t_test_sql,
)

NUMERIC_USER_SCORE = r"""
    CASE WHEN regexp_full_match(user_score, ' *[0-9]+(\.[0-9]+)? *') THEN user_score::DOUBLE END
"""

GAME_CTES = f"""
WITH games AS (
    SELECT * REPLACE ({NUMERIC_USER_SCORE} AS user_score),
        coalesce(na_sales, 0) + coalesce(eu_sales, 0) + coalesce(jp_sales, 0)
            + coalesce(other_sales, 0) AS sales_total
    FROM game_titles
    WHERE game_name IS NOT NULL AND platform IS NOT NULL AND year_of_release IS NOT NULL
        AND (na_sales = 0 AND eu_sales = 0 AND jp_sales = 0 AND other_sales = 0) IS NOT TRUE
),
lifespans AS (
    SELECT platform, count(*) AS releases, min(year_of_release) AS first_year,
        max(year_of_release) AS last_year, last_year - first_year AS lifespan
    FROM games GROUP BY platform
),
current_games AS (
    FROM games
    WHERE year_of_release >= 2008
        AND platform IN (SELECT platform FROM games WHERE year_of_release = 2016)
)
"""

PLATFORM_LIFESPANS = f"""
{GAME_CTES} SELECT *, avg(lifespan) OVER () AS mean_lifespan FROM lifespans
"""

ACTIVE_CATALOG = f"""
{GAME_CTES}
SELECT row_no, game_name, platform, year_of_release, genre, sales_total, critic_score, user_score
FROM games JOIN lifespans USING (platform)
WHERE last_year = (SELECT max(last_year) FROM lifespans)
    AND year_of_release >= last_year - (SELECT round_even(avg(lifespan), 0) FROM lifespans)
"""

SALES_BOX_STATS = GAME_CTES + box_stats_sql(
    "SELECT platform, round(sales_total, 2) AS v FROM current_games",
    "platform",
    "games",
)

GENRE_SALES = f"""
{GAME_CTES}
SELECT platform, genre, count(*) AS games, avg(sales_total) AS mean_sales
FROM current_games WHERE genre IS NOT NULL GROUP BY ALL
"""

SCORE_REGRESSION = f"""
{GAME_CTES}
SELECT platform, score, count(x) AS n,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
    if(
        count(DISTINCT x) > 1 AND count(DISTINCT round(y, 2)) FILTER (x IS NOT NULL) > 1,
        corr(y, x), NULL
    ) AS correlation
FROM (
    SELECT platform, unnest(['critic', 'user']) AS score, unnest([critic_score, user_score]) AS x,
        sales_total AS y
    FROM current_games
)
GROUP BY platform, score
"""

SCORE_CORRELATIONS = GAME_CTES + correlation_matrix_sql(
    "current_games", ["sales_total", "critic_score", "user_score"]
)

_PLATFORM_T_TEST = t_test_sql(
    "current_games", "user_score", "platform = 'Orbo Max'", "platform = 'Deskra'"
)
_GENRE_T_TEST = t_test_sql(
    "current_games", "user_score", "genre = 'Action'", "genre = 'Sports'"
)

SCORE_T_TESTS = f"""
{GAME_CTES}
SELECT 'platform' AS comparison, * FROM ({_PLATFORM_T_TEST})
UNION ALL SELECT 'genre', * FROM ({_GENRE_T_TEST})
"""
