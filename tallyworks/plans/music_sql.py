"""DuckDB SQL equivalents of the queries in :mod:`tallyworks.plans.music`."""

PLAY_CTES = """
WITH plays AS (
    SELECT DISTINCT * REPLACE (
        coalesce(track_name, 'unknown') AS track_name,
        coalesce(artist_name, 'unknown') AS artist_name
    )
    FROM music_plays WHERE genre_name IS NOT NULL
)
"""

TEXT_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, coalesce(sum(uses), 0)::BIGINT AS n, count(*) AS n_distinct,
        min(v) FILTER (uses = top) AS top_value, coalesce(max(uses), 0) AS top_count,
        count(*) FILTER (uses = top) AS n_modes
    FROM (
        SELECT {name} AS v, count(*) AS uses, max(count(*)) OVER () AS top
        FROM music_plays WHERE v IS NOT NULL GROUP BY v
    )
    """
    for name in "user_id track_name artist_name genre_name city play_time weekday".split()
)

CITY_WEEKDAY_CROSSTAB_SQL = f"""
{PLAY_CTES}
SELECT city, count(*) FILTER (weekday = 'Monday') AS monday,
    count(*) FILTER (weekday = 'Wednesday') AS wednesday,
    count(*) FILTER (weekday = 'Friday') AS friday, count(*) AS total
FROM plays WHERE city IS NOT NULL GROUP BY city
"""

LIVE_AND_REMIX_PLAYS_SQL = r"""
SELECT *,
    lower(list_filter(
        regexp_extract_all(track_name, '[\p{L}\p{Nd}]+'),
        lambda word: lower(word) IN ('live', 'remix') AND strlen(word) = length(word)
    )[1]) AS matched_word
FROM music_plays WHERE matched_word IS NOT NULL
"""
