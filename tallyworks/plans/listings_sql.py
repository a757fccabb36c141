"""DuckDB SQL equivalents of the :mod:`tallyworks.plans.listings` queries."""

from tallyworks.plans import statistics_sql as stats

LISTING_CTES = r"""
WITH prepared AS (
    SELECT *,
        CASE WHEN regexp_full_match(first_day_exposition, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
            THEN try_strptime(first_day_exposition, '%Y-%m-%dT%H:%M:%S')::DATE END AS listed_on,
        isodow(listed_on)::INT - 1 AS listed_weekday, month(listed_on)::INT AS listed_month,
        year(listed_on)::INT AS listed_year,
        CASE floor_no WHEN 1 THEN 'first' WHEN floors_total THEN 'last' ELSE 'other' END
            AS floor_group
    FROM flat_listings
),
typical AS (
    FROM prepared
    WHERE total_area BETWEEN 20 AND 120 AND ceiling_height BETWEEN 2.5 AND 5 AND rooms <= 9
        AND last_price <= 200e6
),
areas AS (
    SELECT 'all' AS area, * FROM typical
    UNION ALL SELECT 'city', * FROM typical WHERE locality_name = 'Korvessa'
    UNION ALL SELECT 'centre', * FROM typical
        WHERE locality_name = 'Korvessa' AND city_centers_nearest < 3500
)
"""

ENRICHED = f"""
{LISTING_CTES}
SELECT row_no, coalesce(balcony, 0) AS balcony, coalesce(is_apartment, false) AS is_apartment,
    if(ponds_nearest IS NULL AND ponds_around3000 = 0, 0, ponds_nearest) AS ponds_nearest,
    last_price / nullif(total_area, 0) AS square_price,
    round_even(living_area / nullif(total_area, 0) * 100, 0) / 100 AS living_share,
    round_even(kitchen_area / nullif(total_area, 0) * 100, 0) / 100 AS kitchen_share,
    listed_on, listed_weekday, listed_month, listed_year, floor_group
FROM prepared
"""

_COLUMNS_BY_TYPE = {
    "int": """
        total_images rooms floors_total floor_no balcony parks_around3000 ponds_around3000
        days_exposition
    """,
    "double": """
        last_price total_area ceiling_height living_area kitchen_area airports_nearest
        city_centers_nearest parks_nearest ponds_nearest
    """,
    "string": "first_day_exposition locality_name",
    "boolean": "is_apartment",
}

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count({name}) AS non_null,
        count(*) - non_null AS n_null, n_null / nullif(count(*), 0) AS null_share,
        count(DISTINCT {name}) AS n_distinct,
        {f"count(*) FILTER ({name} = 0)" if data_type in ("int", "double") else "NULL"} AS n_zero,
        n_zero / nullif(count(*), 0) AS zero_share
    FROM flat_listings
    """ for data_type, names in _COLUMNS_BY_TYPE.items() for name in names.split())

RULE_VIOLATIONS = stats.rule_counts_sql(
    "flat_listings",
    {
        "floor_below_roof": "floor_no <= floors_total",
        "parts_within_area": "living_area + kitchen_area <= total_area",
        "parks_counted_if_near": "(parks_nearest <= 3000) = (parks_around3000 > 0)",
        "ponds_counted_if_near": "(ponds_nearest <= 3000) = (ponds_around3000 > 0)",
    },
)

_BIN_SPECS = """
    FROM (
        VALUES ('total_area', 50, 20e0, 120e0), ('last_price', 100, 0, 20e6), ('rooms', 35, 0, 9),
            ('ceiling_height', 100, 2.5, 5), ('days_exposition', 130, 0, 1000)
    ) layouts(column_name, bins, low, high)
"""
_HISTOGRAM_COLUMNS = ["total_area", "last_price", "rooms", "ceiling_height"]

HISTOGRAMS = f"""
SELECT g.column_name, bin_no, lower_edge, upper_edge, count(v) AS n
FROM ({stats.bin_grid_sql(_BIN_SPECS)}) g
LEFT JOIN ({stats.unpivot_sql("flat_listings", [*_HISTOGRAM_COLUMNS, "days_exposition"])}) l
    ON l.column_name = g.column_name AND {stats.VALUE_IN_BIN_PREDICATE}
GROUP BY ALL
"""

_DAYS_LISTED_QUERY = (
    "SELECT 0 AS everywhere, days_exposition::DOUBLE AS v FROM flat_listings"
)

TIME_ON_OFFER = f"""
SELECT * EXCLUDE (everywhere) FROM ({stats.box_stats_sql(_DAYS_LISTED_QUERY, "everywhere", "listings")})
"""

TOP_LOCALITIES_SQL = f"""
{LISTING_CTES}
SELECT (row_number() OVER (ORDER BY count(*) DESC, locality_name))::INT AS place, locality_name,
    count(*) AS listings, avg(last_price / total_area) AS mean_square_price
FROM typical WHERE locality_name IS NOT NULL GROUP BY locality_name QUALIFY place <= 10
"""

PRICE_EXTREMES_SQL = LISTING_CTES + " UNION ALL ".join(f"""
    SELECT '{agg_func}' AS extreme, row_no, locality_name, last_price
    FROM typical WHERE last_price = (SELECT {agg_func}(last_price) FROM typical)
    """ for agg_func in ("max", "min"))

DISTANCE_PROFILE_SQL = f"""
{LISTING_CTES}
SELECT km, count(*) AS listings, avg(last_price) AS mean_price, km <= 3 AS is_centre
FROM (SELECT *, round_even(city_centers_nearest / 1000, 0)::BIGINT AS km FROM areas)
WHERE area = 'city' AND km IS NOT NULL GROUP BY km
"""

CENTRE_COMPARISON_SQL = f"""
{LISTING_CTES}
SELECT area, column_name, {stats.NUMERIC_SUMMARY_EXPRS}
FROM ({stats.unpivot_sql("areas", _HISTOGRAM_COLUMNS)}) WHERE area <> 'all' GROUP BY ALL
"""

_PRICE_FACTOR_COLUMNS = [
    "total_area",
    "rooms",
    "floor_no",
    "city_centers_nearest",
    "days_exposition",
]

PRICE_CORRELATIONS_SQL = f"""
{LISTING_CTES}
SELECT area, column_name, {stats.correlation("v", "last_price")}
FROM ({stats.unpivot_sql("areas", _PRICE_FACTOR_COLUMNS)}) GROUP BY area, column_name
"""

DATE_CORRELATIONS_SQL = f"""
{LISTING_CTES}
SELECT column_name, {stats.correlation("v", "last_price")}
FROM ({stats.unpivot_sql("typical", ["listed_weekday", "listed_month", "listed_year"])})
GROUP BY column_name
"""
