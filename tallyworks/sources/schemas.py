"""Schemas of the source tables, as DDL strings."""

FEED_LOG_SCHEMA = """
    event_id bigint, age_segment string, event_name string, item_id bigint, item_topic string,
    item_type string, source_id bigint, source_topic string, source_type string, ts bigint,
    user_id bigint
"""

SITE_VISITS_SCHEMA = """
    uid string, device string, source_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz,
    test_group string
"""

SITE_ORDERS_SCHEMA = """
    transaction_id bigint, uid string, buy_ts timestamp_ntz, revenue double, test_group string
"""

AD_COSTS_SCHEMA = "source_id bigint, dt date, costs double"

CALL_STATS_SCHEMA = """
    user_id bigint, call_date string, direction string, internal boolean, operator_id bigint,
    is_missed_call boolean, calls_count bigint, call_duration bigint, total_call_duration bigint
"""

MOBILE_USERS_SCHEMA = """
    user_id bigint, first_name string, last_name string, age int, reg_date date, churn_date date,
    city string, tariff string
"""

MOBILE_USAGE_SCHEMA = (
    "record_id string, user_id bigint, service string, usage_date date, amount double"
)

GYM_MEMBERS_SCHEMA = """
    member_id bigint, gender int, near_location int, partner int, promo_friends int, phone int,
    contract_period int, group_visits int, age int, avg_additional_charges_total double,
    month_to_end_contract double, lifetime int, avg_class_frequency_total double,
    avg_class_frequency_current_month double, churn int
"""

GAME_TITLES_SCHEMA = """
    row_no bigint, game_name string, platform string, year_of_release int, genre string,
    na_sales double, eu_sales double, jp_sales double, other_sales double, critic_score double,
    user_score string, rating string
"""

FLAT_LISTINGS_SCHEMA = """
    row_no bigint, total_images int, last_price double, total_area double,
    first_day_exposition string, rooms int, ceiling_height double, floors_total int,
    living_area double, floor_no int, is_apartment boolean, kitchen_area double, balcony int,
    locality_name string, airports_nearest double, city_centers_nearest double,
    parks_around3000 int, parks_nearest double, ponds_around3000 int, ponds_nearest double,
    days_exposition int
"""

BORROWERS_SCHEMA = """
    row_no bigint, children int, days_employed double, dob_years int, education string,
    education_id bigint, family_status string, family_status_id bigint, gender string,
    income_type string, debt int, total_income double, purpose string
"""

MUSIC_PLAYS_SCHEMA = """
    user_id string, track_name string, artist_name string, genre_name string, city string,
    play_time string, weekday string
"""

TABLE_SCHEMAS = {
    "feed_log": FEED_LOG_SCHEMA,
    "site_visits": SITE_VISITS_SCHEMA,
    "site_orders": SITE_ORDERS_SCHEMA,
    "ad_costs": AD_COSTS_SCHEMA,
    "call_stats": CALL_STATS_SCHEMA,
    "mobile_users": MOBILE_USERS_SCHEMA,
    "mobile_usage": MOBILE_USAGE_SCHEMA,
    "gym_members": GYM_MEMBERS_SCHEMA,
    "game_titles": GAME_TITLES_SCHEMA,
    "flat_listings": FLAT_LISTINGS_SCHEMA,
    "borrowers": BORROWERS_SCHEMA,
    "music_plays": MUSIC_PLAYS_SCHEMA,
}
