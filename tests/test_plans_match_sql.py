"""Check that each SQL-expressible query matches its reference SQL and has a scalable plan."""

import pytest

from tallyworks.plans import (
    borrowers,
    borrowers_sql,
    calls,
    calls_sql,
    column_types,
    column_types_sql,
    experiment,
    experiment_sql,
    feed,
    feed_sql,
    games,
    games_sql,
    gym,
    gym_sql,
    listings,
    listings_sql,
    mobile,
    mobile_sql,
    music,
    music_sql,
    site,
    site_sql,
)
from tests.awkward_tables import TABLE_CONSTRAINTS, write_edge_case_copy
from tests.comparison import assert_matches_sql, get_physical_plan

QUERY_SQL_PAIRS = [
    (site.active_users, site_sql.ACTIVE_USERS_SQL),
    (site.sessions_per_user, site_sql.SESSIONS_PER_USER_SQL),
    (site.session_length, site_sql.SESSION_LENGTH_SQL),
    (site.session_length_histogram, site_sql.SESSION_LENGTH_HISTOGRAM_SQL),
    (site.cohort_retention, site_sql.COHORT_RETENTION_SQL),
    (site.cohort_orders, site_sql.COHORT_ORDERS_SQL),
    (site.ltv_matrix, site_sql.LTV_MATRIX_SQL),
    (site.time_to_first_purchase, site_sql.TIME_TO_FIRST_PURCHASE_SQL),
    (site.time_to_first_purchase_by_age, site_sql.TIME_TO_FIRST_PURCHASE_BY_AGE_SQL),
    (site.marketing_spend, site_sql.MARKETING_SPEND_SQL),
    (site.cac_by_cohort, site_sql.CAC_BY_COHORT_SQL),
    (site.payback_curve, site_sql.PAYBACK_CURVE_SQL),
    (site.source_economics, site_sql.SOURCE_ECONOMICS_SQL),
    (site.source_all_visits, site_sql.SOURCE_ALL_VISITS_SQL),
    (site.segment_trend, site_sql.SEGMENT_TREND_SQL),
    (site.segment_trend_all_visits, site_sql.SEGMENT_TREND_ALL_VISITS_SQL),
    (experiment.cumulative_metrics, experiment_sql.CUMULATIVE_METRICS),
    (experiment.lift_series, experiment_sql.LIFT_SERIES),
    (experiment.daily_report, experiment_sql.DAILY_REPORT),
    (experiment.user_sample, experiment_sql.USER_SAMPLE),
    (experiment.order_percentiles, experiment_sql.ORDER_PERCENTILES),
    (experiment.abnormal_users, experiment_sql.ABNORMAL_USERS),
    (experiment.sample_summary, experiment_sql.SAMPLE_SUMMARY),
    (experiment.funnel_z_test, experiment_sql.FUNNEL_Z_TEST),
    (feed.visits_rollup, feed_sql.VISITS_ROLLUP),
    (feed.engagement_rollup, feed_sql.ENGAGEMENT_ROLLUP),
    (feed.product_funnel, feed_sql.PRODUCT_FUNNEL),
    (feed.funnel_z_tests, feed_sql.FUNNEL_Z_TESTS),
    (feed.late_arrivals, feed_sql.LATE_ARRIVALS),
    (feed.range_append, feed_sql.APPENDED_RANGES),
    (feed.refresh_rollups, feed_sql.REFRESHED_ROLLUPS),
    (feed.dashboard_panels, feed_sql.DASHBOARD_PANELS),
    (feed.dashboard_choices, feed_sql.DASHBOARD_CHOICES),
    (feed.late_backfill, feed_sql.BACKFILL_CHANGES),
    (calls.duplicate_report, calls_sql.DUPLICATE_REPORT),
    (calls.indicator_box_stats, calls_sql.INDICATOR_BOX_STATS),
    (calls.penalty_z_tests, calls_sql.PENALTY_Z_TESTS),
    (calls.operator_features, calls_sql.OPERATOR_FEATURES),
    (calls.feature_correlations, calls_sql.FEATURE_CORRELATIONS),
    (mobile.usage_meter, mobile_sql.USAGE_METER_SQL),
    (mobile.tariff_stats, mobile_sql.TARIFF_STATS_SQL),
    (mobile.usage_histograms, mobile_sql.USAGE_HISTOGRAMS_SQL),
    (mobile.amount_histograms, mobile_sql.AMOUNT_HISTOGRAMS_SQL),
    (mobile.revenue_t_tests, mobile_sql.REVENUE_T_TESTS_SQL),
    (mobile.revenue_normal_probability, mobile_sql.REVENUE_NORMAL_PROBABILITY_SQL),
    (gym.numeric_summary, gym_sql.NUMERIC_SUMMARY),
    (gym.churn_profile, gym_sql.CHURN_PROFILE),
    (gym.churn_rates, gym_sql.CHURN_RATES),
    (gym.feature_histograms, gym_sql.FEATURE_HISTOGRAMS),
    (gym.correlation_matrix, gym_sql.CORRELATION_MATRIX),
    (games.platform_lifespans, games_sql.PLATFORM_LIFESPANS),
    (games.active_catalog, games_sql.ACTIVE_CATALOG),
    (games.sales_box_stats, games_sql.SALES_BOX_STATS),
    (games.genre_sales, games_sql.GENRE_SALES),
    (games.score_regression, games_sql.SCORE_REGRESSION),
    (games.score_correlations, games_sql.SCORE_CORRELATIONS),
    (games.score_t_tests, games_sql.SCORE_T_TESTS),
    (listings.enrich, listings_sql.ENRICHED),
    (listings.column_profile, listings_sql.COLUMN_PROFILE),
    (listings.rule_violations, listings_sql.RULE_VIOLATIONS),
    (listings.histograms, listings_sql.HISTOGRAMS),
    (listings.time_on_offer, listings_sql.TIME_ON_OFFER),
    (listings.top_localities, listings_sql.TOP_LOCALITIES_SQL),
    (listings.price_extremes, listings_sql.PRICE_EXTREMES_SQL),
    (listings.distance_profile, listings_sql.DISTANCE_PROFILE_SQL),
    (listings.centre_comparison, listings_sql.CENTRE_COMPARISON_SQL),
    (listings.price_correlations, listings_sql.PRICE_CORRELATIONS_SQL),
    (listings.date_correlations, listings_sql.DATE_CORRELATIONS_SQL),
    (column_types.castability_report, column_types_sql.CASTABILITY_REPORT),
    (column_types.time_column_profile, column_types_sql.TIME_COLUMN_PROFILE),
    (borrowers.repair, borrowers_sql.REPAIRED),
    (borrowers.rule_violations, borrowers_sql.RULE_VIOLATIONS),
    (borrowers.value_counts, borrowers_sql.VALUE_COUNTS),
    (borrowers.purpose_lemmas, borrowers_sql.PURPOSE_LEMMAS),
    (borrowers.purpose_vocabulary, borrowers_sql.PURPOSE_VOCABULARY),
    (music.text_profile, music_sql.TEXT_PROFILE_SQL),
    (music.city_weekday_crosstab, music_sql.CITY_WEEKDAY_CROSSTAB_SQL),
    (music.live_and_remix_plays, music_sql.LIVE_AND_REMIX_PLAYS_SQL),
]
QUERY_NAMES = [
    f"{query.__module__.rsplit('.', 1)[-1]}.{query.__name__}"
    for query, _ in QUERY_SQL_PAIRS
]
NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "percentile(",
)


@pytest.fixture(scope="module")
def awkward_dir(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for table_name, (key, non_null_columns) in TABLE_CONSTRAINTS.items():
        write_edge_case_copy(small_dir, data_dir, table_name, key, non_null_columns)
    return str(data_dir)


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_PAIRS, ids=QUERY_NAMES)
def test_matches_sql_with_scalable_plan(spark, tiny_dir, saved_plans, query, sql):
    result = query(spark, tiny_dir)
    assert_matches_sql(result, sql, tiny_dir)
    plans = "".join([*saved_plans, get_physical_plan(result)])
    assert not [operator for operator in NON_SCALABLE_OPERATORS if operator in plans]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_PAIRS, ids=QUERY_NAMES)
def test_large_data_code_paths_match_sql_on_edge_cases(
    spark, awkward_dir, as_if_large, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
