"""Validate sketch-based estimates and samples against exact results from DuckDB."""

from bisect import bisect_left, bisect_right

from tallyworks.plans import feed, site
from tests.comparison import connect_duckdb


def assert_close_counts(result_df, data_dir, exact_sql):
    """Assert that the estimate in the last column is within 3% (or 1) of the exact count.

    All other columns, including the preceding row count, must match exactly.
    """
    estimates = {tuple(row[:-1]): row[-1] for row in result_df.collect()}
    exact = {
        row[:-1]: row[-1] for row in connect_duckdb(data_dir).sql(exact_sql).fetchall()
    }
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - n_users) <= max(0.03 * n_users, 1)
        for key, n_users in exact.items()
    )


def test_approx_active_users_are_within_tolerance(spark, small_dir):
    exact_sql = """
        SELECT grain, date_trunc(grain, start_ts)::DATE, count(*), count(DISTINCT uid)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM site_visits)
        WHERE uid IS NOT NULL GROUP BY ALL
    """
    assert_close_counts(
        site.active_users_approx(spark, small_dir), small_dir, exact_sql
    )


def test_approx_reach_deduplicates_users_across_days(spark, small_dir):
    exact_sql = """
        SELECT item_topic, event_name, period, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest([epoch_ms(ts)::DATE::VARCHAR, 'all']) AS period FROM feed_log)
        WHERE ts + user_id IS NOT NULL AND item_topic || event_name IS NOT NULL GROUP BY ALL
    """
    assert_close_counts(feed.reach_approx(spark, small_dir), small_dir, exact_sql)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, small_dir):
    exact_sql = """
        SELECT period, list(revenue ORDER BY revenue)
        FROM (
            SELECT DISTINCT *, unnest([strftime(buy_ts, '%Y-%m'), 'all']) AS period FROM site_orders
        )
        GROUP BY period
    """
    revenues = dict(connect_duckdb(small_dir).sql(exact_sql).fetchall())
    rows = site.order_quantiles_approx(spark, small_dir).collect()
    assert len(rows) == len(revenues) * len(site.REVENUE_PERCENTILES)
    for period, pct, n, estimate in rows:
        values = revenues[period]
        tolerance = 0.001 * n + 1
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert n == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= n * pct / 100 <= max_rank + tolerance


def test_orders_sample_returns_ten_distinct_source_rows(spark, small_dir):
    sample = [tuple(row) for row in site.orders_sample(spark, small_dir).collect()]
    assert len(sample) == len(set(sample)) == 10
    assert set(sample) <= set(
        connect_duckdb(small_dir).sql("FROM site_orders").fetchall()
    )
