"""Video game sales analysis: active platforms and sales drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.core import all_not_null
from tallyworks.functions.numeric import parse_plain_decimal, round_half_even, row_sum
from tallyworks.operators import catalog
from tallyworks.operators.aggregates import aggregate
from tallyworks.operators.correlation import (
    compute_correlation_matrix,
    fit_linear_trend,
)
from tallyworks.operators.filters import drop_all_zero
from tallyworks.operators.quantiles import compute_box_stats
from tallyworks.operators.reshape import melt
from tallyworks.operators.significance import t_test
from tallyworks.sources.tables import load_table

SALES_COLUMNS = ("na_sales", "eu_sales", "jp_sales", "other_sales")

# The analysis covers platforms active in CURRENT_YEAR and their releases in the lookback window.
CURRENT_YEAR = 2016
LOOKBACK_YEARS = 8

# For each column, the pair of values whose user scores are compared.
SCORE_COMPARISONS = {"platform": ("Orbo Max", "Deskra"), "genre": ("Action", "Sports")}


def clean_games(raw_games: DataFrame) -> DataFrame:
    """Drop releases with null identifiers or all-zero sales, parse user scores and sum sales."""
    valid_games = raw_games.filter(
        all_not_null(["game_name", "platform", "year_of_release"])
    )
    return drop_all_zero(valid_games, SALES_COLUMNS).withColumns(
        {
            "user_score": parse_plain_decimal("user_score"),
            "sales_total": row_sum(SALES_COLUMNS),
        }
    )


def current_games(games: DataFrame) -> DataFrame:
    """Filter to recent releases on platforms with a release in ``CURRENT_YEAR``."""
    return catalog.filter_active_catalog(
        games,
        "platform",
        "year_of_release",
        current=CURRENT_YEAR,
        lookback=LOOKBACK_YEARS,
    )


def platform_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's lifespan (years from first to last release) and the overall mean."""
    lifespans = catalog.compute_entity_lifespans(
        _load_clean_games(spark, data_dir), "platform", "year_of_release"
    )
    return lifespans.withColumnsRenamed(
        {"n_rows": "releases", "first_period": "first_year", "last_period": "last_year"}
    )


def active_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return releases on active platforms within one mean platform lifespan of the latest year."""
    return catalog.filter_active_catalog(
        _load_clean_games(spark, data_dir), "platform", "year_of_release"
    ).select(
        "row_no",
        "game_name",
        "platform",
        "year_of_release",
        "genre",
        "sales_total",
        "critic_score",
        "user_score",
    )


def sales_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of per-game sales for each current platform."""
    games = current_games(_load_clean_games(spark, data_dir))
    box_stats = compute_box_stats(
        games, round_half_even("sales_total", 2), ["platform"]
    )
    return box_stats.withColumnRenamed("n", "games")


def genre_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the game count and mean sales for each genre on each current platform."""
    agg_exprs = {"games": F.count("*"), "mean_sales": F.avg("sales_total")}
    return aggregate(
        current_games(_load_clean_games(spark, data_dir)),
        ["platform", "genre"],
        agg_exprs,
    )


def score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate linear regressions of sales on critic and user scores per current platform."""
    scores = melt(
        current_games(_load_clean_games(spark, data_dir)),
        {"critic": "critic_score", "user": "user_score"},
        "score",
        "points",
        keep=["platform", "sales_total"],
    )
    return fit_linear_trend(
        scores, "points", "sales_total", ["platform", "score"], y_decimals=2
    )


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of sales, critic scores and user scores for current games."""
    games = current_games(_load_clean_games(spark, data_dir))
    return compute_correlation_matrix(
        games, ["sales_total", "critic_score", "user_score"]
    )


def score_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run t-tests comparing mean user scores between two platforms and between two genres."""
    comparisons = {
        column: (F.col(column) == a, F.col(column) == b)
        for column, (a, b) in SCORE_COMPARISONS.items()
    }
    return t_test(
        current_games(_load_clean_games(spark, data_dir)), "user_score", comparisons
    )


def _load_clean_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_games(load_table(spark, data_dir, "game_titles"))
