"""Game store market report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numeric import or_zero, round_half_even
from tallyworks.operators.aggregates import aggregate
from tallyworks.operators.ranking import get_top_k_per_measure
from tallyworks.operators.reshape import melt
from tallyworks.plans.games import clean_games, current_games
from tallyworks.sources import schemas
from tallyworks.sources.csv_files import read_csv
from tallyworks.sources.stored import publish, publish_all

REGION_SALES_COLUMNS = {"na": "na_sales", "eu": "eu_sales", "jp": "jp_sales"}
TOP_K = 5


def market_report(spark: SparkSession, games_csv: str, output_dir: str) -> DataFrame:
    """Report the best-selling current platforms and genres in each region.

    Publishes ``catalogue``, ``platform_years``, ``genre_sales``, ``rating_sales`` and
    ``top_lists``. Returns ``top_lists``.
    """
    raw_games = read_csv(spark, games_csv, schemas.GAME_TITLES_SCHEMA)
    games = publish(clean_games(raw_games), output_dir, "catalogue")
    current_titles = current_games(games)

    sales_metrics = {"releases": F.count("*"), "mean_sales": F.avg("sales_total")}
    regional_sales = melt(
        current_titles, REGION_SALES_COLUMNS, "region", "sales_total", keep=["rating"]
    )
    outputs = {
        "platform_years": aggregate(
            games, ["platform", "year_of_release"], sales_metrics
        ),
        "genre_sales": aggregate(current_titles, ["genre"], sales_metrics),
        "rating_sales": aggregate(regional_sales, ["rating", "region"], sales_metrics),
        "top_lists": _rank_top_sellers_by_region(current_titles),
    }
    return publish_all(spark, outputs, output_dir)["top_lists"]


def _rank_top_sellers_by_region(games: DataFrame) -> DataFrame:
    unpivoted = melt(
        games,
        ["platform", "genre"],
        "dimension",
        "label",
        list(REGION_SALES_COLUMNS.values()),
    )
    totals = {
        region: round_half_even(F.sum(or_zero(sales_col)), 2)
        for region, sales_col in REGION_SALES_COLUMNS.items()
    }
    top_sellers = get_top_k_per_measure(
        unpivoted, "label", totals, TOP_K, ["dimension"]
    )
    return top_sellers.withColumnsRenamed({"measure": "region", "total": "total_sales"})
