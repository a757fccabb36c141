"""Airline demand analysis: arrivals by city, fleet usage and the effect of festivals on sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.temporal import to_calendar_date, period_start
from tallyworks.operators.aggregates import aggregate, with_share
from tallyworks.operators.ranking import build_descending_order, get_top_k
from tallyworks.operators.significance import t_test
from tallyworks.workspace import materialize


def aggregate_city_arrivals(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute total and mean daily arrivals per ``city``, using the date of ``arrival_time``.

    Flights are pre-aggregated by ``airport`` and date so that hub airports don't skew the join.
    """
    flights_with_day = flights.withColumn("day", to_calendar_date("arrival_time"))
    airport_daily = aggregate(
        flights_with_day, ["airport", "day"], {"flights": F.count("*")}
    )
    total_agg = {"flights": F.sum("flights")}
    city_daily = aggregate(
        airport_daily.join(airports, "airport"), ["city", "day"], total_agg
    )
    return aggregate(
        city_daily, ["city"], total_agg | {"average_flights": F.avg("flights")}
    )


def get_top_cities(flights: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` cities by mean daily arrivals."""
    return get_top_k(
        aggregate_city_arrivals(flights, airports),
        build_descending_order("average_flights", "city"),
        k,
    )


def count_flights_by_model(flights: DataFrame, fleet: DataFrame) -> DataFrame:
    """Count flights per aircraft ``model`` in ``fleet`` and add each model's share of the total."""
    aircraft_counts = aggregate(flights, ["aircraft"], {"flights": F.count("*")}).join(
        fleet, "aircraft"
    )
    model_counts = materialize(
        aggregate(aircraft_counts, ["model"], {"flights": F.sum("flights")})
    )
    return with_share(model_counts, "flights")


def count_weekly_tickets(tickets: DataFrame, festivals: DataFrame) -> DataFrame:
    """Count tickets per ``sold_at`` week (starting Monday), with that week's festival, if any.

    ``festivals`` needs ``festival_name`` and ``festival_date``. Weeks without tickets are omitted.
    """
    weekly_tickets = aggregate(
        tickets.withColumn("week_start", period_start("sold_at", "week")),
        ["week_start"],
        {"ticket_amount": F.count("*")},
    )
    weekly_festivals = aggregate(
        festivals.withColumn("week_start", period_start("festival_date", "week")),
        ["week_start"],
        {"festival_name": F.min("festival_name")},
    )
    return weekly_tickets.join(weekly_festivals, "week_start", "left")


def run_festival_t_test(weekly_tickets: DataFrame) -> DataFrame:
    """Run a t-test of ticket sales in non-festival weeks (sample a) vs. festival weeks (b)."""
    has_festival = F.col("festival_name").isNotNull()
    return t_test(
        weekly_tickets, "ticket_amount", {"weeks": (~has_festival, has_festival)}
    ).drop("comparison")
