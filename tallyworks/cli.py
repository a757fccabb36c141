"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException

from tallyworks.jobs import (
    airline,
    books,
    borrowers,
    calls,
    experiment,
    feed,
    games,
    gym,
    listings,
    mobile,
    music,
    queries,
    site,
)
from tallyworks.session import build_session
from tallyworks.sources.csv_files import LINE_BREAK_CHOICES, LINE_BREAKS_SETTING
from tallyworks.streaming.calls import update_operator_totals
from tallyworks.streaming.experiment import update_daily_metrics
from tallyworks.streaming.feed import update_rollups
from tallyworks.streaming.mobile import update_bills
from tallyworks.timerange import TimeRange

# Report missing paths, invalid headers and failed checks with a message instead of a stack trace.
INPUT_ERRORS = (AnalysisException, FileNotFoundError, ValueError)

COMMANDS: dict[str, Callable[..., Any]] = {
    "query": queries.run_query,
    "unit-economics": site.unit_economics_report,
    "merge-first-seen": site.merge_first_seen,
    "idea-priorities": experiment.idea_priorities,
    "experiment-audit": experiment.integrity_audit,
    "experiment-report": experiment.experiment_report,
    "experiment-stream": update_daily_metrics,
    "feed-refresh": feed.refresh_rollups,
    "feed-extract": feed.extract_range,
    "feed-backfill": feed.backfill_late_events,
    "feed-choices": feed.dashboard_choices,
    "feed-dashboard": feed.dashboard_panels,
    "feed-stream": update_rollups,
    "calls-ingest": calls.clean_ingest,
    "calls-scorecard": calls.operator_scorecard,
    "calls-hierarchy": calls.operator_hierarchy,
    "calls-dashboard": calls.dashboard_panels,
    "calls-stream": update_operator_totals,
    "monthly-bills": mobile.monthly_bills,
    "billing-reconciliation": mobile.billing_reconciliation,
    "bills-stream": update_bills,
    "churn-models": gym.churn_model_report,
    "member-segments": gym.cluster_distributions,
    "games-market": games.market_report,
    "listings-import": listings.import_listings,
    "listings-prices": listings.price_report,
    "loan-defaults": borrowers.default_report,
    "music-taste": music.city_taste_report,
    "bookstore": books.bookstore_report,
    "festival-table": airline.festival_table,
    "festival-demand": airline.festival_demand,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result, if any."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    line_breaks = arguments.pop("csv_line_breaks")
    settings = {LINE_BREAKS_SETTING: line_breaks} if line_breaks else {}
    try:
        TimeRange.parse_optional(arguments.get("start"), arguments.get("end"))
    except ValueError as error:
        parser.error(str(error))

    try:
        spark = build_session(f"tallyworks {command}", settings=settings)
        result = COMMANDS[command](spark, **arguments)
    except INPUT_ERRORS as error:
        parser.exit(1, f"tallyworks {command}: {error}\n")
    if result is not None:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving options and help text from each job's signature and docstring."""
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Run an analytics job."
    )
    parser.add_argument(
        "--csv-line-breaks",
        choices=LINE_BREAK_CHOICES,
        help="whether quoted text in CSV files spans lines; stating it saves a scan",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
    return parser


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default}
    if parameter.annotation in (int, float):
        kwargs |= {"type": parameter.annotation}
    elif parameter.annotation is bool:
        kwargs |= {"action": argparse.BooleanOptionalAction}
    elif parameter.annotation in (Sequence[str], Sequence[str] | None):
        kwargs |= {"nargs": "*"}
    elif parameter.annotation == Sequence[bool]:
        kwargs |= {"nargs": "*", "type": _parse_bool}
    return kwargs


def _parse_bool(text: str) -> bool:
    if text not in ("true", "false"):
        raise argparse.ArgumentTypeError(f"expected true or false, not {text!r}")
    return text == "true"
