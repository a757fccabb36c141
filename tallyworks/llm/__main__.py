"""Run a corpus query from the command line and publish its result under the query's name."""

import argparse
from collections.abc import Sequence

from tallyworks.llm import queries
from tallyworks.session import build_session
from tallyworks.sources.stored import publish

COMMANDS = {
    query.__name__: query
    for query in (
        queries.quality_scores,
        queries.rule_verdicts,
        queries.target_likeness,
        queries.exact_copies,
        queries.near_copies,
        queries.source_mix,
        queries.shard_places,
        queries.packed_pieces,
        queries.stored_token_ids,
        queries.archived_pages,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, publish its result and show the first rows."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyworks.llm", description=__doc__
    )
    parser.add_argument("query", choices=COMMANDS)
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--output-dir", required=True)
    args = parser.parse_args(argv)
    result = COMMANDS[args.query](
        build_session(f"tallyworks {args.query}"), args.data_dir
    )
    publish(result, args.output_dir, args.query).show(truncate=40)


if __name__ == "__main__":
    main()
