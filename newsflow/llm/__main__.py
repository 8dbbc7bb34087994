"""Run a predefined corpus query on a data folder, and show or write the result."""

import argparse
from collections.abc import Sequence

from newsflow.cli.options import add_optional_target, write_or_show
from newsflow.llm import queries
from newsflow.session import build_session

_QUERIES = (
    queries.substring_dedup,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.page_languages,
    queries.token_counts,
    queries.piece_round_trip,
    queries.chat_examples,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = argparse.ArgumentParser(prog="python -m newsflow.llm", description=__doc__)
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data",
        metavar="PATH",
        required=True,
        help="folder with the input tables as <name>.parquet",
    )
    add_optional_target(parser)
    args = parser.parse_args(argv)
    write_or_show(
        queries_by_name[args.name](build_session(f"newsflow {args.name}"), args.data),
        args,
    )


if __name__ == "__main__":
    main()
