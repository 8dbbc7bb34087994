"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
import logging
import time
from collections.abc import Sequence

import newsflow
from newsflow.cli import batch, streams
from newsflow.session import build_session

logger = logging.getLogger(newsflow.__name__)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="newsflow", description=newsflow.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*streams.COMMANDS, *batch.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command to completion. Job failures propagate, so the process exits with a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    start_time = time.monotonic()
    args.run(build_session(f"newsflow {args.command}"), args)
    logger.info("%s finished in %.0f s.", args.command, time.monotonic() - start_time)
