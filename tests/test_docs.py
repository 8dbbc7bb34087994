"""Tests that the documentation lists every query and command."""

import re
from pathlib import Path

from newsflow.cli import batch, streams
from newsflow.plans.catalog import get_all_queries

REPO_ROOT = Path(__file__).parent.parent


def test_every_query_is_documented():
    documented_queries = re.findall(
        r"^\| `(\w+)`",
        (REPO_ROOT / "docs/queries.md").read_text(encoding="utf-8"),
        re.MULTILINE,
    )
    assert documented_queries == list(get_all_queries())


def test_every_command_is_documented():
    readme = (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    names = {
        re.sub("^stream-.*", "stream-…", command.name)
        for command in (*streams.COMMANDS, *batch.COMMANDS)
    }
    assert {name for name in names if f"`{name}`" not in readme} == set()
