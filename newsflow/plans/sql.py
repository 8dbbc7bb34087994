"""Independent reference implementations of the queries in DuckDB SQL."""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def list_statement_names() -> list[str]:
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load and expand ``<name>.sql``. The statement expects views named after the input tables."""
    return expand_subqueries(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    template = Template(sql)
    return template.safe_substitute(
        {name: f"(\n{load_statement(name)})" for name in template.get_identifiers()}
    )
