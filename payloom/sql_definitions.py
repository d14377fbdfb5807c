"""DuckDB reference queries that define each job's expected output independently of Spark. Tests compare the results.

Each query is a ``.sql`` file next to its job. A ``${name}`` placeholder refers to the result of ``name.sql``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def sql_definition(name: str) -> str:
    """Load ``name.sql`` and expand it into a self-contained query over the input tables."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return expand_definitions(path.read_text(encoding="utf-8"))


def expand_definitions(statement: str) -> str:
    """Replace each ``${name}`` placeholder in ``statement`` with its definition as a subquery."""
    template = Template(statement)
    return template.safe_substitute(
        {name: f"(\n{sql_definition(name)})" for name in template.get_identifiers()}
    )
