"""Reference SQL specifications for validating query results with DuckDB.

Each ``.sql`` file sits next to the code it specifies. It favours clarity over performance and
queries views named after the raw tables. A ``${name}`` placeholder references the result of
another file.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def names() -> list[str]:
    """Return the sorted names of all specifications."""
    return sorted(_files())


def load_specification(name: str) -> str:
    """Load a specification's SQL with all references recursively inlined."""
    return expand_references(_files()[name].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with that specification as a subquery."""
    template = Template(sql)
    subqueries = {
        name: f"(\n{load_specification(name)})" for name in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
