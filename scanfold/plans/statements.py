"""Plain-SQL statements of what some jobs return.

Each ``<name>.sql`` file beside the jobs states one result in standard SQL
over the input tables, registered under their table names. They give an
independent statement of a job's result for comparison on small data; the
jobs themselves never run them. ``{{name}}`` inside a statement includes
another statement.
"""

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql`` with its includes expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: statement(m.group(1)), text)


def names() -> list:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
