"""DuckDB SQL reference implementations of the built-in queries, over the same tables.

The statements are intentionally simple and single-node: the tests use them as the specification
for the Spark jobs. A `{{name}}` placeholder expands to the contents of `parts/name.sql`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a query's SQL statement with all placeholders expanded."""
    return expand_template(_SQL_DIR.joinpath(f"{name}.sql").read_text("utf-8"))


def expand_template(sql: str) -> str:
    """Replace each `{{name}}` placeholder in `sql` with its shared SQL fragment."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: "\n" + load_statement(f"parts/{match[1]}"), sql
    )
