"""Reference implementations of the jobs in plain DuckDB SQL.

The statements live in the ``sql`` directories next to the jobs. They define the expected results for the default
snapshot time and parameters, favoring clarity over scalability. The tests validate the Spark jobs against them.
A statement can include another with ``{{name}}``.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL statements by name, with includes expanded. They require a view for each input table."""
    sql_dirs = [*Path(__file__).parent.glob("*/sql"), *extra_dirs]
    templates = {
        file.stem: file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.glob("*.sql")
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE.sub(
            lambda match: f"(\n{expand_includes(match[1])})", templates[name]
        )

    return {name: expand_includes(name) for name in templates}
