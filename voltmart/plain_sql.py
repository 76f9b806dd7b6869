"""Reference implementations of each query in DuckDB SQL, used by the tests to verify the Spark code.

The statements are stored in the ``sql`` folder next to the corresponding code. They reference input
tables by name and can use ``{{package/name}}`` to include another statement as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def expand_includes(statement: str) -> str:
    return re.sub(
        r"\{\{(\w+/\w+)\}\}", lambda match: f"(\n{load(match[1])})", statement
    )


def load(name: str) -> str:
    """Load the SQL statement for ``package/name`` and expand its includes."""
    package, stem = name.split("/")
    return expand_includes(
        (_PACKAGE_DIR / package / "sql" / f"{stem}.sql").read_text(encoding="utf-8")
    )
