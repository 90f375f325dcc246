"""Reference SQL, stored alongside the jobs, that defines their expected output with default parameters.

The statements use the DuckDB dialect and favour clarity over performance. They document the business rules, and the
tests compare each job with its reference statement. A ``{name}`` placeholder expands to the statement of that name.
"""

import re
from functools import cache
from pathlib import Path

_STATEMENT_REFERENCE_PATTERN = re.compile(r"\{([a-z]\w*)\}")


def load_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining referenced statements as subqueries."""
    sql = statement_files()[name].read_text(encoding="utf-8")
    return _STATEMENT_REFERENCE_PATTERN.sub(
        lambda match: f"(\n{load_sql(match[1])})", sql
    )


@cache
def statement_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
