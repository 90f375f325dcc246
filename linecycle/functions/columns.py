"""Column argument types and conversions shared by all functions and operators."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str
Names = str | Sequence[str]


def as_column(value: ColumnOrName) -> Column:
    """Convert to a Column. Strings are treated as column names, never as literals."""
    return col(value) if isinstance(value, str) else value


def as_names(names: Names) -> list[str]:
    """Convert a single name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)
