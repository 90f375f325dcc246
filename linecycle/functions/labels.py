"""Column expressions that map numbers and free text to categorical labels."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from linecycle.functions.columns import ColumnOrName, as_column

Label = Column | str | int | None


def case_when(cases: Iterable[tuple[Column, Label]], default: Label = None) -> Column:
    """Return the label of the first true condition, else ``default``."""
    (condition, label), *remaining_cases = cases
    expr = when(condition, label)
    for condition, label in remaining_cases:
        expr = expr.when(condition, label)
    return expr.otherwise(default)


def recode(
    value: ColumnOrName,
    mapping: Mapping[str | int | None, Label],
    default: Label = None,
) -> Column:
    """Map exact values to labels; a key of ``None`` matches null."""
    value = as_column(value)
    return case_when(
        ((value.eqNullSafe(key), label) for key, label in mapping.items()), default
    )


def label_by_substring(
    text: ColumnOrName, patterns: Mapping[str, Label], default: Label = None
) -> Column:
    """Return the label of the first LIKE pattern found in the text; ``_`` matches any single character."""
    text = as_column(text)
    return case_when(
        ((text.like(f"%{pattern}%"), label) for pattern, label in patterns.items()),
        default,
    )


@dataclass(frozen=True)
class Bins:
    """Labelled bins that cover all numeric values without gaps or overlaps.

    Requires one more label than edges. A value equal to an edge falls in the higher bin, or in the lower bin
    if ``upper_included`` is set.
    """

    edges: Sequence[float]
    labels: Sequence[str | None]
    upper_included: bool = False

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError("bands need rising edges and one label more than edges")

    def of(self, value: ColumnOrName) -> Column:
        """Return the value's bin label, or null if the value is null."""
        value = as_column(value)
        edge_conditions = [
            value <= edge if self.upper_included else value < edge
            for edge in self.edges
        ]
        return case_when(zip([*edge_conditions, value.isNotNull()], self.labels))


def confusion_matrix_cell(predicted: Column, actual: Column) -> Column:
    """Classify a prediction as 'TP', 'FP', 'FN' or 'TN'. A null outcome counts as negative."""
    return case_when(
        [(predicted & actual, "TP"), (predicted, "FP"), (actual, "FN")], "TN"
    )
