"""Parsers for string identifiers from upstream systems. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, rtrim, substr, when

from linecycle.functions.columns import ColumnOrName, as_column
from linecycle.functions.numbers import flag


def extract_national_number(text: ColumnOrName, prefix_length: int = 2) -> Column:
    """Extract the phone number after the country prefix. Return null unless it consists solely of 1 to 18 digits."""
    digits = substr(as_column(text), lit(prefix_length + 1))
    return when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("long"))


def repair_id(text: ColumnOrName) -> Column:
    """Parse an id from a spreadsheet cell with one extra trailing character, such as ``123.0`` or ``123'``.

    The rest of the cell must be up to 15 digits and an optional fractional part, which is rounded half to
    even. The fractional part is compared as a string, so the result is exact at any length.
    """
    pattern = r"(?s)\A([0-9]{1,15})(?:\.([0-9]*))?.\z"
    integer_part = regexp_extract(text, pattern, 1).try_cast("long")
    fraction = rtrim(regexp_extract(text, pattern, 2), lit("0"))
    return integer_part + flag(
        (fraction > "5") | ((fraction == "5") & (integer_part % 2 == 1))
    )
