"""CSV reading and writing with lossless round trips.

Files are UTF-8 with a header, and quotes are escaped by doubling. Null is written as an empty field and the empty
string as ``""``. Whitespace, line breaks and microsecond precision are preserved.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from linecycle.functions.columns import Names, as_names
from linecycle.sources.folders import staged

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str,
    sep: str = ",",
    line_end: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on any header or value that doesn't match it.

    Without ``line_end``, both Unix and Windows line endings are accepted. Set ``multiline`` if quoted values may
    contain line breaks; each file is then read by a single task. Otherwise large files are split across tasks, and
    an embedded line break produces a row with missing fields, which fails when all columns are read.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        sep=sep,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=multiline,
        # Empty fields are null regardless of nullValue. A unique sentinel stops "" from also being read as null.
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(as_names(paths), lineSep=line_end).select(*schema.names)


def export_csv(
    rows: DataFrame,
    folder: str,
    name: str,
    sep: str = ",",
    split_by: Names = (),
    check: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Overwrite the export ``<folder>/<name>.csv`` and return a DataFrame that reads it back.

    ``split_by`` partitions the output by those columns, into folders such as ``period=202401``. The previous export
    is left intact if the write fails or ``check`` raises an error on the written rows.
    """
    spark = rows.sparkSession
    path = f"{folder}/{name}.csv"
    split_by = as_names(split_by)
    has_string_columns = any(
        isinstance(field.dataType, StringType) for field in rows.schema
    )
    read_export = partial(
        read_csv,
        spark,
        schema=rows.schema,
        sep=sep,
        line_end="\n",
        multiline=has_string_columns,
    )
    # Without rebalancing, every task would write a small file to every output partition.
    output_df = rows.hint("rebalance", *split_by) if split_by else rows
    with staged(spark, path) as staging_path:
        output_df.write.partitionBy(*split_by).options(
            **_CSV_OPTIONS, sep=sep, lineSep="\n"
        ).csv(staging_path)
        if check:
            check(read_export(staging_path))
    return read_export(path)
