"""Ad hoc SQL queries, previews, schema listings and exports for warehouse tables."""

import re
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linecycle.functions.spans import to_period, to_ymd
from linecycle.operators.expectations import require_count
from linecycle.plans import defaults
from linecycle.session import run_concurrently
from linecycle.sources.delimited import export_csv
from linecycle.sources.folders import resolve_output_folder
from linecycle.sources.schemas import TABLES
from linecycle.sources.tables import literal_table
from linecycle.sources.warehouse import Source, Warehouse

# Load completeness check: row counts per warehouse table overall, for the month and for the day.
TABLE_ACTIVITY_SQL = """
WITH dated AS (
    SELECT 'recharge' AS table_name, CAST(ts AS DATE) AS event_day FROM recharge
    UNION ALL SELECT 'package_sale', CAST(ts AS DATE) FROM package_sale
    UNION ALL SELECT 'bill', CAST(bill_ts AS DATE) FROM bill
    UNION ALL SELECT 'port_event', CAST(created AS DATE) FROM port_event
    UNION ALL SELECT 'line_event', CAST(ts AS DATE) FROM line_event
), keyed AS (
    SELECT 'voice_day' AS table_name, ymd FROM voice_day
    UNION ALL SELECT 'data_day', ymd FROM data_day
    UNION ALL SELECT 'model_score', pred_ymd FROM model_score
), placed AS (
    SELECT table_name, year(event_day) * 100 + month(event_day) = :period AS in_month, event_day = :day AS on_day
    FROM dated
    UNION ALL SELECT table_name, floor(ymd / 100) = :period, ymd = :ymd FROM keyed
    UNION ALL SELECT 'subscriber_month', period = :period, false FROM subscriber_month
    UNION ALL SELECT 'balance_expiry', period = :period, false FROM balance_expiry
    UNION ALL SELECT 'dealer', false, false FROM dealer
    UNION ALL SELECT 'offer_catalog', false, false FROM offer_catalog
)
SELECT table_name,
       count(*) AS total,
       count(*) FILTER (WHERE in_month) AS in_month,
       count(*) FILTER (WHERE on_day) AS on_day
FROM placed
GROUP BY table_name
"""

_DESCRIBE_PATTERN = re.compile(
    r"(?:DESC(?:RIBE)?(?:\s+TABLE)?|SHOW\s+COLUMNS\s+(?:FROM|IN))\s+(\w+)\s*",
    re.IGNORECASE,
)


def adhoc_sql_extract(
    spark: SparkSession,
    source: Source,
    sql: str | None = None,
    day: date = defaults.RUN_DAY,
    period: int | None = None,
) -> DataFrame:
    """Run a Spark SQL query against the warehouse; without ``sql``, count each table's rows for the day and month.

    Table names are scoped to the query, so the session's views are unaffected. The query may use the parameters
    ``:day`` (a date), ``:ymd`` and ``:period``, which defaults to the month of ``day``. Spark binds them, so they
    need no quoting. ``DESCRIBE <table>`` and ``SHOW COLUMNS FROM <table>`` list a table's columns.
    """
    warehouse = Warehouse(spark, source)
    query = (sql or TABLE_ACTIVITY_SQL).strip().removesuffix(";")
    if describe_match := _DESCRIBE_PATTERN.fullmatch(query):
        return table_columns(spark, warehouse.tables, describe_match[1].lower())
    tables = {
        name: warehouse.table(name)
        for name in TABLES
        if re.search(rf"\b{name}\b", query, re.IGNORECASE)
    }
    if tables:
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        escaped_query = query.replace("{", "{{").replace("}", "}}")
        query = f"WITH {ctes} (\n{escaped_query}\n)"
    return spark.sql(
        query,
        args={"day": day, "ymd": to_ymd(day), "period": period or to_period(day)},
        **tables,
    )


def preview_table(
    spark: SparkSession, source: Source, table: str, rows: int = 10
) -> DataFrame:
    """Return up to ``rows`` rows from a table, in no guaranteed order."""
    return Warehouse(spark, source).table(table).limit(rows)


def table_columns(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """List the columns of a table with their types."""
    return literal_table(
        spark, Warehouse(spark, source).table(table).dtypes, "name string, type string"
    )


def warehouse_columns(
    spark: SparkSession, source: Source, tables: Sequence[str] = tuple(TABLES)
) -> DataFrame:
    """List the stored column names and ordinal positions of the given tables, or of all tables by default.

    Only file schemas are read. The result includes columns of empty tables and columns that no job uses.
    """
    table_names = list(dict.fromkeys(tables))
    raw_tables = run_concurrently(
        spark, Warehouse(spark, source).as_stored, table_names
    )
    columns = [
        (name, column, position)
        for name, df in zip(table_names, raw_tables)
        for position, column in enumerate(df.columns, 1)
    ]
    return literal_table(
        spark, columns, "table_name string, column_name string, position int"
    )


def table_csv_export(
    spark: SparkSession,
    source: Source,
    table: str = "line_event",
    sep: str = ";",
    out: str | None = None,
) -> DataFrame:
    """Export a full table as delimited text, overwriting any previous export, and return the exported data."""
    df = Warehouse(spark, source).table(table)
    check_row_count = partial(
        require_count, expected=df.count(), what=f"export of {table}"
    )
    return export_csv(
        df, resolve_output_folder(spark, out), table, sep, check=check_row_count
    )
