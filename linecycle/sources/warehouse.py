"""Access to the warehouse tables, with the filters and lookups common to most jobs."""

import operator
import os
from collections import ChainMap
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from linecycle.functions.spans import DateRange
from linecycle.operators.expectations import require_schema
from linecycle.session import run_concurrently
from linecycle.sources.folders import materialize
from linecycle.sources.schemas import (
    EVENT_PERIOD,
    EVENT_TIME_COLUMNS,
    EVENT_YMD,
    TABLES,
)

Source = str | os.PathLike | Mapping[str, DataFrame]
"""A folder with one ``<table>.parquet`` file or directory per table, or DataFrames by table name."""


class ParquetFolder(dict[str, DataFrame]):
    """The tables in a folder. Each is loaded lazily with its declared schema, and its files are listed only once."""

    def __init__(self, spark: SparkSession, folder: str | os.PathLike) -> None:
        super().__init__()
        self._spark = spark
        self._folder = os.fspath(folder)

    def __missing__(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(TABLES[name])
        df = self._spark.read.schema(schema).parquet(self._path(name))
        # Spark moves partition columns to the end and appends any that aren't in the declared schema.
        partition_columns = [
            column for column in (EVENT_PERIOD, EVENT_YMD) if column in df.columns
        ]
        return self.setdefault(name, df.select(*schema.names, *partition_columns))

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self._spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"


class Warehouse:
    """Access to the tables of one source. A job passes ``tables`` as the source of the jobs it depends on."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self.tables = (
            source if isinstance(source, Mapping) else ParquetFolder(spark, source)
        )

    def table(
        self, name: str, during: DateRange | Sequence[DateRange] = ()
    ) -> DataFrame:
        """Return a table, optionally filtered to the events within the date ranges in ``during``.

        Partition pruning applies if the table is partitioned by event month or day.
        """
        _validate_table_name(name)
        df, date_ranges = self.tables[name], (
            [during] if isinstance(during, DateRange) else during
        )
        if date_ranges:
            predicates = {
                EVENT_TIME_COLUMNS[name]: DateRange.contain,
                EVENT_PERIOD: DateRange.touch_period,
                EVENT_YMD: DateRange.contain_key,
            }
            for column in [column for column in predicates if column in df.columns]:
                df = df.filter(
                    reduce(
                        operator.or_,
                        [
                            predicates[column](date_range, column)
                            for date_range in date_ranges
                        ],
                    )
                )
        return df.drop(EVENT_PERIOD, EVENT_YMD) if name in EVENT_TIME_COLUMNS else df

    def as_stored(self, name: str) -> DataFrame:
        """Return a table with its source schema, which may differ from the declared one."""
        _validate_table_name(name)
        return (
            self.tables.as_stored(name)
            if isinstance(self.tables, ParquetFolder)
            else self.tables[name]
        )

    def narrowed(self, **subsets: DataFrame) -> "Warehouse":
        """Return a warehouse with some tables replaced by materialized subsets, so a job's steps share one scan."""
        materialized_dfs = run_concurrently(self.spark, materialize, subsets.values())
        return Warehouse(
            self.spark, ChainMap(dict(zip(subsets, materialized_dfs)), self.tables)
        )

    def check_schemas(self, *names: str) -> None:
        """Validate that the source tables have every declared column with its declared type.

        Reading with a declared schema would silently fill a dropped or renamed column with nulls.
        """
        run_concurrently(
            self.spark,
            lambda name: require_schema(self.as_stored(name), TABLES[name], name),
            names,
        )

    def movements(
        self,
        service: str | None = None,
        period: int | None = None,
        *,
        of_type: str | None = None,
    ) -> DataFrame:
        """Return ``subscriber_month``, optionally filtered by service, month and movement type."""
        df = self.table("subscriber_month")
        for column, value in {
            "service": service,
            "period": period,
            "movement_type": of_type,
        }.items():
            if value is not None:
                df = df.filter(col(column) == value)
        return df

    def of_service(
        self, name: str, service: str, during: DateRange | Sequence[DateRange] = ()
    ) -> DataFrame:
        """Return top-ups, package sales or traffic rows filtered by service."""
        return self.table(name, during).filter(col("service") == service)

    def scores(self, model: str) -> DataFrame:
        """Return the predictions of the given model."""
        return self.table("model_score").filter(col("model") == model)

    def events(
        self, *kinds: str, during: DateRange | Sequence[DateRange] = ()
    ) -> DataFrame:
        """Return customer care and marketing log entries of the given kinds."""
        return self.table("line_event", during).filter(col("kind").isin(*kinds))

    def with_dealer(self, df: DataFrame, *columns: str) -> DataFrame:
        """Left join the given dealer columns; they are null where ``dealer_key`` has no match."""
        return df.join(
            self.table("dealer").select("dealer_key", *columns), "dealer_key", "left"
        )

    def with_plan(self, df: DataFrame) -> DataFrame:
        """Left join ``plan_name``, ``commercial_type``, ``plan_price`` and ``plan_code``, null if unmatched."""
        plans_df = self.table("offer_catalog").select(
            col("offer_key").alias("plan_key"),
            col("name").alias("plan_name"),
            "commercial_type",
            col("price").alias("plan_price"),
            col("code").alias("plan_code"),
        )
        return df.join(plans_df, "plan_key", "left")


def _validate_table_name(name: str) -> None:
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}; the warehouse has {', '.join(TABLES)}")
