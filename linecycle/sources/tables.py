"""Parquet tables published by jobs. All writes are idempotent, so reruns don't duplicate rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linecycle.sources.folders import exists, staged


def replace_table(
    rows: DataFrame,
    folder: str,
    name: str,
    check: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Overwrite the table ``<folder>/<name>`` and return a DataFrame that reads it back.

    The previous table is left intact if the write fails or ``check`` raises an error on the written rows.
    """
    path = f"{folder}/{name}"
    reader = rows.sparkSession.read.schema(rows.schema)
    with staged(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)
        if check:
            check(reader.parquet(staging_path))
    return reader.parquet(path)


@dataclass(frozen=True)
class PartitionedTable:
    """An incrementally loaded table at ``<folder>/<name>``, partitioned by day or month."""

    name: str
    schema: str
    stored_by: tuple[str, ...]

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist yet."""
        path = f"{folder}/{self.name}"
        schema = StructType.fromDDL(self.schema)
        if not exists(spark, path):
            return literal_table(spark, [], self.schema)
        return spark.read.schema(schema).parquet(path).select(*schema.names)

    def replace_partitions(self, rows: DataFrame, folder: str) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Spark commits the new files only after all are written, so a run that fails before then changes nothing.
        """
        # Rebalance so that small partitions get a single file and large ones are split across tasks.
        rebalanced_df = rows.to(StructType.fromDDL(self.schema)).hint(
            "rebalance", *self.stored_by
        )
        writer = rebalanced_df.write.mode("overwrite").partitionBy(*self.stored_by)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            f"{folder}/{self.name}"
        )

    def read_partition(
        self, spark: SparkSession, folder: str, **partition_spec: int | str
    ) -> DataFrame:
        """Read the partition identified by ``partition_spec``."""
        df = self.read(spark, folder)
        for column, value in partition_spec.items():
            df = df.where(col(column) == value)
        return df

    def replace_partition(
        self, rows: DataFrame, folder: str, **partition_spec: int | str
    ) -> None:
        """Overwrite the partition identified by ``partition_spec``, truncating it if ``rows`` is empty.

        ``rows`` is evaluated twice, so it should be backed by files.
        """
        if rows.isEmpty():
            empty_df = rows.to(StructType.fromDDL(self.schema)).drop(*self.stored_by)
            empty_df.write.mode("overwrite").parquet(
                self._partition_path(folder, partition_spec)
            )
        else:
            self.replace_partitions(rows, folder)

    def has_partition(
        self, spark: SparkSession, folder: str, **partition_spec: int | str
    ) -> bool:
        """Return whether the partition exists, even if it is empty."""
        return exists(spark, self._partition_path(folder, partition_spec))

    def _partition_path(self, folder: str, partition_spec: dict[str, int | str]) -> str:
        return "/".join(
            [
                folder,
                self.name,
                *[f"{column}={partition_spec[column]}" for column in self.stored_by],
            ]
        )


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, so reading it starts no tasks or Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
