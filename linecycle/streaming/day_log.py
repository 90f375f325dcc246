"""A Parquet log of a stream's rows, partitioned by day so that a micro-batch reads only the days it needs."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from linecycle.sources.folders import glob_paths
from linecycle.sources.tables import literal_table

# Spark settings for the session that appends to a log.
APPEND_SETTINGS = {
    # A small batch can span hundreds of days, whose files a single task would otherwise write sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


@dataclass(frozen=True)
class DailyAppendLog:
    """A table at ``<out>/<name>`` with the columns in ``schema`` plus an integer ``day`` column.

    It is partitioned by day and batch ID, so a batch replayed after a restart overwrites its own output.
    """

    name: str
    schema: str

    def append(self, batch_df: DataFrame, out: str, batch_id: int) -> set[int]:
        """Write a batch and return its distinct days in a single pass. The set is small: one entry per calendar day."""
        # Rebalance so that small days get a single file and large ones are split across tasks, without sampling.
        observation = Observation()
        rebalanced_df = batch_df.hint("rebalance", "day").observe(
            observation, collect_set("day").alias("days")
        )
        writer = (
            rebalanced_df.withColumn("batch", lit(batch_id))
            .write.mode("overwrite")
            .partitionBy("day", "batch")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(f"{out}/{self.name}")
        return set(observation.get["days"])

    def rows_before(
        self, spark: SparkSession, out: str, batch_id: int, days: Collection[int]
    ) -> DataFrame:
        """Read the rows that earlier batches wrote for the given days, without listing files in other partitions."""
        path = f"{out}/{self.name}"
        schema = f"{self.schema}, day int"
        partition_paths = self._folders(spark, out, days) if batch_id > 0 else []
        if not partition_paths:
            return literal_table(spark, [], schema)
        log_df = (
            spark.read.schema(f"{schema}, batch bigint")
            .option("basePath", path)
            .parquet(*partition_paths)
        )
        return log_df.filter(col("batch") < batch_id).drop("batch")

    def stored_days(
        self, spark: SparkSession, out: str, days: Collection[int]
    ) -> set[int]:
        """Return the subset of ``days`` that have a partition, without reading any files."""
        return {
            int(path.rpartition("=")[2]) for path in self._folders(spark, out, days)
        }

    def _folders(
        self, spark: SparkSession, out: str, days: Collection[int]
    ) -> list[str]:
        return (
            glob_paths(spark, f"{out}/{self.name}/day={{{','.join(map(str, days))}}}")
            if days
            else []
        )
