"""Streaming upserts into plain Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from linecycle.operators.expectations import ExpectationError
from linecycle.operators.joins import semi_join, stack
from linecycle.operators.picks import latest_per_key
from linecycle.sources.folders import create_marker_file, glob_paths
from linecycle.sources.tables import literal_table

_COMMIT_MARKER_PREFIX = "_finished_batch_"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table at ``<out>/<name>`` that exposes the latest row for each key.

    Each micro-batch writes only its changed rows to a slot directory derived from its batch ID, so a batch replayed
    after a restart overwrites its own output. A batch becomes visible once its commit marker is written there.
    Every ``whole_every``-th batch writes a full snapshot, which readers start from. Slots are reused after two
    snapshot intervals to bound storage. Within a slot, rows are hash-partitioned by key into ``buckets`` buckets.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    whole_every: int = 20
    buckets: int = 1

    def upsert(self, df: DataFrame, out: str, batch_id: int) -> None:
        """Insert or replace rows by key. ``df`` must contain at most one row per key."""
        spark = df.sparkSession
        batch_column = {"batch": lit(batch_id)}
        df = df.to(StructType.fromDDL(self.schema))
        if batch_id > 0 and batch_id % self.whole_every == 0:
            df = self._newest(
                stack(
                    self._versions(spark, out, batch_id - 1),
                    df.withColumns(batch_column),
                )
            )
        bucketed_df = df.withColumns({**batch_column, "bucket": self._bucket()})
        writer = bucketed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("batch", "bucket").parquet(self._slot(out, batch_id))
        create_marker_file(
            spark, f"{self._slot(out, batch_id)}/{_COMMIT_MARKER_PREFIX}{batch_id}"
        )

    def read(self, spark: SparkSession, out: str) -> DataFrame:
        """Return the current table contents. Raise ``ExpectationError`` if a required batch is missing."""
        return self._newest(self._versions(spark, out))

    def rows_before(self, batch_id: int, out: str, keys: DataFrame) -> DataFrame:
        """Return the rows for ``keys`` as of the start of ``batch_id``, ignoring earlier attempts at that batch."""
        bucket_ids = [
            bucket for (bucket,) in keys.select(self._bucket()).distinct().collect()
        ]
        versions = self._versions(keys.sparkSession, out, batch_id - 1).filter(
            col("bucket").isin(bucket_ids)
        )
        return self._newest(semi_join(versions, keys, self.key))

    def _versions(
        self, spark: SparkSession, out: str, last_batch_id: int | None = None
    ) -> DataFrame:
        """Read all row versions from the last snapshot through ``last_batch_id`` (default: latest committed batch)."""
        path = f"{out}/{self.name}"
        schema = f"{self.schema}, batch bigint, bucket int"
        markers = glob_paths(spark, f"{path}/slot=*/{_COMMIT_MARKER_PREFIX}*")
        committed_ids = {
            int(marker.rpartition(_COMMIT_MARKER_PREFIX)[2]) for marker in markers
        }
        end_id = (
            max(committed_ids, default=-1) if last_batch_id is None else last_batch_id
        )
        if end_id < 0:
            return literal_table(spark, [], schema)
        required_ids = range(end_id - end_id % self.whole_every, end_id + 1)
        if missing_ids := [
            batch_id for batch_id in required_ids if batch_id not in committed_ids
        ]:
            raise ExpectationError(f"{path} lacks the batches {missing_ids}")
        slot_paths = [self._slot(out, batch_id) for batch_id in required_ids]
        return spark.read.schema(schema).option("basePath", path).parquet(*slot_paths)

    def _newest(self, versions: DataFrame) -> DataFrame:
        columns = StructType.fromDDL(self.schema).names
        value_columns = [name for name in columns if name not in self.key]
        return latest_per_key(versions, self.key, ["batch"], *value_columns).select(
            *columns
        )

    def _slot(self, out: str, batch_id: int) -> str:
        return f"{out}/{self.name}/slot={batch_id % (2 * self.whole_every)}"

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.key), lit(self.buckets))
