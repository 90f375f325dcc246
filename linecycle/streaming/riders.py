"""Detect riders (repeatedly ported phone numbers) in the port event stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from linecycle.operators.joins import stack
from linecycle.operators.picks import top_n_per_key
from linecycle.plans.ports.register import RIDER_MIN_PORTS
from linecycle.streaming.live_table import UpsertTable
from linecycle.streaming.plumbing import start
from linecycle.vocabulary import MSISDN

RIDER_ALERTS = UpsertTable(
    "rider_alerts",
    "msisdn bigint, ports bigint, rider_since timestamp_ntz, last_port timestamp_ntz, last_holder string",
    key=(MSISDN,),
)

# Running summary for every ported number, including non-riders. Row size is bounded regardless of port count.
PORTED_NUMBERS = UpsertTable(
    "ported_numbers",
    """msisdn bigint, ports bigint, earliest array<timestamp_ntz>,
    last struct<created: timestamp_ntz, port_id: bigint, holder: string>""",
    key=(MSISDN,),
    buckets=64,
)


def keep_rider_alerts(
    port_event: DataFrame,
    out: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain ``RIDER_ALERTS``: numbers with at least three timestamped ports, and the time of their third port.

    Ports are deduplicated across batches, and a late port may move ``rider_since`` earlier. There is no watermark,
    so every port ID stays in the state store, where it is looked up by key. Each batch reads only the
    ``PORTED_NUMBERS`` buckets that its numbers hash to.
    """

    def process_batch(ports: DataFrame, batch_id: int) -> None:
        existing_summaries = PORTED_NUMBERS.rows_before(
            batch_id, out, keys=ports.persist()
        )
        summaries = _merge_port_summaries(existing_summaries, ports).persist()
        try:
            PORTED_NUMBERS.upsert(summaries, out, batch_id)
            RIDER_ALERTS.upsert(_build_rider_alerts(summaries), out, batch_id)
        finally:
            summaries.unpersist()
            ports.unpersist()

    deduplicated_ports = port_event.filter(col("created").isNotNull()).dropDuplicates(
        ["port_id"]
    )
    return start(
        deduplicated_ports,
        process_batch,
        out,
        RIDER_ALERTS.name,
        every,
        state_partitions,
    )


def _merge_port_summaries(existing_summaries: DataFrame, ports: DataFrame) -> DataFrame:
    """Return updated ``PORTED_NUMBERS`` rows, merging in each new port as a single-port summary."""
    new_summaries = ports.select(
        MSISDN,
        lit(1).alias("ports"),
        array("created").alias("earliest"),
        struct("created", "port_id", "holder").alias("last"),
    )
    combined = stack(existing_summaries, new_summaries)
    earliest = (
        top_n_per_key(
            combined.select(MSISDN, explode("earliest").alias("created")),
            MSISDN,
            ["created"],
            RIDER_MIN_PORTS,
        )
        .groupBy(MSISDN)
        .agg(sort_array(collect_list("created")).alias("earliest"))
    )
    return (
        combined.groupBy(MSISDN)
        .agg(F.sum("ports").alias("ports"), F.max("last").alias("last"))
        .join(earliest, MSISDN)
    )


def _build_rider_alerts(summaries: DataFrame) -> DataFrame:
    return summaries.filter(col("ports") >= RIDER_MIN_PORTS).select(
        MSISDN,
        "ports",
        get("earliest", RIDER_MIN_PORTS - 1).alias("rider_since"),
        col("last.created").alias("last_port"),
        col("last.holder").alias("last_holder"),
    )
