"""Market-wide number portability: port history, flows between operators and porting frequency."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lit

from linecycle.functions.aggregates import any_flag
from linecycle.functions.dates import (
    DAYS_PER_MONTH,
    SECONDS_PER_MONTH,
    to_calendar_date,
    moment,
    seconds_between,
)
from linecycle.functions.labels import Bins
from linecycle.functions.numbers import flag, or_zero
from linecycle.functions.spans import DateRange, to_period, shift_period
from linecycle.operators.joins import explode_by_conditions, stack, left_join_all
from linecycle.operators.picks import latest_per_key
from linecycle.operators.shares import count_by, flow_matrix, percent_within
from linecycle.plans import defaults
from linecycle.plans.lines import ROW_ORDER, has_known_client, is_present
from linecycle.plans.ports.register import (
    CONFIRMED_RIDER_MIN_PORTS,
    is_third_party_port,
    get_distinct_ports,
    get_own_ports,
    summarize_port_history,
    count_ports_by_number,
)
from linecycle.sources.delimited import export_csv
from linecycle.sources.folders import resolve_output_folder
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import CLIENT_KEY, LINE_ID, MSISDN

# Bands for mean tenure, registry entry age and port age (all in months), and for port counts.
TENURE_BANDS = Bins([1, 2, 3, 6], ["1", "2", "3", "4-6", ">6"], upper_included=True)
ENTRY_AGE_BANDS = Bins([1, 3, 6], ["<1", "1-3", "3-6", ">=6"])
PORT_AGE_BANDS = Bins([1, 3, 6, 12], ["<1", "1-3", "3-6", "6-12", ">=12"])
PORT_COUNT_BANDS = Bins([0, 1, 3], ["0", "1", "2-3", ">3"], upper_included=True)


def port_history_export(
    spark: SparkSession,
    source: Source,
    since: date = defaults.PORT_HISTORY_START,
    out: str | None = None,
) -> DataFrame:
    """Export the union of all the operator's own ports and the register's third-party ports from ``since`` onward."""
    warehouse = Warehouse(spark, source)
    cols = [MSISDN, "created", "holder", "donor"]
    third_party = get_distinct_ports(warehouse, *cols[1:]).filter(
        is_third_party_port() & DateRange(since).contain("created")
    )
    history = stack(
        get_own_ports(warehouse).select(
            lit("internal").alias("source"), col("row_id").alias("source_id"), *cols
        ),
        third_party.select(
            lit("external").alias("source"), col("port_id").alias("source_id"), *cols
        ),
    )
    return export_csv(
        history, resolve_output_folder(spark, out), "port_history", split_by="source"
    )


def port_count_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the frequency distributions of ports per number and of lines per flagged client."""
    warehouse = Warehouse(spark, source)
    flagged_clients = (
        warehouse.movements()
        .filter(has_known_client())
        .groupBy(CLIENT_KEY)
        .agg(
            count_distinct(LINE_ID).alias("times"),
            any_flag(col("client_flagged") == 1).alias("flagged"),
        )
        .filter(col("flagged") == 1)
    )
    subject_counts = stack(
        count_ports_by_number(warehouse).select(
            lit("number").alias("subject"), col("ports").alias("times")
        ),
        flagged_clients.select(lit("client").alias("subject"), "times"),
    )
    frequencies = count_by(subject_counts, "subject", "times", name="members")
    return frequencies.withColumn("pct", percent_within("members", "subject"))


def port_flow_matrix(
    spark: SparkSession, source: Source, min_ports: int = CONFIRMED_RIDER_MIN_PORTS
) -> DataFrame:
    """Build the operator flow matrix as shares of each donor's port-outs, for all numbers and for serial porters."""
    ports = get_distinct_ports(Warehouse(spark, source), "donor", "holder")
    # Each number has one row per operator pair, so window partitions stay small regardless of its port count.
    pair_counts = count_by(ports, MSISDN, "donor", "holder", name="ports").withColumn(
        "of_number", F.sum("ports").over(Window.partitionBy(MSISDN))
    )
    flows = (
        explode_by_conditions(
            pair_counts,
            "scope",
            {"all": lit(True), "riders": col("of_number") >= min_ports},
        )
        .filter(col("donor") != col("holder"))
        .groupBy("scope", "donor", "holder")
        .agg(F.sum("ports").alias("ports"))
    )
    return flow_matrix(flows, "scope", "donor", "holder", "ports")


def port_gap_bands(
    spark: SparkSession, source: Source, at: datetime = defaults.PORT_REVIEW_TIME
) -> DataFrame:
    """Count ported numbers by port count, mean tenure with an operator and latest status with this operator.

    The gaps between consecutive ports sum to the time between the first and last port, so a number's ports
    do not need sorting. The current tenure is rounded to whole months.
    """
    warehouse = Warehouse(spark, source)
    period = to_period(at)
    active_flag = flag(
        col("period").between(shift_period(period, -1), period) & is_present()
    )
    latest_status = latest_per_key(
        warehouse.movements(), MSISDN, ROW_ORDER, active_flag.alias("active")
    )
    current_tenure = (
        F.round(seconds_between("last_port", moment(at)) / SECONDS_PER_MONTH)
        * SECONDS_PER_MONTH
    )
    total_tenure = seconds_between("first_port", "last_port") + current_tenure
    return count_by(
        left_join_all(summarize_port_history(warehouse, at), MSISDN, latest_status),
        "ports",
        TENURE_BANDS.of(
            F.round(total_tenure / (col("ports") * SECONDS_PER_MONTH))
        ).alias("band"),
        flag(col("active").isNotNull()).alias("in_base"),
        or_zero("active").alias("active"),
        name="numbers",
    )


def number_registry_bands(
    spark: SparkSession, source: Source, day: date = defaults.REPORT_DAY
) -> DataFrame:
    """Segment the number registry by operator, age of the latest entry, port count and age of the latest port."""
    warehouse = Warehouse(spark, source)
    entries = warehouse.events("registry").filter(col(MSISDN).isNotNull())
    third_party = get_distinct_ports(warehouse, "created", "holder", "donor").filter(
        is_third_party_port()
    )
    number_summary = left_join_all(
        latest_per_key(
            entries, MSISDN, ["ts", "entry_id"], col("topic").alias("operator"), "ts"
        ),
        MSISDN,
        stack(third_party, get_own_ports(warehouse))
        .groupBy(MSISDN)
        .agg(count("*").alias("ports"), F.max("created").alias("last_port")),
    )
    entry_age, port_age = (
        datediff(lit(day), to_calendar_date(ts)) / DAYS_PER_MONTH
        for ts in ("ts", "last_port")
    )
    return count_by(
        number_summary,
        "operator",
        ENTRY_AGE_BANDS.of(entry_age).alias("entry_band"),
        PORT_COUNT_BANDS.of(or_zero("ports")).alias("ports_band"),
        PORT_AGE_BANDS.of(port_age).alias("last_port_band"),
        name="numbers",
    )
