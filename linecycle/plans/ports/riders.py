"""Reports on riders (frequently ported numbers): client profiles, tenure, competitor calls and linked identities."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from linecycle.functions.aggregates import any_flag, total
from linecycle.functions.dates import days_between, moment
from linecycle.functions.labels import case_when
from linecycle.functions.numbers import percent
from linecycle.functions.spans import DateRange, to_period
from linecycle.operators.components import connected_components
from linecycle.operators.joins import semi_join, lookup, left_join_all
from linecycle.operators.shares import count_by, percent_within
from linecycle.plans import defaults
from linecycle.plans.lines import (
    has_known_client,
    is_present,
    is_sales_pitch,
    tenure_histogram,
)
from linecycle.plans.ports.register import (
    CONFIRMED_RIDER_MIN_PORTS,
    flagged_clients,
    riders,
)
from linecycle.sources.delimited import export_csv
from linecycle.sources.folders import materialize, resolve_output_folder
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import (
    CLIENT_KEY,
    ACTIVATION,
    DISCONNECTION,
    LINE_ID,
    MSISDN,
    POSTPAID,
)


def rider_client_profile(
    spark: SparkSession, source: Source, min_ports: int = CONFIRMED_RIDER_MIN_PORTS
) -> DataFrame:
    """Profile the activations and disconnections of clients flagged as switchers, by service and region.

    A client is ``confirmed`` if any of its numbers has at least ``min_ports`` ports in the register.
    """
    warehouse = Warehouse(spark, source)
    clients = (
        _with_rider_flag(warehouse, _get_client_number_pairs(warehouse), min_ports)
        .groupBy(CLIENT_KEY)
        .agg(
            F.max("flagged").alias("flagged"), any_flag(col("rider")).alias("confirmed")
        )
    )
    movements = warehouse.movements().filter(
        has_known_client() & col("movement").isin(ACTIVATION, DISCONNECTION)
    )
    flagged_movements = lookup(
        movements, clients.filter(col("flagged") == 1), CLIENT_KEY, "inner"
    )
    return (
        warehouse.with_dealer(flagged_movements, "region")
        .groupBy("confirmed", "service", "movement", "region")
        .agg(
            count("*").alias("total"),
            count_distinct(CLIENT_KEY).alias("client_count"),
            avg(_tenure_days()).alias("mean_tenure_days"),
        )
    )


def flagged_client_export(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Export every activation and disconnection of the clients flagged as switchers, with plan, dealer and tenure.

    If any of a client's rows is flagged, its rows from all months and services are included. Plan and dealer
    columns are null when the lookup has no match.
    """
    warehouse = Warehouse(spark, source)
    movements = warehouse.movements().filter(
        has_known_client() & col("movement").isin(ACTIVATION, DISCONNECTION)
    )
    movements_with_plan = warehouse.with_plan(
        semi_join(movements, flagged_clients(warehouse), CLIENT_KEY)
    )
    movement_cols = [
        "row_id",
        CLIENT_KEY,
        LINE_ID,
        MSISDN,
        "period",
        "service",
        "movement",
        "movement_type",
        "state",
    ]
    subscription_cols = [
        "start_date",
        "end_date",
        "port_origin",
        "port_destination",
        "revenue",
        "client_region",
        "client_gender",
    ]
    plan_cols = ["plan_name", "commercial_type", "plan_price"]
    dealer_cols = ["dealer_name", "channel", "subchannel", "region", "city"]
    enriched_movements = warehouse.with_dealer(
        movements_with_plan, *dealer_cols
    ).select(
        *movement_cols,
        *subscription_cols,
        *plan_cols,
        *dealer_cols,
        _tenure_days().alias("tenure_days")
    )
    return export_csv(
        enriched_movements, resolve_output_folder(spark, out), "flagged_clients"
    )


def flagged_client_dealers(spark: SparkSession, source: Source) -> DataFrame:
    """Count each dealer's activations for clients flagged as switchers, and their share of the dealer's total."""
    warehouse = Warehouse(spark, source)
    activation_counts = count_by(
        warehouse.movements().filter(col("movement") == ACTIVATION),
        CLIENT_KEY,
        "dealer_key",
        name="sold",
    )
    sales = lookup(
        activation_counts,
        flagged_clients(warehouse).withColumn("flagged", lit(True)),
        CLIENT_KEY,
    )
    return (
        warehouse.with_dealer(sales, "region", "dealer_name")
        .groupBy("region", "dealer_name")
        .agg(
            total("sold").alias("activations"),
            total("sold", col("flagged")).alias("to_flagged"),
        )
        .withColumn("flagged_pct", percent("to_flagged", "activations"))
        .withColumn("pct_of_region", percent_within("to_flagged", "region"))
    )


def flagged_client_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Count flagged clients' disconnections by service, origin operator and destination operator."""
    warehouse = Warehouse(spark, source)
    disconnections = semi_join(
        warehouse.movements().filter(col("movement") == DISCONNECTION),
        flagged_clients(warehouse),
        CLIENT_KEY,
    )
    route_counts = count_by(
        disconnections, "service", "port_origin", "port_destination", name="total"
    )
    return route_counts.withColumn(
        "pct", percent_within("total", "service", "port_origin")
    )


def rider_tenure_histogram(
    spark: SparkSession,
    source: Source,
    day: date = defaults.REPORT_DAY,
    min_ports: int = CONFIRMED_RIDER_MIN_PORTS,
    bins: int = 10,
) -> DataFrame:
    """Bin tenure in months for disconnected riders and for those active on postpaid at the start of ``day``."""
    warehouse = Warehouse(spark, source)
    is_current_postpaid = (col("period") == to_period(day - timedelta(days=1))) & (
        col("service") == POSTPAID
    )
    is_disconnection = col("movement") == DISCONNECTION
    subscriptions = warehouse.movements().filter(
        is_disconnection | (is_current_postpaid & is_present())
    )
    subscriptions = semi_join(
        subscriptions, riders(warehouse, min_ports), MSISDN
    ).select(
        case_when([(is_disconnection, "left")], "active").alias("standing"),
        "start_date",
        when(is_disconnection, col("end_date")).otherwise(moment(day)).alias("until"),
    )
    return tenure_histogram(subscriptions, "standing", "until", bins)


def rider_competitor_calls(
    spark: SparkSession,
    source: Source,
    period: int = defaults.CLOSED_PERIOD,
    since: date = defaults.RIDER_CALLS_START,
    day: date = defaults.REPORT_DAY,
    min_ports: int = CONFIRMED_RIDER_MIN_PORTS,
) -> DataFrame:
    """Aggregate competitor sales calls, bills and payments for a month's postpaid lines linked to rider numbers.

    Calls are counted from ``since`` (inclusive) to ``day`` (exclusive).
    """
    warehouse = Warehouse(spark, source)
    is_current = bool_or((col("period") == period) & is_present()).alias("current")
    rider_lines = (
        _with_rider_flag(
            warehouse,
            warehouse.movements(POSTPAID).groupBy(LINE_ID, MSISDN).agg(is_current),
            min_ports,
        )
        .groupBy(LINE_ID)
        .agg((bool_or("rider") & bool_or("current")).alias("wanted"))
        .filter("wanted")
        .select(LINE_ID)
    )
    call_totals = (
        warehouse.table("line_event", DateRange(since, day - timedelta(days=1)))
        .filter(is_sales_pitch())
        .groupBy(LINE_ID)
        .agg(
            count("*").alias("rival_calls"),
            F.round(F.sum("seconds") / 60).cast("long").alias("rival_minutes"),
        )
    )
    bill_totals = (
        warehouse.table("bill")
        .groupBy(LINE_ID)
        .agg(total("debt").alias("billed"), (0 - total("paid")).alias("paid"))
    )
    return left_join_all(rider_lines, LINE_ID, call_totals, bill_totals).fillna(0)


def linked_client_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group clients into connected components by shared phone numbers, to trace switchers across identities.

    Each client of a number gets a single edge to that number's minimum client key. This yields the same
    components as linking all pairs.
    """
    client_numbers = materialize(_get_client_number_pairs(Warehouse(spark, source)))
    shared_numbers = (
        client_numbers.groupBy(MSISDN)
        .agg(F.min(CLIENT_KEY).alias("hub"), count("*").alias("clients"))
        .filter("clients > 1")
    )
    edges = lookup(client_numbers, shared_numbers, MSISDN, "inner")
    components = connected_components(edges, CLIENT_KEY, "hub").toDF(
        CLIENT_KEY, "component"
    )
    clients = left_join_all(
        client_numbers.groupBy(CLIENT_KEY).agg(F.max("flagged").alias("flagged")),
        CLIENT_KEY,
        components,
    )
    clients = clients.withColumn("group_key", coalesce("component", CLIENT_KEY))
    groups = clients.groupBy("group_key").agg(
        count("*").alias("group_clients"), F.sum("flagged").alias("group_flagged")
    )
    return lookup(clients, groups, "group_key").select(CLIENT_KEY, *groups.columns)


def _tenure_days() -> Column:
    """Return tenure in fractional days: 0 if there is no end date, and null if there is no start date."""
    return days_between("start_date", coalesce("end_date", "start_date"))


def _get_client_number_pairs(warehouse: Warehouse) -> DataFrame:
    """Return one row per known client and MSISDN, with ``flagged`` set if any row for that pair is flagged."""
    movements = warehouse.movements().filter(has_known_client())
    return movements.groupBy(CLIENT_KEY, MSISDN).agg(
        any_flag(col("client_flagged") == 1).alias("flagged")
    )


def _with_rider_flag(warehouse: Warehouse, df: DataFrame, min_ports: int) -> DataFrame:
    """Add a ``rider`` column: true if the MSISDN has at least ``min_ports`` ports, otherwise null."""
    return lookup(
        df, riders(warehouse, min_ports).withColumn("rider", lit(True)), MSISDN
    )
