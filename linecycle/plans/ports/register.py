"""Shared helpers for porting jobs: read the port register and identify riders and flagged clients."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from linecycle.functions.aggregates import last_by
from linecycle.functions.dates import moment
from linecycle.functions.labels import recode
from linecycle.plans.lines import has_known_client
from linecycle.sources.warehouse import Warehouse
from linecycle.vocabulary import CLIENT_KEY, MSISDN, OWN, PORT_IN, PORT_OUT

# A rider is a frequently ported number. Tracking starts at three ports; the profiles require four or more.
RIDER_MIN_PORTS = 3
CONFIRMED_RIDER_MIN_PORTS = 4

# Maps operator short names in the warehouse to their names in the national register.
REGISTER_OPERATOR_NAMES = {
    "ALFA": "RED ALFA",
    "BETA": "BETA MOVIL",
    "GAMA": "GAMA S.A.",
    "DELTA": "DELTA",
    "SIGMA": "SIGMA LTDA",
    OWN: OWN,
    None: "NULO",
}


def get_distinct_ports(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Return distinct rows of port ID, MSISDN and ``columns``, since the register sends some ports twice."""
    return warehouse.table("port_event").select("port_id", MSISDN, *columns).distinct()


def is_third_party_port() -> Column:
    """Match ports where this operator is neither holder nor donor. A null operator counts as a third party."""
    return ~col("holder").eqNullSafe(OWN) & ~col("donor").eqNullSafe(OWN)


def get_own_ports(warehouse: Warehouse) -> DataFrame:
    """Return this operator's port movements, mapped to the register's columns and operator names."""
    is_port_in = col("movement_type") == PORT_IN
    return (
        warehouse.movements()
        .filter(col("movement_type").isin(PORT_IN, PORT_OUT))
        .select(
            "row_id",
            MSISDN,
            when(is_port_in, col("start_date"))
            .otherwise(col("end_date"))
            .alias("created"),
            when(is_port_in, OWN)
            .otherwise(recode("port_destination", REGISTER_OPERATOR_NAMES))
            .alias("holder"),
            when(is_port_in, recode("port_origin", REGISTER_OPERATOR_NAMES))
            .otherwise(OWN)
            .alias("donor"),
        )
    )


def count_ports_by_number(warehouse: Warehouse) -> DataFrame:
    """Count distinct ``ports`` per MSISDN in the register, including those with no date."""
    return (
        warehouse.table("port_event")
        .groupBy(MSISDN)
        .agg(count_distinct("port_id").alias("ports"))
    )


def riders(warehouse: Warehouse, min_ports: int) -> DataFrame:
    """Return the MSISDNs with at least ``min_ports`` ports."""
    return (
        count_ports_by_number(warehouse)
        .filter(col("ports") >= min_ports)
        .select(MSISDN)
    )


def flagged_clients(warehouse: Warehouse) -> DataFrame:
    """Return the known clients flagged as serial switchers in at least one row."""
    return (
        warehouse.movements()
        .filter(has_known_client() & (col("client_flagged") == 1))
        .select(CLIENT_KEY)
        .distinct()
    )


def summarize_port_history(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Return each MSISDN's port count, first and last port times, and latest holder and donor as of ``cutoff``."""
    ports = get_distinct_ports(warehouse, "created", "holder", "donor").filter(
        col("created") <= moment(cutoff)
    )
    return ports.groupBy(MSISDN).agg(
        count("*").alias("ports"),
        F.min("created").alias("first_port"),
        F.max("created").alias("last_port"),
        last_by("holder", "created", "port_id").alias("last_holder"),
        last_by("donor", "created", "port_id").alias("last_donor"),
    )
