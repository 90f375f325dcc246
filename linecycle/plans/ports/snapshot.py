"""Monthly snapshot of riders (frequently ported numbers) and the call lists derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linecycle.functions.columns import ColumnOrName
from linecycle.functions.dates import moment, rounded_months_between
from linecycle.functions.numbers import flag, or_zero
from linecycle.functions.spans import last_day
from linecycle.operators.joins import explode_by_conditions, left_join_all
from linecycle.operators.picks import latest_per_key
from linecycle.plans import defaults
from linecycle.plans.lines import ROW_ORDER, is_present
from linecycle.plans.ports.register import RIDER_MIN_PORTS, summarize_port_history
from linecycle.sources.folders import materialize, resolve_output_folder
from linecycle.sources.tables import PartitionedTable
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import CLIENT_KEY, MSISDN, OWN

RIDER_SNAPSHOTS = PartitionedTable(
    "rider_snapshots",
    """msisdn bigint, period int, ports bigint, first_port timestamp_ntz, last_port timestamp_ntz,
    last_holder string, last_donor string, months_since double, mean_gap double, in_base int, active int""",
    stored_by=("period",),
)

# Riders typically port out after three to five months. Those with shorter tenures are worth an early win-back call.
TYPICAL_TENURE_MONTHS = (3, 5)
WIN_BACK_MONTHS = 4.5


def port_recurrence_snapshot(
    spark: SparkSession,
    source: Source,
    period: int = defaults.CLOSED_PERIOD,
    min_ports: int = RIDER_MIN_PORTS,
    out: str | None = None,
) -> DataFrame:
    """Write a monthly snapshot of riders with their porting frequency and their status with this operator.

    The cutoff is 00:00 on the month's last day. A rerun overwrites only that month's partition.
    """
    warehouse = Warehouse(spark, source)
    cutoff = last_day(period)
    folder = resolve_output_folder(spark, out)
    riders = summarize_port_history(warehouse, cutoff).filter(col("ports") >= min_ports)
    latest_status = _get_latest_value_by_number(
        warehouse, period, flag(is_present()).alias("active")
    )
    snapshot = left_join_all(riders, MSISDN, latest_status).withColumns(
        {
            "period": lit(period),
            "months_since": rounded_months_between("last_port", moment(cutoff)),
            "mean_gap": rounded_months_between(
                "first_port", "last_port", parts=col("ports") - 1
            ),
            "in_base": flag(col("active").isNotNull()),
            "active": or_zero("active"),
        }
    )
    RIDER_SNAPSHOTS.replace_partition(materialize(snapshot), folder, period=period)
    return RIDER_SNAPSHOTS.read_partition(spark, folder, period=period)


def rider_call_lists(
    spark: SparkSession,
    source: Source,
    period: int = defaults.CLOSED_PERIOD,
    out: str | None = None,
) -> DataFrame:
    """List former ('win_back') and current ('due_to_leave') customers who are likely to port again soon.

    Reads the month's snapshot under ``out``, creating it first if the partition does not exist.
    """
    folder = resolve_output_folder(spark, out)
    if not RIDER_SNAPSHOTS.has_partition(spark, folder, period=period):
        port_recurrence_snapshot(spark, source, period, out=folder)
    snapshot = RIDER_SNAPSHOTS.read_partition(spark, folder, period=period)
    has_churned = (col("in_base") == 1) & (col("active") == 0)
    list_conditions = {
        "win_back": has_churned
        & (col("months_since") <= WIN_BACK_MONTHS)
        & (col("mean_gap") <= WIN_BACK_MONTHS),
        "due_to_leave": (col("last_holder") == OWN)
        & col("months_since").between(*TYPICAL_TENURE_MONTHS),
    }
    clients = _get_latest_value_by_number(Warehouse(spark, source), period, CLIENT_KEY)
    call_lists = explode_by_conditions(snapshot, "call_list", list_conditions).join(
        clients, MSISDN, "left"
    )
    return call_lists.select(
        "call_list", MSISDN, CLIENT_KEY, "months_since", "mean_gap"
    )


def _get_latest_value_by_number(
    warehouse: Warehouse, period: int, column: ColumnOrName
) -> DataFrame:
    """Return ``column`` from each MSISDN's latest movement with this operator, up to and including ``period``."""
    return latest_per_key(
        warehouse.movements().filter(col("period") <= period), MSISDN, ROW_ORDER, column
    )
