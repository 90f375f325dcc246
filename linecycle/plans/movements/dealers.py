"""Dealer contribution to the prepaid subscriber base and churn.

Rows are pre-aggregated by point of sale before joining the dealer table, so a dominant dealer causes no skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from linecycle.functions.aggregates import total
from linecycle.functions.numbers import percent
from linecycle.operators.picks import top_n_per_key
from linecycle.operators.shares import count_by, percent_within
from linecycle.plans import defaults
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import (
    CHURN_PREFIX,
    ACTIVATION,
    FRAUD,
    GROSS_PREFIX,
    INACTIVITY,
    DISCONNECTION,
    LINE_ID,
    MIGRATION_IN,
    MIGRATION_OUT,
    NEW_LINE,
    MSISDN,
    PORT_IN,
    PORT_OUT,
    PREPAID,
    RETAINED,
    VOLUNTARY,
)

GROSS_COLUMNS = {
    "gross_new": NEW_LINE,
    "gross_port": PORT_IN,
    "gross_migration": MIGRATION_IN,
}
CHURN_COLUMNS = {
    "churn_port": PORT_OUT,
    "churn_migration": MIGRATION_OUT,
    "churn_inactivity": INACTIVITY,
    "churn_voluntary": VOLUNTARY,
    "churn_fraud": FRAUD,
}


def movement_rows(
    spark: SparkSession,
    source: Source,
    period: int | None = None,
    movement_type: str | None = None,
) -> DataFrame:
    """List the prepaid detail rows for the churn and dealer reports, with their dealer and porting operators.

    ``period`` and ``movement_type`` are optional filters. Reload duplicates are kept, and rows with no matching
    dealer have a null dealer name and region.
    """
    warehouse = Warehouse(spark, source)
    rows = warehouse.with_dealer(
        warehouse.movements(PREPAID, period, of_type=movement_type),
        "dealer_name",
        "region",
    )
    movement_cols = [
        "row_id",
        LINE_ID,
        "period",
        "movement",
        "movement_type",
        "port_origin",
        "port_destination",
    ]
    return rows.select(*movement_cols, "dealer_key", "dealer_name", "region")


def dealer_movement_rows(
    spark: SparkSession,
    source: Source,
    period: int = defaults.CLOSED_PERIOD,
    service: str = PREPAID,
    movement_type: str | None = None,
) -> DataFrame:
    """List the rows for one month and service with their point of sale, optionally filtered by movement type."""
    warehouse = Warehouse(spark, source)
    dealer_cols = ["dealer_name", "channel", "region", "city"]
    rows = warehouse.with_dealer(
        warehouse.movements(service, period, of_type=movement_type), *dealer_cols
    )
    return rows.select(
        "row_id",
        LINE_ID,
        MSISDN,
        "movement",
        "movement_type",
        "state",
        "dealer_key",
        *dealer_cols,
    )


def dealer_movement_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot each dealer's monthly prepaid row counts by movement type, with churn as a percentage of the total."""
    return (
        count_dealer_movements(Warehouse(spark, source))
        .filter(col("dealer_name").isNotNull())
        .groupBy("period", "dealer_name")
        .agg(
            total("row_count").alias("total"),
            _count_movement_types(RETAINED).alias("stay"),
            *[
                _count_movement_types(movement_type).alias(name)
                for name, movement_type in GROSS_COLUMNS.items()
            ],
            _count_movement_types(*GROSS_COLUMNS.values()).alias("gross"),
            *[
                _count_movement_types(movement_type).alias(name)
                for name, movement_type in CHURN_COLUMNS.items()
            ],
            _count_movement_types(*CHURN_COLUMNS.values()).alias("churn"),
        )
        .withColumns(_churn_ratios("total"))
    )


def top_dealers(spark: SparkSession, source: Source, top: int = 5) -> DataFrame:
    """Rank each month's top dealers by subscriber base, retained lines, gross adds and each main churn type."""
    measures = ["total", "stay", "gross", "churn", "churn_port", "churn_inactivity"]
    matrix = dealer_movement_matrix(spark, source)
    counts = matrix.unpivot(
        ["period", "dealer_name", "churn_pct"], measures, "measure", "row_count"
    )
    rank_order = [desc("row_count"), "dealer_name"]
    ranked = top_n_per_key(
        counts.filter(col("row_count") > 0), ["period", "measure"], rank_order, top
    )
    return ranked.select(
        "period", "measure", "place", "dealer_name", "row_count", "churn_pct"
    )


def dealer_history(
    spark: SparkSession, source: Source, period: int = defaults.CURRENT_PERIOD
) -> DataFrame:
    """Compare each dealer's all-time churn with its all-time activations, alongside the counts for ``period``."""
    in_period = col("period") == period
    return (
        count_dealer_movements(Warehouse(spark, source))
        .groupBy("dealer_name")
        .agg(
            *gross_and_churn_aggregates(),
            _count_movement_types(PORT_OUT).alias("churn_port"),
            _count_movement_types(INACTIVITY).alias("churn_inactivity"),
            total("row_count", in_period & (col("movement_type") == RETAINED)).alias(
                "stay_now"
            ),
            total("row_count", in_period & (col("movement") == ACTIVATION)).alias(
                "gross_now"
            ),
            total("row_count", in_period & (col("movement") == DISCONNECTION)).alias(
                "churn_now"
            ),
        )
        .withColumns(_churn_ratios("gross"))
    )


def dealer_participation(
    spark: SparkSession, source: Source, period: int = defaults.CURRENT_PERIOD
) -> DataFrame:
    """Compute dealer shares of the month's base, retained lines, gross adds and churn, with all-time churn rates."""
    movement_type = col("movement_type")
    segments = {
        "all": lit(True),
        "stay": movement_type == RETAINED,
        "gross": movement_type.startswith(GROSS_PREFIX),
        "churn": movement_type.startswith(CHURN_PREFIX),
        "port": movement_type == PORT_OUT,
        "inactivity": movement_type == INACTIVITY,
    }
    gross, churn = gross_and_churn_aggregates()
    in_period = col("period") == period
    return (
        count_dealer_movements(Warehouse(spark, source))
        .filter(col("dealer_name").isNotNull())
        .groupBy("dealer_name")
        .agg(
            percent(churn, gross).alias("history_churn_pct"),
            *[
                total("row_count", in_period & condition).alias(segment)
                for segment, condition in segments.items()
            ],
        )
        .unpivot(
            ["dealer_name", "history_churn_pct"], list(segments), "segment", "total"
        )
        .filter(col("total") > 0)
        .withColumn("share_pct", percent_within("total", "segment"))
        .select("segment", "dealer_name", "total", "share_pct", "history_churn_pct")
    )


def count_dealer_movements(warehouse: Warehouse) -> DataFrame:
    """Return the prepaid ``row_count`` per month, point of sale and movement, with the ``dealer_name``."""
    movements = warehouse.movements(PREPAID)
    counts = count_by(
        movements, "period", "dealer_key", "movement", "movement_type", name="row_count"
    )
    return warehouse.with_dealer(counts, "dealer_name")


def gross_and_churn_aggregates() -> list[Column]:
    """Return aggregates over ``count_dealer_movements`` for activations (``gross``) and disconnections (``churn``)."""
    return [
        total("row_count", col("movement") == ACTIVATION).alias("gross"),
        total("row_count", col("movement") == DISCONNECTION).alias("churn"),
    ]


def _count_movement_types(*movement_types: str) -> Column:
    return total("row_count", col("movement_type").isin(*movement_types))


def _churn_ratios(denominator_col: str) -> dict[str, Column]:
    return {
        "churn_pct": percent("churn", denominator_col),
        "port_pct": percent("churn_port", denominator_col),
        "inactivity_pct": percent("churn_inactivity", denominator_col),
    }
