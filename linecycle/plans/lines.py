"""Line-level predicates and transformations shared across subject areas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, substring, when

from linecycle.functions.columns import ColumnOrName
from linecycle.functions.dates import DAYS_PER_MONTH, add_periods, rounded_days_between
from linecycle.functions.labels import recode
from linecycle.operators.distribution import histogram
from linecycle.operators.joins import semi_join, lookup
from linecycle.operators.picks import latest_per_key
from linecycle.sources.warehouse import Warehouse
from linecycle.vocabulary import (
    ACTIVE,
    CLIENT_KEY,
    ACTIVATION,
    LINE_ID,
    LINE_MONTH_KEY,
    OWN,
    PREPAID,
    RFM_CLASSES,
    RETAINED,
    UNKNOWN_CLIENTS,
)

# Sort keys that determine the latest subscriber_month record and the latest score.
ROW_ORDER = ("period", "row_id")
SCORE_ORDER = ("pred_ymd", "score_id")

SALES_PITCH_SECONDS = 120


def is_present() -> Column:
    """Check whether the line was activated or retained in the month."""
    return col("movement").isin(ACTIVATION, RETAINED)


def is_active() -> Column:
    """Check whether the line was activated or retained and is neither suspended nor terminated."""
    return is_present() & (col("state") == ACTIVE)


def has_known_client() -> Column:
    """Check whether the client key identifies a real client rather than a placeholder."""
    return ~col(CLIENT_KEY).isin(*UNKNOWN_CLIENTS)


def is_sales_pitch() -> Column:
    """Check whether the event is a competitor's sales call that lasted long enough to make an offer."""
    return (
        (col("kind") == "rival_call")
        & (col("topic") != OWN)
        & (col("seconds") >= SALES_PITCH_SECONDS)
    )


def explode_line_ids() -> Column:
    """Explode an event into one row per line ID, including the second line of a two-line offer."""
    return explode(
        when(col("kind") == "second_line", array(LINE_ID, "other_id")).otherwise(
            array(LINE_ID)
        )
    )


def origin() -> Column:
    """Return the operator the number was ported from, or ``LINEA_NUEVA`` for a new number."""
    return coalesce("port_origin", lit("LINEA_NUEVA"))


def rfm_class() -> Column:
    """Map ``rfm_segment`` to its RFM class, or null if it has none."""
    return recode(substring("rfm_segment", 1, 1), RFM_CLASSES)


def deduplicate_by_line(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate one month's records by line, keeping the last loaded record as it supersedes earlier ones."""
    return latest_per_key(df, LINE_ID, ["row_id"], *columns)


def deduplicate_by_line_month(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate by line and month, keeping the last loaded record."""
    return latest_per_key(df, LINE_MONTH_KEY, ["row_id"], *columns)


def get_prepaid_activations(warehouse: Warehouse) -> DataFrame:
    """Return the prepaid activation records."""
    return warehouse.movements(PREPAID).filter(col("movement") == ACTIVATION)


def get_latest_quality_scores(
    warehouse: Warehouse, among: Column | None = None
) -> DataFrame:
    """Return each scored line's latest ``quality`` (1 marks a bad sale), optionally pre-filtered by ``among``."""
    scores = warehouse.scores("quality")
    scores = scores if among is None else scores.filter(among)
    return latest_per_key(
        scores, LINE_ID, SCORE_ORDER, col("prediction").alias("quality")
    )


def with_quality(
    warehouse: Warehouse, df: DataFrame, *, unscored: int | None
) -> DataFrame:
    """Add ``quality``. The ``unscored`` fill value is required because reports treat unscored lines differently."""
    scored = lookup(df, get_latest_quality_scores(warehouse), LINE_ID)
    return scored if unscored is None else scored.fillna({"quality": unscored})


def get_previous_month_segments(warehouse: Warehouse, cohort: DataFrame) -> DataFrame:
    """Return the previous month's prepaid ``rfm_segment`` for each line and month in the cohort."""
    lagged_movements = warehouse.movements(PREPAID).withColumn(
        "period", add_periods("period", 1)
    )
    return deduplicate_by_line_month(
        semi_join(lagged_movements, cohort, LINE_MONTH_KEY), "rfm_segment"
    )


def tenure_histogram(
    df: DataFrame, group_key: str, end_date: ColumnOrName, bins: int
) -> DataFrame:
    """Build a histogram of tenure in months from ``start_date`` to ``end_date``, rounded to one decimal place."""
    return histogram(
        df,
        group_key,
        F.round(rounded_days_between("start_date", end_date) / DAYS_PER_MONTH, 1),
        bins,
    )
