"""Feature groups for the prepaid port-out mart. Each has one row per line, as of month end."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    dayofweek,
    hour,
    inline,
    lit,
    struct,
    when,
)

from linecycle.functions.aggregates import (
    count_distinct_days,
    first_by,
    total,
    total_megabytes,
)
from linecycle.functions.dates import moment, rounded_days_between
from linecycle.functions.numbers import flag, or_zero, safe_divide
from linecycle.functions.spans import DateRange, last_day, shift_period
from linecycle.operators.joins import lookup, left_join_all
from linecycle.operators.picks import latest_per_key
from linecycle.operators.shares import count_by
from linecycle.plans import defaults
from linecycle.plans.lines import ROW_ORDER, SCORE_ORDER, deduplicate_by_line
from linecycle.plans.movements.dealers import (
    count_dealer_movements,
    gross_and_churn_aggregates,
)
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import (
    ACTIVE,
    INCOMING,
    LINE_ID,
    MIGRATION_IN,
    NEW_LINE,
    MSISDN,
    OUTGOING,
    PORT_OUT,
    PREPAID,
    RETAINED,
    TERMINATED,
)

# Ordered to match Spark's dayofweek. Friday is included in the weekend because weekend top-ups start then.
WEEKDAYS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")
WEEKEND = ("fri", "sat", "sun")
OFFICE_HOURS = (9, 17)

# Lookback in months for each span; None means the full history.
HISTORY_SPANS = {"all": None, "3m": 3, "1m": 1}

MAX_DAYS_IN_MONTH = 31


def prepaid_churn_base(
    spark: SparkSession, source: Source, period: int = defaults.PREPAID_MART_PERIOD
) -> DataFrame:
    """Label a month's lines as ported out or retained, and add tenure, quality and dealer churn ratio."""
    warehouse = Warehouse(spark, source)
    return build_labelled_lines(
        warehouse, period, compute_dealer_churn_ratios(warehouse, period)
    )


def build_labelled_lines(
    warehouse: Warehouse, period: int, dealer_ratios: DataFrame
) -> DataFrame:
    """Build the ``prepaid_churn_base`` rows. The only movements required are those from ``get_shared_movements``."""
    lines = deduplicate_by_line(
        _get_retained_and_port_out_rows(warehouse, period).filter(
            col("state").isin(ACTIVE, TERMINATED)
        ),
        flag(col("movement_type") == PORT_OUT).alias("label"),
        flag(col("port_origin").isNull()).alias("new_line"),
        rounded_days_between("start_date", moment(last_day(period))).alias(
            "tenure_days"
        ),
    )
    quality = latest_per_key(
        warehouse.scores("quality").filter(col("probability") <= 100),
        LINE_ID,
        SCORE_ORDER,
        col("prediction").alias("bad_quality"),
        col("probability").alias("bad_probability"),
        "dealer_key",
    )
    activations = warehouse.movements(PREPAID).filter(_is_activated_by(period))
    migration_flag = flag(col("movement_type") == MIGRATION_IN).alias("from_postpaid")
    return (
        left_join_all(
            lines,
            LINE_ID,
            quality,
            latest_per_key(activations, LINE_ID, ROW_ORDER, migration_flag),
        )
        .join(dealer_ratios, "dealer_key", "left")
        .select(
            *lines.columns,
            "bad_quality",
            "bad_probability",
            "dealer_churn_ratio",
            "from_postpaid",
        )
        .fillna(0, ["bad_quality", "bad_probability", "from_postpaid"])
    )


def prepaid_usage_signals(
    spark: SparkSession, source: Source, period: int = defaults.PREPAID_MART_PERIOD
) -> DataFrame:
    """Aggregate complaints, competitor contacts, data usage and calls per line.

    Complaints cover the full history, competitor offers the previous month, and all other metrics ``period``.
    """
    warehouse = Warehouse(spark, source)
    month = DateRange.of_months(period)
    contacts = _aggregate_contacts(warehouse, month)
    data = _aggregate_data_usage(warehouse, month)
    voice = _aggregate_voice_usage(warehouse, month)
    messages = warehouse.events(
        "rival_sms", during=DateRange.of_months(shift_period(period, -1))
    )
    offers = messages.filter(col("topic") == "OFERTA")
    lines = left_join_all(
        deduplicate_by_line(_get_retained_and_port_out_rows(warehouse, period), MSISDN),
        LINE_ID,
        contacts,
        data,
        voice,
    )
    signals = lookup(lines, count_by(offers, MSISDN, name="rival_offers"), MSISDN)
    return signals.select(
        *contacts.columns, "rival_offers", *data.columns[1:], *voice.columns[1:]
    ).fillna(0)


def recharge_time_profile(
    spark: SparkSession, source: Source, period: int = defaults.PREPAID_MART_PERIOD
) -> DataFrame:
    """Count each line's prepaid top-ups to date by day of week, weekend vs. midweek, and office vs. off hours."""
    topups = Warehouse(spark, source).of_service(
        "recharge", PREPAID, DateRange(last=last_day(period))
    )
    in_office_hours = hour("ts").between(*OFFICE_HOURS)
    counts = topups.groupBy(LINE_ID).agg(
        *[
            count_if(dayofweek("ts") == day_number).alias(day)
            for day_number, day in enumerate(WEEKDAYS, 1)
        ],
        count_if(in_office_hours).alias("hours_9_17"),
        count_if(~in_office_hours).alias("hours_18_8"),
    )
    return counts.select(
        LINE_ID,
        *WEEKDAYS,
        sum(col(day) for day in WEEKEND).alias("weekend"),
        sum(col(day) for day in WEEKDAYS if day not in WEEKEND).alias("midweek"),
        "hours_9_17",
        "hours_18_8",
    )


def recharge_package_history(
    spark: SparkSession,
    source: Source,
    period: int = defaults.PREPAID_MART_PERIOD,
    spans: Sequence[str] = tuple(HISTORY_SPANS),
) -> DataFrame:
    """Summarise each line's top-ups and packages over its full history, three months and one month.

    All spans are aggregated in a single pass over each table, then unpivoted to rows at the end.
    """
    warehouse = Warehouse(spark, source)
    end_date = last_day(period)
    span_filters = {
        span: _get_history_range(period, end_date, HISTORY_SPANS[span]).contain("ts")
        for span in spans
    }

    def aggregate_by_line(
        table: str, build_aggs: Callable[[Column], dict[str, Column]]
    ) -> DataFrame:
        df = warehouse.of_service(table, PREPAID, DateRange(last=end_date))
        aggs = [
            expr.alias(f"{name}_{span}")
            for span in spans
            for name, expr in build_aggs(span_filters[span]).items()
        ]
        return df.groupBy(LINE_ID).agg(*aggs)

    lines = (
        _get_retained_and_port_out_rows(warehouse, period).select(LINE_ID).distinct()
    )
    wide_df = left_join_all(
        lines,
        LINE_ID,
        aggregate_by_line("recharge", _topup_totals),
        aggregate_by_line("package_sale", _package_totals),
    )
    return wide_df.fillna(0).select(
        LINE_ID, inline(array(*[_span_summary(span) for span in spans]))
    )


def get_shared_movements(warehouse: Warehouse, period: int) -> DataFrame:
    """Return the movements the feature groups need: the month's retained and port-out rows, and activations to date."""
    movements = warehouse.movements(PREPAID).filter(
        _is_retained_or_port_out(period) | _is_activated_by(period)
    )
    return movements.select(
        *ROW_ORDER,
        LINE_ID,
        MSISDN,
        "service",
        "movement_type",
        "state",
        "port_origin",
        "start_date",
    )


def compute_dealer_churn_ratios(warehouse: Warehouse, period: int) -> DataFrame:
    """Return each point of sale with its dealer's disconnections per 100 activations before ``period``."""
    dealer_totals = (
        count_dealer_movements(warehouse)
        .filter(col("period") < period)
        .groupBy("dealer_name")
        .agg(*gross_and_churn_aggregates())
    )
    churn_ratio = (
        F.round(safe_divide(100 * col("churn"), "gross"))
        .cast("int")
        .alias("dealer_churn_ratio")
    )
    return (
        warehouse.table("dealer")
        .join(dealer_totals, "dealer_name")
        .select("dealer_key", churn_ratio)
    )


def _get_retained_and_port_out_rows(warehouse: Warehouse, period: int) -> DataFrame:
    return warehouse.movements(PREPAID).filter(_is_retained_or_port_out(period))


def _is_retained_or_port_out(period: int) -> Column:
    return (col("period") == period) & col("movement_type").isin(RETAINED, PORT_OUT)


def _is_activated_by(period: int) -> Column:
    return (col("period") <= period) & col("movement_type").isin(MIGRATION_IN, NEW_LINE)


def _aggregate_contacts(warehouse: Warehouse, month: DateRange) -> DataFrame:
    is_complaint = (col("kind") == "ticket") & (col("topic") == "QUEJA")
    is_competitor_call = (col("kind") == "rival_call") & month.contain("ts")
    return (
        warehouse.table("line_event", DateRange(last=month.last))
        .filter(is_complaint | is_competitor_call)
        .groupBy(LINE_ID)
        .agg(
            count_if(is_complaint).alias("complaints"),
            count_if(is_competitor_call).alias("rival_calls"),
            total("seconds", is_competitor_call).alias("rival_seconds"),
        )
        .withColumn(
            "rival_mean_seconds",
            F.round(safe_divide("rival_seconds", "rival_calls")).cast("long"),
        )
    )


def _aggregate_data_usage(warehouse: Warehouse, month: DateRange) -> DataFrame:
    traffic = warehouse.of_service("data_day", PREPAID).filter(month.contain_key("ymd"))
    return traffic.groupBy(LINE_ID).agg(
        F.round(total_megabytes("bytes_total")).cast("long").alias("mb"),
        count_distinct_days("ymd", MAX_DAYS_IN_MONTH).alias("data_days"),
    )


def _aggregate_voice_usage(warehouse: Warehouse, month: DateRange) -> DataFrame:
    is_incoming = col("direction") == INCOMING
    is_outgoing = col("direction") == OUTGOING
    traffic = warehouse.of_service("voice_day", PREPAID).filter(
        month.contain_key("ymd")
    )
    return traffic.groupBy(LINE_ID).agg(
        total("normal_calls", is_incoming).alias("calls_in"),
        count_distinct_days("ymd", MAX_DAYS_IN_MONTH, is_incoming).alias("days_in"),
        total("normal_calls", is_outgoing).alias("calls_out"),
        count_distinct_days("ymd", MAX_DAYS_IN_MONTH, is_outgoing).alias("days_out"),
        total("error_calls", is_outgoing).alias("errors_out"),
        total("duration", is_outgoing).alias("minutes_out"),
    )


def _get_history_range(period: int, end_date: date, months: int | None) -> DateRange:
    return (
        DateRange(last=end_date)
        if months is None
        else DateRange.of_months(period, months)
    )


def _topup_totals(within: Column) -> dict[str, Column]:
    return {
        "recharges": count_if(within),
        "amount": total("amount", within),
        "first_amount": first_by("amount", "ts", "event_id", where=within),
    }


def _package_totals(within: Column) -> dict[str, Column]:
    return {
        "sales": count_if(within),
        "priced_sales": count_if(within & col("price").isNotNull()),
        "spend": total("price", within),
    }


def _span_summary(span: str) -> Column:
    def span_col(name: str) -> Column:
        return col(f"{name}_{span}")

    return struct(
        lit(span).alias("span"),
        span_col("recharges").alias("recharges"),
        span_col("amount").alias("amount"),
        or_zero(safe_divide(span_col("amount"), span_col("recharges"))).alias(
            "mean_amount"
        ),
        span_col("first_amount").alias("first_amount"),
        flag(span_col("spend") > 0).alias("bought_package"),
        when(span_col("spend") != 0, span_col("priced_sales"))
        .otherwise(0)
        .alias("packages"),
        span_col("spend").alias("package_amount"),
        or_zero(safe_divide(span_col("spend"), span_col("sales"))).alias(
            "mean_package"
        ),
    )
