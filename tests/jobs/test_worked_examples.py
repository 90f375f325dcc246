"""Test each job's ties, nulls and boundary conditions on small synthetic tables with hand-computed expected results."""

from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from linecycle.plans.campaigns.customer_view import prepaid_campaign_table
from linecycle.plans.migration.value import migration_table
from linecycle.plans.monitoring.outcomes import topup_window_recharges
from linecycle.plans.movements.dealers import movement_rows
from linecycle.plans.ports.market import port_gap_bands
from linecycle.plans.postpaid.base import postpaid_base
from linecycle.plans.postpaid.mart import postpaid_churn_mart
from linecycle.plans.postpaid.usage import dominant_network
from linecycle.plans.topup.features import topup_feature_table
from linecycle.sources.schemas import TABLES
from linecycle.vocabulary import (
    LINE_ID,
    MIGRATION_IN,
    MIGRATION_OUT,
    NEW_LINE,
    PORT_IN,
    PORT_OUT,
    RETAINED,
    VOLUNTARY,
)
from tests.support.results import assert_rows

MB, GB = 2**20, 10**9
ACTIVE_SUBSCRIBER = {"state": "Active", "movement": RETAINED, "movement_type": RETAINED}
POSTPAID_IN_FEBRUARY = {**ACTIVE_SUBSCRIBER, "service": "Postpaid", "period": 202402}

at = datetime.fromisoformat


def rows(columns: str, *values: tuple, **defaults: object) -> list[dict]:
    """Build one record per tuple, mapping it to ``columns``. Other columns come from ``defaults`` or load as null."""
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in values
    ]


@pytest.fixture
def warehouse(frame):
    def create_table(name: str, records: list[dict]):
        columns = StructType.fromDDL(TABLES[name]).names
        return frame(
            TABLES[name], *[tuple(map(record.get, columns)) for record in records]
        )

    return lambda **tables: {
        name: create_table(name, tables.get(name, [])) for name in TABLES
    }


def test_topup_features(spark, warehouse):
    prepaid = {**ACTIVE_SUBSCRIBER, "service": "Prepaid", "period": 202403}
    source = warehouse(
        subscriber_month=rows(
            "row_id subscriber_id",
            *[(line_id, line_id) for line_id in range(1, 8)],
            **prepaid,
        )
        + rows("row_id subscriber_id movement", (9, 1, "ACTIVACION"), **prepaid),
        # Line 5 is flagged as low quality by a later score on the same day, and line 6 has no score.
        model_score=rows(
            "score_id subscriber_id prediction",
            *[(line_id, line_id, 0) for line_id in (1, 2, 3, 4, 5, 7)],
            (9, 5, 1),
            model="quality",
            pred_ymd=20240101,
        ),
        recharge=rows(
            "event_id subscriber_id ts amount",
            (1, 1, at("2024-03-15 23:59:59"), 100.0),
            (2, 1, at("2024-03-15 23:59:59"), 200.0),
            (3, 1, at("2024-03-21"), 300.0),
            (4, 2, at("2024-02-14"), None),
            (5, 3, at("2024-02-09"), 100.0),
            (6, 4, at("2024-03-20 23:59:59"), 100.0),
            (7, 7, at("2024-03-14 23:59:59"), 100.0),
            *[
                (10 + line_id, line_id, at("2024-03-15"), 100.0)
                for line_id in (4, 5, 6)
            ],
        ),
        voice_day=rows(
            "ymd direction calls duration",
            *[(20240315, "SALIENTE", 2, 1.5)] * 2,
            (20240319, "SALIENTE", None, 4.0),
            *[(ymd, "SALIENTE", 50, 50.0) for ymd in (20240314, 20240320)],
            (20240317, "saliente", 50, 50.0),
            subscriber_id=1,
            service="Prepaid",
        ),
        data_day=rows(
            "ymd bytes_total",
            (20240316, 5 * MB // 2),
            (20240318, None),
            subscriber_id=1,
            service="Prepaid",
        ),
        package_sale=rows(
            "sale_id subscriber_id ts package_key",
            (1, 1, at("2024-03-14 12:00"), 1),
            (2, 1, at("2024-03-15 08:00"), 99),
            (3, 1, at("2024-03-16"), 2),
            (4, 2, at("2024-03-15 12:00"), 2),
            service="Prepaid",
        ),
        offer_catalog=rows("offer_key duration", (1, None), (2, 7)),
    )
    expected = [
        (1, 200.0, 1, 0, 4, 7.0, 2, 3, 2, 3),
        (2, 0.0, 0, 6, 0, 0.0, 0, 0, 0, -3),
    ]
    assert_rows(topup_feature_table(spark, source), expected)


def test_dominant_network(spark, warehouse):
    end_dates = [
        (1, None),
        (2, at("2024-02-29")),
        (3, None),
        (4, at("2024-02-28 23:59:59")),
        (5, None),
    ]
    zero_traffic = dict.fromkeys(["own_3g", "beta_3g", "gama_3g"], 0)
    source = warehouse(
        subscriber_month=rows(
            "subscriber_id end_date", *end_dates, row_id=1, **POSTPAID_IN_FEBRUARY
        ),
        data_day=rows(
            "subscriber_id ymd bytes_total own_4g beta_4g alfa_3g other_3g",
            (1, 20230101, 4 * GB, 2 * GB, GB, GB, 0),
            (1, 20240131, GB, GB, None, None, None),
            (1, 20240201, GB, 0, 0, GB, 0),
            (2, 20240101, 5 * GB, 4 * GB, 994_999_999, 0, 0),
            (3, 20240101, 5_000_000, 0, 0, 5_000_000, None),
            (4, 20240101, GB, GB, 0, 0, 0),
            (5, 20240101, 4_999_999, 0, 0, 0, 0),
            service="Postpaid",
            **zero_traffic,
        ),
    )
    expected = [(1, 2, 2.5, 0.5, 1.5, "BETA_4G"), (2, 1, 5.0, 0.0, 4.0, "OWN_4G")]
    assert_rows(
        dominant_network(spark, source),
        [*expected, (3, 1, 0.01, 0.01, 0.0, "SIN TRAFICO")],
    )


def test_postpaid_base(spark, warehouse):
    start_date = at("2024-01-31 23:00")
    postpaid = {"service": "Postpaid"}
    source = warehouse(
        subscriber_month=rows(
            "row_id subscriber_id msisdn start_date plan_key client_flagged",
            (10, 1, 300, start_date, 1, 0),
            (11, 1, 301, start_date, 1, 1),
            (12, 1, 302, None, 1, 0),
            (13, 2, None, None, 99, None),
            (14, 3, 303, start_date, 1, 0),
            **POSTPAID_IN_FEBRUARY,
        )
        + rows(
            "row_id subscriber_id end_date",
            (15, 4, at("2024-02-28 23:59:59")),
            **POSTPAID_IN_FEBRUARY,
        )
        + rows(
            "row_id subscriber_id period msisdn start_date movement_type",
            (1, 1, 202401, 999, start_date, NEW_LINE),
            (2, 1, 202312, 301, None, PORT_IN),
            (3, 2, 202401, None, None, NEW_LINE),
            (30, 3, 202403, 303, start_date, NEW_LINE),
            movement="ACTIVACION",
            **postpaid,
        )
        + rows(
            "row_id subscriber_id end_date movement_type",
            (20, 1, at("2024-03-15 23:59:59"), PORT_OUT),
            (21, 2, at("2024-03-16"), VOLUNTARY),
            period=202403,
            movement="DESCONEXION",
            state="Termination",
            **postpaid,
        ),
        offer_catalog=rows("offer_key price", (1, 50.0)),
    )
    expected = [
        (1, 11, 301, 1, 29, 50.0, PORT_IN, PORT_OUT, 1, 1, 1),
        (2, 13, None, 0, None, 0.0, MIGRATION_IN, VOLUNTARY, 1, 0, 0),
        (3, 14, 303, 0, 29, 50.0, MIGRATION_IN, RETAINED, 0, 0, 0),
    ]
    assert_rows(postpaid_base(spark, source), expected)


def test_postpaid_mart_derived_columns(spark, warehouse):
    subscribers = [(1, 1, 301, at("2024-01-15"), 1), (2, 2, 302, None, None)]
    source = warehouse(
        subscriber_month=rows(
            "row_id subscriber_id msisdn start_date plan_key",
            *subscribers,
            **POSTPAID_IN_FEBRUARY,
        ),
        data_day=rows(
            "ymd bytes_total",
            (20240120, 8 * GB),
            (20240210, 6 * GB),
            subscriber_id=1,
            service="Postpaid",
        ),
        line_event=rows(
            "entry_id kind subscriber_id msisdn",
            (1, "rival_sms", None, 301),
            (2, "called_rival", 1, None),
            (3, "rival_sms", None, 302),
            ts=at("2024-02-20"),
        ),
        offer_catalog=rows("offer_key price", (1, 60.0)),
    )
    derived_columns = [
        "months_active",
        "gb_change",
        "gb_dropped",
        "attracted",
        "lifetime_spend",
    ]
    derived_columns += [f"gb_per_fee_{suffix}" for suffix in ("30d", "usual", "change")]
    expected = [
        (1, 1.5, -0.25, 1, 1, 90.0, 3.0, 4.0, -1.0),
        (2, 0.0, 0.0, 0, 0, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_rows(
        postpaid_churn_mart(spark, source).select(LINE_ID, *derived_columns), expected
    )


def test_migration_table(spark, warehouse):
    prepaid_tenure = {
        "start_date": at("2024-03-29"),
        "end_date": at("2024-03-31 12:00"),
        "period": 202403,
    }
    source = warehouse(
        subscriber_month=rows(
            "row_id subscriber_id",
            (1, 1),
            (2, 2),
            service="Prepaid",
            movement_type=MIGRATION_OUT,
            **prepaid_tenure,
        )
        + rows(
            "row_id subscriber_id period plan_key dealer_key",
            (3, 1, 202403, 99, 99),
            (4, 1, 202403, 1, 1),
            (5, 2, 202402, 1, 1),
            service="Postpaid",
            movement_type=MIGRATION_IN,
        ),
        recharge=rows(
            "subscriber_id ts amount",
            (1, at("2024-03-31 23:00"), 1.5),
            (1, at("2024-03-02"), 1000.0),
            (1, at("2024-03-01 23:59:59"), 4000.0),
            (1, at("2024-01-02"), 10_000.0),
            (1, at("2024-01-01 23:59:59"), 777.0),
            (1, at("2024-04-01"), 777.0),
            (2, at("2024-03-30"), None),
        ),
        bill=rows(
            "bill_id subscriber_id pay_ts state",
            (1, 1, None, "open"),
            (2, 1, None, "reissued"),
            (3, 1, at("2024-04-30"), "paid"),
            (4, 2, at("2024-04-30"), "paid"),
        ),
        model_score=rows(
            "score_id prediction",
            (1, 0),
            (2, 1),
            subscriber_id=2,
            model="quality",
            pred_ymd=20240330,
        ),
        offer_catalog=rows("offer_key name price", (1, "PLAN M", 50.0)),
        dealer=rows("dealer_key dealer_name channel", (1, "A|B", "SHOP")),
    )
    postpaid_values = ("PLAN M", 50.0, "SHOP", "A|B", "reissued", None)
    expected = [
        (
            1,
            1,
            202403,
            None,
            3,
            0,
            1001.5,
            4000.0,
            10_000.0,
            5000.0,
            "2. 5k-10k",
            *postpaid_values,
        ),
        (2, 2, 202403, None, 3, 1, 0.0, 0.0, 0.0, 0.0, "1. 0-5K", *[None] * 6),
    ]
    assert_rows(migration_table(spark, source), expected)


def test_port_gap_bands(spark, warehouse):
    source = warehouse(
        port_event=rows(
            "port_id msisdn created",
            # Gaps of 1 and 2 months between ports, the second rounded up from 1.5; their mean also rounds up.
            *[(1, 301, at("2024-01-02"))] * 2,
            (2, 301, at("2024-02-01")),
            (3, 302, at("2024-03-17")),
            (4, 302, at("2024-03-17 00:00:01")),
            (5, 302, None),
            (6, 303, at("2023-09-04")),
            (7, 304, at("2023-09-04 00:00:01")),
        ),
        subscriber_month=rows(
            "row_id msisdn period movement",
            (1, 301, 202402, "DESCONEXION"),
            (2, 301, 202402, "ACTIVACION"),
            (3, 303, 202401, RETAINED),
        ),
    )
    expected = [
        (2, "2", 1, 1, 1),
        (1, "1", 0, 0, 1),
        (1, ">6", 1, 0, 1),
        (1, "4-6", 0, 0, 1),
    ]
    assert_rows(port_gap_bands(spark, source), expected)


def test_campaign_details(spark, warehouse):
    source = warehouse(
        subscriber_month=rows(
            "row_id subscriber_id",
            (1, 1),
            (2, 2),
            (3, 3),
            service="Prepaid",
            period=202403,
        ),
        # Sales 1 and 5 fall just outside the 90-day window. The unexpired sale has a null package name.
        package_sale=rows(
            "sale_id ts package price channel expires",
            (1, at("2023-12-20 23:59:59"), "A", 900.0, "shop", None),
            (2, at("2023-12-21"), "B", 5.0, "web", None),
            (3, at("2024-02-19"), "B", None, "web", None),
            (4, at("2024-03-19"), None, 5.0, "app", at("2024-03-20")),
            (5, at("2024-03-20"), "A", 900.0, "shop", at("2024-04-20")),
            subscriber_id=1,
        ),
        recharge=rows(
            "event_id ts",
            (1, at("2024-03-01 23:00")),
            (2, at("2024-03-10 02:30")),
            subscriber_id=1,
        ),
        voice_day=rows(
            "subscriber_id ymd", (1, 20240219), (2, 20240218), (3, 20240320)
        ),
        data_day=rows(
            "subscriber_id ymd bytes_total department municipality",
            (1, 20240218, 99, None, "A"),
            (1, 20240218, 7, "S", "A"),
            (1, 20231221, 7, "N", "Z"),
            (2, 20240319, None, "N", "A"),
        ),
    )
    campaign_df = prepaid_campaign_table(spark, source)
    package_columns = "last_package favourite_package_30 favourite_count_30 favourite_count_90 active_from active_until"
    assert_rows(
        campaign_df.filter("subscriber_id < 3").select(
            LINE_ID, *package_columns.split()
        ),
        [(1, None, "B", 1, 2, 20240319, 20240320), (2, None, None, 0, 0, None, None)],
    )
    behaviour_columns = "spend_channel channel_spend count_channel channel_sales recharge_hour department municipality"
    assert_rows(
        campaign_df.select(LINE_ID, *behaviour_columns.split(), "traffic_kind"),
        [
            (1, "app", 5.0, "web", 2, 2, "N", "Z", "voice"),
            (2, None, 0.0, None, 0, None, "N", "A", "data"),
            (3, None, 0.0, None, 0, None, None, None, "none"),
        ],
    )


def test_campaign_lookback_window_respects_intraday_cutoff(spark, warehouse):
    timestamps = [
        "2023-12-21 11:59",
        "2023-12-21 12:00",
        "2024-03-20 11:59",
        "2024-03-20 12:00",
    ]
    sales = [
        (index, at(timestamp), 10.0**index)
        for index, timestamp in enumerate(timestamps)
    ]
    source = warehouse(
        subscriber_month=rows(
            "row_id subscriber_id", (1, 1), service="Prepaid", period=202403
        ),
        package_sale=rows("sale_id ts price", *sales, subscriber_id=1, channel="app"),
    )
    campaign_df = prepaid_campaign_table(spark, source, at("2024-03-20 12:00"))
    assert_rows(campaign_df.select("spend_90", "channel_spend"), [(110.0, 110.0)])


def test_topup_window_recharges(spark, warehouse):
    source = warehouse(
        # Score 9 has no matching top-up, but still counts as the line's first score.
        model_score=rows(
            "score_id pred_ymd version",
            (9, 20231201, "V1"),
            (1, 20231229, "V2"),
            (2, 20231229, None),
            model="topup",
            subscriber_id=1,
        ),
        recharge=rows(
            "event_id subscriber_id ts",
            (1, 1, at("2023-12-28 23:59:59")),
            (2, 1, at("2023-12-29")),
            (3, 1, at("2024-01-03 23:59:59")),
            (4, 1, at("2024-01-04")),
            (5, 2, at("2023-12-30")),
        ),
    )
    matched_df = topup_window_recharges(spark, source).select(
        "score_id", "nth", "event_id"
    )
    assert_rows(matched_df, [(1, 2, 2), (1, 2, 3), (2, 3, 2), (2, 3, 3)])


def test_movement_rows_filters_by_period_and_type(spark, warehouse):
    source = warehouse(
        subscriber_month=rows(
            "row_id service period movement_type dealer_key",
            (1, "Prepaid", 202401, PORT_OUT, 1),
            (2, "Prepaid", 202402, PORT_OUT, 7),
            (3, "Prepaid", 202402, RETAINED, None),
            (4, "Postpaid", 202402, PORT_OUT, 1),
        ),
        dealer=rows("dealer_key dealer_name", (1, "-2")),
    )
    assert_rows(
        movement_rows(spark, source).select("row_id", "dealer_name"),
        [(1, "-2"), (2, None), (3, None)],
    )
    assert_rows(movement_rows(spark, source, 202402, PORT_OUT).select("row_id"), [(2,)])
