"""Schema definitions for the warehouse tables."""

TABLES: dict[str, str] = {
    # One row per line, month and movement. A row may be reloaded with a higher row_id.
    "subscriber_month": """
        row_id bigint, subscriber_id bigint, period int, service string, movement string,
        movement_type string, state string, msisdn bigint, client_key bigint, dealer_key bigint,
        plan_key bigint, start_date timestamp_ntz, end_date timestamp_ntz, port_origin string,
        port_destination string, revenue double, bill_cycle string, rfm_segment string, free_wallet double,
        client_region string, client_gender string, client_flagged int, id_kind string""",
    # One row per top-up.
    "recharge": """
        event_id bigint, subscriber_id bigint, ts timestamp_ntz, amount double, service string,
        load_ymd int""",
    # One row per package purchase.
    "package_sale": """
        sale_id bigint, subscriber_id bigint, ts timestamp_ntz, package_key bigint, package string,
        price double, expires timestamp_ntz, channel string, service string""",
    # Calls by line, day and direction, with no unique key; duration is in minutes.
    "voice_day": """
        subscriber_id bigint, ymd int, service string, direction string, calls int, duration double,
        normal_calls int, error_calls int""",
    # Total and per-network bytes by line, day and location, with no unique key.
    "data_day": """
        subscriber_id bigint, ymd int, service string, bytes_total bigint, own_4g bigint, own_3g bigint,
        alfa_3g bigint, beta_3g bigint, beta_4g bigint, gama_3g bigint, other_3g bigint, department string,
        municipality string""",
    # One row per postpaid invoice; paid is negative once the invoice is paid.
    "bill": """
        bill_id bigint, subscriber_id bigint, bill_ts timestamp_ntz, bill_no int, debt double,
        long_distance double, paid double, balance double, pay_ts timestamp_ntz, days_late int,
        state string""",
    # One row per prediction of the 'quality', 'topup' or 'gross_churn' model; probability is a percentage.
    "model_score": """
        score_id bigint, model string, subscriber_id bigint, period int, pred_ymd int, prediction int,
        version string, probability double, amount double, dealer_key bigint, start_ymd int""",
    # The national number portability registry. Rows with the same port_id are duplicates.
    "port_event": "port_id bigint, msisdn bigint, created timestamp_ntz, holder string, donor string",
    # The customer care and marketing log; which columns are populated depends on kind.
    "line_event": """
        entry_id bigint, kind string, ts timestamp_ntz, subscriber_id bigint, msisdn bigint, other_id bigint,
        topic string, detail string, seconds int, note string""",
    # Monthly reports of expired prepaid balances; pre_balance is negative.
    "balance_expiry": "period int, subs_id string, pre_balance double, charge double",
    # One row per point of sale; dealer_name is not unique.
    "dealer": """
        dealer_key bigint, dealer_name string, channel string, subchannel string, region string, city string,
        store string""",
    # One row per plan or package; duration is a package's validity in days.
    "offer_catalog": """
        offer_key bigint, kind string, name string, commercial_type string, price double, code int,
        duration int""",
}

# The event time column of each event table. Parquet predicate pushdown doesn't support timestamp_ntz, so these
# tables should be partitioned by one or both of the optional integer columns below, derived from the event time.
EVENT_TIME_COLUMNS = {
    "recharge": "ts",
    "package_sale": "ts",
    "line_event": "ts",
    "bill": "bill_ts",
}
EVENT_PERIOD = "event_period"
EVENT_YMD = "event_ymd"
