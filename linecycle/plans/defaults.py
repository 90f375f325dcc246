"""Default reporting dates and periods for jobs."""

from datetime import date, datetime

# The latest month in the warehouse, the previous month, and the first day after the latest month.
CURRENT_PERIOD = 202403
CLOSED_PERIOD = 202402
REPORT_DAY = date(2024, 4, 1)

# Traffic before this day is rolled up into one row per month.
DAILY_TRAFFIC_START = date(2024, 1, 1)

# Daily scoring and campaigns.
RUN_DAY = date(2024, 3, 20)
RUN_TIME = datetime(2024, 3, 20)
CYCLE_CHECK_TIME = datetime(2024, 3, 3)

# The production top-up model, its training dates and its out-of-time validation dates.
TOPUP_MODEL_VERSION = "V2.1"
TRAINING_DAYS = (date(2024, 2, 3), date(2024, 2, 26))
VALIDATION_DAYS = (date(2024, 3, 10), date(2024, 3, 11))

# Churn data marts.
POSTPAID_SNAPSHOT_DAY = date(2024, 2, 29)
PREPAID_MART_PERIOD = 202401

# Campaign lists.
LIST_PERIOD = 202312
POPUP_PERIOD = 202401

# Number portability.
PORT_HISTORY_START = date(2022, 1, 1)
PORT_REVIEW_TIME = datetime(2024, 3, 17)
RIDER_CALLS_START = date(2024, 2, 15)

SEED = 42
