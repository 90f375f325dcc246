"""Tests for column expressions and date arithmetic, with a focus on boundary cases."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit

from linecycle.functions.aggregates import count_distinct_days, first_by, last_by
from linecycle.functions.dates import (
    add_periods,
    date_from_key,
    day_key,
    days_between,
    hour_index,
    moment,
    rounded_days_between,
    rounded_months_between,
)
from linecycle.functions.identifiers import extract_national_number, repair_id
from linecycle.functions.labels import Bins, label_by_substring, recode
from linecycle.functions.numbers import (
    gigabyte_hundredths,
    percent,
    safe_divide,
    deterministic_uniform,
)
from linecycle.functions.spans import (
    DateRange,
    first_day,
    last_day,
    to_period,
    shift_period,
    to_ymd,
)


@pytest.fixture
def check(frame):
    """Return a helper asserting that an expression over column ``x`` maps each key of ``expected`` to its value."""

    def assert_expression(expression, dtype, expected):
        results = (
            frame(f"x {dtype}", *[(value,) for value in expected])
            .select(expression)
            .toArrow()[0]
            .to_pylist()
        )
        assert dict(zip(expected, results)) == expected

    return assert_expression


def test_add_periods_crosses_year_boundaries(check):
    check(add_periods("x", 1), "int", {202311: 202312, 202312: 202401, None: None})
    check(add_periods("x", -13), "int", {202401: 202212, 202402: 202301})


def test_converts_to_and_from_date_keys(check):
    check(
        date_from_key("x"),
        "int",
        {20240229: date(2024, 2, 29), 20231231: date(2023, 12, 31), None: None},
    )
    check(
        day_key("x"),
        "timestamp_ntz",
        {datetime(2023, 12, 31, 23, 59, 59, 999_999): 20231231, None: None},
    )


def test_time_differences_keep_fractional_days_and_ignore_dst(check):
    noon = datetime(2024, 3, 9, 12)
    expected = {
        datetime(2024, 3, 10, 12): 1.0,
        datetime(2024, 3, 10): 0.5,
        datetime(2024, 3, 9, 6): -0.25,
    }
    check(days_between(moment(noon), "x"), "timestamp_ntz", expected)
    hours = hour_index("x") - hour_index(moment(noon))
    check(
        hours,
        "timestamp_ntz",
        {datetime(2024, 3, 10, 2, 30): 14, datetime(2024, 3, 10, 12, 59): 24},
    )


def test_half_days_round_away_from_zero(check):
    start = datetime(2024, 1, 10)
    offsets = {
        timedelta(days=2.5): 3,
        timedelta(days=-2.5): -3,
        timedelta(days=2.5, microseconds=-1): 2,
    }
    expected = {start + offset: days for offset, days in offsets.items()}
    check(rounded_days_between(moment(start), "x"), "timestamp_ntz", expected)


def test_months_round_half_up_to_one_decimal(check):
    start = datetime(2022, 1, 1)
    expected = {
        start + timedelta(days=3 * (3 * tenths + 1.5)): (tenths + 1) / 10
        for tenths in range(80)
    }
    check(
        rounded_months_between(moment(start), "x", parts=3), "timestamp_ntz", expected
    )


@given(st.dates(date(1990, 1, 1), date(2090, 1, 1)), st.integers(-50, 50))
def test_periods_are_contiguous_and_shifts_are_reversible(day, months):
    period = to_period(day)
    assert first_day(period) <= day <= last_day(period)
    assert (
        to_period(last_day(period) + timedelta(days=1))
        == shift_period(period, 1)
        != period
    )
    assert shift_period(shift_period(period, months), -months) == period


def test_shift_period_rejects_invalid_month():
    with pytest.raises(ValueError):
        shift_period(202313, 1)


def test_date_range_bounds_are_inclusive(check):
    date_range = DateRange.before(date(2024, 1, 3), 5)
    assert date_range == DateRange(date(2023, 12, 29), date(2024, 1, 2))
    check(
        date_range.contain_key("x"),
        "int",
        {20231228: False, 20231229: True, 20240102: True, 20240103: False},
    )
    expected = {
        datetime(2023, 12, 29): True,
        datetime(2024, 1, 2, 23, 59, 59): True,
        datetime(2024, 1, 3): False,
    }
    check(date_range.contain("x"), "timestamp_ntz", expected)
    check(
        DateRange().contain("x"),
        "timestamp_ntz",
        {datetime(1900, 1, 1): True, None: False},
    )


def test_spreadsheet_ids_are_repaired_or_set_to_null(check):
    repairable = {
        "123.0": 123,
        "123 ": 123,
        "1234": 123,
        "123\n": 123,
        "122.5'": 122,
        "123.500": 124,
        "122.501'": 123,
    }
    malformed = dict.fromkeys(
        [
            "",
            "1",
            "#N/D",
            "5.00E+09",
            " 123.0",
            "-123.0",
            "123\n\n",
            "1" * 17,
            "١٢٣'",
            None,
        ]
    )
    check(repair_id("x"), "string", {**repairable, **malformed})


def test_extract_national_number_strips_any_two_character_prefix(check):
    valid = {"57300": 300, "+10042": 42, "57" + "9" * 18: 10**18 - 1}
    malformed = dict.fromkeys(
        ["57", "57 300", "57300\n", "57-300", "573e2", "57" + "9" * 19, None]
    )
    check(extract_national_number("x"), "string", {**valid, **malformed})


def test_boundary_value_falls_in_exactly_one_bin(check):
    labels = ["low", "middle", "high"]
    check(
        Bins([1, 5], labels).of("x"),
        "double",
        {0.9: "low", 1: "middle", 5: "high", None: None},
    )
    check(
        Bins([1, 5], labels, upper_included=True).of("x"),
        "double",
        {1: "low", 5: "middle", 5.1: "high"},
    )


@pytest.mark.parametrize(
    "edges, labels", [([1, 2], "ab"), ([2, 1], "abc"), ([1, 1], "abc")]
)
def test_rejects_invalid_bins(edges, labels):
    with pytest.raises(ValueError):
        Bins(edges, labels)


def test_recode_uses_exact_null_safe_matching(check):
    check(
        recode("x", {"a": "A", None: "none"}, "other"),
        "string",
        {"a": "A", "a ": "other", None: "none"},
    )


def test_label_by_substring_uses_first_matching_pattern(check):
    expression = label_by_substring("x", {"XS": "small", "X_L": "large"}, "other")
    check(
        expression,
        "string",
        {"X-L and XS": "small", "XXL": "large", "XL": "other", None: "other"},
    )


def test_division_by_zero_does_not_fail(check):
    check(safe_divide(lit(1), "x"), "int", {4: 0.25, 0: None, None: None})
    check(percent(lit(1), "x"), "int", {4: 25.0, 0: 0.0, None: 0.0})


def test_gigabytes_round_half_away_from_zero(check):
    expected = {
        4_999_999: 0,
        5_000_000: 1,
        1_005_000_000: 101,
        -5_000_000: -1,
        10**15 - 5_000_001: 10**8 - 1,
    }
    check(gigabyte_hundredths("x"), "bigint", {**expected, None: None})


def test_random_values_are_uniform_and_uncorrelated_across_seeds(spark):
    df = spark.range(20_000).select(
        deterministic_uniform(1, "id").alias("one"),
        deterministic_uniform(2, "id").alias("other"),
    )
    bin_counts = dict(df.groupBy(floor(10 * col("one"))).count().collect())
    assert bin_counts == pytest.approx(dict.fromkeys(range(10), 2_000), rel=0.08)
    assert abs(df.corr("one", "other")) < 0.03


def test_first_by_and_last_by_do_not_skip_nulls(frame):
    df = frame(
        "at int, id int, value string",
        (None, 9, "undated"),
        (1, 1, "first"),
        (2, 2, "tied"),
        (2, 3, None),
    )
    result_df = df.agg(
        last_by("value", "at", "id"),
        first_by("value", "at", "id"),
        last_by("value", "at", where=col("id") < 3),
    )
    assert tuple(result_df.first()) == (None, "undated", "tied")


@pytest.mark.parametrize("width", [5, 64, 65, 400])
def test_count_distinct_days_is_exact_for_any_window_width(frame, width):
    days = [
        date(2023, 12, 30) + timedelta(days=offset)
        for offset in range(width)
        if offset != 2
    ]
    df = frame("ymd int", *[(to_ymd(day),) for day in days * 2], (None,))
    assert df.agg(count_distinct_days("ymd", width)).first()[0] == width - 1
