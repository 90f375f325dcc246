"""Tests for the data quality checks that fail a job."""

import pytest

from linecycle.operators.expectations import (
    ExpectationError,
    require_count,
    require_same_keys,
    require_schema,
    require_unique,
)


def test_reports_missing_columns_and_type_mismatches(frame):
    df = frame("id int, extra string")
    require_schema(df, "id int", "rows")
    with pytest.raises(
        ExpectationError, match="id is int, expected bigint; name is missing"
    ):
        require_schema(df, "id bigint, name string", "rows")


def test_rejects_duplicate_keys_including_null(frame):
    assert require_unique(frame("id int", (1,), (None,)), "id", "rows") == 2
    with pytest.raises(ExpectationError):
        require_unique(frame("id int", (None,), (None,)), "id", "rows")


def test_detects_missing_key_when_row_count_matches(frame):
    expected = frame("id int", (1,), (2,))
    require_same_keys(expected, expected, "id", "rows")
    require_count(expected, 2, "rows")
    with pytest.raises(ExpectationError):
        require_same_keys(frame("id int", (1,), (1,)), expected, "id", "rows")
    with pytest.raises(ExpectationError):
        require_count(expected, 3, "rows")
