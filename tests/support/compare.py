"""Helpers for order-insensitive row comparison and query plan inspection."""

import contextlib
import io
import math
from collections import defaultdict


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within the tolerance."""
    actual_rows = actual.collect() if hasattr(actual, "collect") else actual
    actual_rows, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    assert len(actual_rows) == len(expected)
    for row, expected_row in zip(actual_rows, expected):
        assert len(row) == len(expected_row)
        assert all(
            _values_equal(a, b, tolerance) for a, b in zip(row, expected_row)
        ), f"{row} != {expected_row}"


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
    return a == b
