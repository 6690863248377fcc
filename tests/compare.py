"""Comparing a Spark result with expected rows, tolerant of float noise."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _normal(value):
    if value is None or value is pd.NaT or value is pd.NA or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        # pandas turns DATE columns into midnight datetimes; compare those as dates
        return value.date() if value.time() == dt.time(0) else value
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_normal(v) for v in row) for row in frame[columns].itertuples(index=False, name=None)]


def _sort_key(row: tuple):
    return tuple((v is None, "" if v is None else (round(v, 4) if isinstance(v, float) else v)) for v in row)


def _close(a, b, atol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= atol + 1e-9 * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, atol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows; doubles equal within ``atol`` plus 1e-9 relative."""
    columns = list(expected.columns)
    assert list(actual.columns) == columns, (list(actual.columns), columns)
    got = sorted(rows_of(actual, columns), key=_sort_key)
    want = sorted(rows_of(expected, columns), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b, atol) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
