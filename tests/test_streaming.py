"""The streaming jobs over files landed by the test, stopped and restarted between rounds.

The export lines and market rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from ledgerlens.operators.market import normalize_quotes
from ledgerlens.schema import BARS, DIVIDEND_EVENTS, INSTRUMENTS, LEDGER, SCHWAB_ROWS, SPLIT_EVENTS, T212_LINES
from ledgerlens.streaming.ledger_stream import read_rejected_lines, start_ledger_stream
from ledgerlens.streaming.market_stream import read_published, start_market_stream

H = "Action,Time,ISIN,Ticker,Name,No. of shares,Price / share,Total,Notes,ID"


def _schwab(account, path, line_no, date, action, amount):
    return (account, path, line_no, date, action, "ABC", "ABC CORP", "1", amount.lstrip("-"), "", amount)


def _ts(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, 14, 30, tzinfo=dt.timezone.utc).timestamp())


def test_stream_market_newest_load_wins_in_any_order(spark):
    run = tempfile.mkdtemp(prefix="stream-market-")
    instruments = spark.createDataFrame(
        [("ABC", "US0000000001", "Abc", "Usa", dt.date(2020, 1, 1), None),
         ("LDN", "GB0000000002", "Ldn", "Uk", dt.date(2020, 1, 1), None)], INSTRUMENTS
    )
    day1, day2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    t0 = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    later = t0 + dt.timedelta(days=30)
    rounds = [
        [("ABC", _ts(day2), 20.0, 1, t0), ("LDN.L", _ts(day1), 1500.0, 1, t0)],
        [("ABC", _ts(day1), 11.0, 1, later), ("ABC", _ts(day2), 19.0, 1, t0)],   # revision, then a tie
        [("ABC", _ts(day1), 10.0, 1, t0), ("ABC", _ts(day1), None, 1, later)],   # stale reload, null close
    ]
    empty_splits = spark.createDataFrame([], SPLIT_EVENTS)
    empty_dividends = spark.createDataFrame([], DIVIDEND_EVENTS)
    all_bars = []
    for bars in rounds:
        all_bars += bars
        spark.createDataFrame(bars, BARS).coalesce(1).write.mode("append").parquet(f"{run}/bars")
        empty_splits.write.mode("append").parquet(f"{run}/splits")
        empty_dividends.write.mode("append").parquet(f"{run}/dividends")
        query = start_market_stream(
            spark, instruments, f"{run}/bars", f"{run}/splits", f"{run}/dividends",
            f"{run}/tables", f"{run}/checkpoint", max_files_per_trigger=1,
        )
        query.awaitTermination()
    streamed = {(r.ticker, r.date): (r.price, r.currency)
                for r in read_published(spark, f"{run}/tables", "quotes").collect()}
    batch = {(r.ticker, r.date): (r.price, r.currency)
             for r in normalize_quotes(spark.createDataFrame(all_bars, BARS), instruments).collect()}
    assert streamed == batch
    assert streamed[("ABC", day1)] == (11.0, "USD")
    assert streamed[("ABC", day2)] == (20.0, "USD")
    assert streamed[("LDN", day1)] == (15.0, "GBP")
    assert read_published(spark, f"{run}/tables", "splits").count() == 0


def test_stream_market_publishes_earlier_bars_of_instruments_listed_later(spark):
    run = tempfile.mkdtemp(prefix="stream-listed-")
    abc = ("ABC", "US0000000001", "Abc", "Usa", dt.date(2020, 1, 1), None)
    new = ("NEW", "US0000000003", "New", "Usa", dt.date(2024, 1, 1), None)
    t0 = dt.datetime(2024, 5, 5, tzinfo=dt.timezone.utc)
    bars = [("ABC", _ts(dt.date(2024, 1, 2)), 1.0, 1, t0), ("NEW", _ts(dt.date(2024, 1, 2)), 2.0, 1, t0), ("NEW", _ts(dt.date(2024, 3, 1)), 3.0, 1, t0)]
    spark.createDataFrame(bars, BARS).coalesce(1).write.parquet(f"{run}/bars")
    spark.createDataFrame([], SPLIT_EVENTS).write.parquet(f"{run}/splits")
    spark.createDataFrame([], DIVIDEND_EVENTS).write.parquet(f"{run}/dividends")
    for listed, expected in ([abc], {("ABC", 1.0)}), ([abc, new], {("ABC", 1.0), ("NEW", 2.0), ("NEW", 3.0)}):
        start_market_stream(
            spark, spark.createDataFrame(listed, INSTRUMENTS), f"{run}/bars", f"{run}/splits", f"{run}/dividends",
            f"{run}/tables", f"{run}/checkpoint",
        ).awaitTermination()
        assert {(r.ticker, r.price) for r in read_published(spark, f"{run}/tables", "quotes").collect()} == expected


def test_file_delivered_twice_at_once_is_quarantined_once(spark):
    run = tempfile.mkdtemp(prefix="stream-twice-")
    lines = [(2, "t/2/a.csv", 1, H), (2, "t/2/a.csv", 2, "Lending interest,2023-05-02 10:00:00,,,,,,0.1,,2")]
    spark.createDataFrame([], SCHWAB_ROWS).write.parquet(f"{run}/schwab")
    spark.createDataFrame(lines + lines, T212_LINES).coalesce(1).write.parquet(f"{run}/t212")
    start_ledger_stream(
        spark, spark.createDataFrame([], LEDGER), f"{run}/schwab", f"{run}/t212", f"{run}/ledger", f"{run}/rejected",
        f"{run}/checkpoint",
    ).awaitTermination()
    assert read_rejected_lines(spark, f"{run}/rejected").count() == 1
