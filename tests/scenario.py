"""A small two-ticker account with known answers, built in memory for the tests.

The rows and the results expected of them are a known scenario and belong
together; do not change one without the other.  One account deposits 1000 USD, trades
GOOGL and APPL over six months, collects three dividends, and GOOGL splits
one-for-two (ratio 0.5) on the last day.  Prices are flat: GOOGL 33.87 and
APPL 103.95.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans.inputs import ReportInputs
from ledgerlens.schema import FX_RATES, LEDGER, QUOTES, SPLITS

ACCOUNT = 1
END = dt.date(2024, 9, 27)

# (seq, date, action, ticker, qty, price); amount = qty * price, all USD.
EVENTS = [
    (0, "2024-03-14", "Deposit", "GOOGL", 1.0, 1000.0),
    (7, "2024-03-21", "Buy", "APPL", 5.7, 107.48),
    (1, "2024-04-15", "Buy", "GOOGL", 8.0, 34.45),
    (8, "2024-04-22", "Buy", "GOOGL", 10.0, 34.3),
    (2, "2024-05-16", "Dividend", "GOOGL", 1.0, 1.34),
    (9, "2024-05-23", "Sell", "APPL", 3.0, 134.6),
    (3, "2024-06-17", "Buy", "GOOGL", 4.0, 32.5),
    (10, "2024-06-24", "Buy", "APPL", 10.5, 95.6),
    (4, "2024-07-18", "Buy", "GOOGL", 10.0, 36.0),
    (11, "2024-07-25", "Dividend", "GOOGL", 1.0, 1.92),
    (5, "2024-08-19", "Sell", "GOOGL", 4.0, 35.4),
    (12, "2024-08-26", "Dividend", "APPL", 1.0, 2.75),
    (6, "2024-09-20", "Sell", "GOOGL", 8.0, 36.4),
]
SPLIT_EVENTS = [("GOOGL", "2024-09-27", 0.5)]
PRICES = {"GOOGL": 33.87, "APPL": 103.95}
# Rates into USD and GBP, dated within the three-day lookback of END.
RATES = [("USD", "GBP", 0.87), ("GBP", "USD", 1.23), ("BRL", "USD", 0.21), ("BRL", "GBP", 0.18)]


def ledger_rows(account: int = ACCOUNT, events=EVENTS) -> list[tuple]:
    return [
        (account, seq, dt.date.fromisoformat(day), action, ticker, qty, price, qty * price,
         0.0, 0.0, "Usa", "USD", "Stock")
        for seq, day, action, ticker, qty, price in events
    ]


def scenario_inputs(spark: SparkSession, rows: list[tuple] | None = None) -> ReportInputs:
    ledger = spark.createDataFrame(rows if rows is not None else ledger_rows(), LEDGER)
    quotes = spark.createDataFrame(
        [(ticker, dt.date(2024, 1, 2), price, "USD") for ticker, price in PRICES.items()], QUOTES
    )
    fx = spark.createDataFrame(
        [(END - dt.timedelta(days=1), src, dst, rate) for src, dst, rate in RATES], FX_RATES
    )
    splits = spark.createDataFrame(
        [(ticker, dt.date.fromisoformat(day), ratio) for ticker, day, ratio in SPLIT_EVENTS], SPLITS
    )
    return ReportInputs(ledger=ledger, quotes=quotes, fx_rates=fx, splits=splits)


def by_key(df: DataFrame, *keys: str) -> dict:
    return {tuple(row[k] for k in keys) if len(keys) > 1 else row[keys[0]]: row for row in df.collect()}
