"""One test per deliberate behaviour in edge cases.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators.cost_basis import latest_cost_basis, replay_events, replay_positions
from ledgerlens.operators.currency import rate_lookup
from ledgerlens.plans.inputs import ReportInputs
from ledgerlens.schema import FX_RATES, LEDGER, QUOTES, SPLITS

DAY = dt.date(2024, 6, 28)


def _row(seq, day, action, ticker, qty, price, currency="USD", amount=None):
    amount = qty * price if amount is None else amount
    return (1, seq, day, action, ticker, qty, price, amount, 0.0, 0.0, "Usa", currency, "Stock")


def _inputs(spark, rows, quotes=(), rates=(), splits=()):
    return ReportInputs(
        ledger=spark.createDataFrame(list(rows), LEDGER),
        quotes=spark.createDataFrame(list(quotes), QUOTES),
        fx_rates=spark.createDataFrame(list(rates), FX_RATES),
        splits=spark.createDataFrame(list(splits), SPLITS),
    )


def test_split_comes_before_that_days_trades(spark):
    inputs = _inputs(
        spark,
        [_row(1, dt.date(2024, 1, 2), "Buy", "X", 10.0, 10.0),
         _row(2, dt.date(2024, 3, 1), "Buy", "X", 10.0, 5.0)],
        splits=[("X", dt.date(2024, 3, 1), 2.0)],
    )
    rows = replay_positions(replay_events(inputs.ledger, inputs.splits)).orderBy("date", "seq").collect()
    assert [r.action for r in rows] == ["Buy", "Split", "Buy"]
    assert (rows[-1].average_price, rows[-1].accrued_qty) == (5.0, 30.0)
