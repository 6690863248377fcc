"""Known answers on the two-ticker scenario: cost basis, holdings, income, profit, timeline."""

from __future__ import annotations

import datetime as dt

import pytest
from ledgerlens.operators.cost_basis import (
    latest_cost_basis,
    replay_events,
    replay_positions,
    running_cost_basis,
)
from ledgerlens.operators.currency import convert_ledger_currency, rate_lookup
from ledgerlens.operators.pivot import pivot_year_month
from ledgerlens.schema import LEDGER
from tests.scenario import END, by_key, scenario_inputs

D = END


@pytest.fixture(scope="module")
def inputs(spark):
    return scenario_inputs(spark)


def test_running_average_cost_follows_sells_and_split(inputs):
    rows = running_cost_basis(inputs.ledger, inputs.splits).orderBy("ticker", "date", "seq").collect()
    appl = [(r.action, round(r.average_price, 5), round(r.accrued_qty, 4)) for r in rows if r.ticker == "APPL"]
    assert appl == [("Buy", 107.48, 5.7), ("Sell", 107.48, 2.7), ("Buy", 98.03, 13.2)]
    googl = [(round(r.average_price, 5), r.accrued_qty) for r in rows if r.ticker == "GOOGL"]
    assert googl == [
        (34.45, 8.0), (34.36667, 18.0), (34.02727, 22.0), (34.64375, 32.0),
        (34.64375, 28.0), (34.64375, 20.0), (69.2875, 10.0),
    ]


def test_latest_cost_basis_applies_later_split(inputs):
    latest = by_key(latest_cost_basis(inputs.ledger, inputs.splits, dt.date(2024, 5, 13)), "ticker")
    assert latest["GOOGL"].accrued_qty == 9.0
    assert latest["GOOGL"].average_price == pytest.approx(68.73333, abs=1e-5)


def test_conversion_to_usd_and_missing_rate(spark, inputs):
    rows = [
        (1, i, D, "Buy", "GOOGL", 1.0, amount, amount, 0.0, 0.0, "Uk", currency, "Stock")
        for i, (amount, currency) in enumerate([(4397.45, "BRL"), (2094.56, "GBP"), (10.0, "EUR")])
    ]
    converted = by_key(
        convert_ledger_currency(spark.createDataFrame(rows, LEDGER), inputs.fx_rates, "USD", D), "seq"
    )
    assert round(converted[0].amount, 2) == 923.46
    assert round(converted[1].amount, 2) == 2576.31
    assert converted[2].amount == 10.0 and converted[2].rate == 1.0
    assert {r.currency for r in converted.values()} == {"USD"}


# The summary at each 30-day snapshot up to the end date.
EXPECTED_TIMELINE = [
    ("2024-04-13", 612.64, 592.52, -20.12, 0.0, 0.0, -20.12, 387.36),
    ("2024-05-13", 1231.24, 897.35, -333.89, 0.0, 0.0, -333.89, -231.24),
    ("2024-06-12", 908.8, 585.5, -323.3, 1.34, 81.36, -240.6, 173.9),
    ("2024-07-12", 2042.6, 1744.71, -297.89, 1.34, 81.36, -215.19, -959.9),
    ("2024-08-11", 2402.6, 1914.06, -488.54, 3.26, 81.36, -403.92, -1317.98),
    ("2024-09-10", 2264.02, 1846.32, -417.7, 6.01, 84.38, -327.31, -1173.63),
    ("2024-09-27", 1986.87, 1710.84, -276.03, 6.01, 98.43, -171.59, -882.43),
]


def test_split_stored_in_the_ledger_is_replayed(spark):
    rows = [
        (1, 1, dt.date(2024, 1, 2), "Buy", "X", 10.0, 5.0, 50.0, 0.0, 0.0, "Usa", "USD", "Stock"),
        (1, 2, dt.date(2030, 1, 2), "Split", "X", 2.0, 0.0, 0.0, 0.0, 0.0, "NA", "USD", "Stock"),
    ]
    ledger = spark.createDataFrame(rows, LEDGER)
    splits = spark.createDataFrame([], "ticker string, date date, ratio double")
    latest = latest_cost_basis(ledger, splits, dt.date(2024, 6, 1)).collect()
    assert [(r.average_price, r.accrued_qty) for r in latest] == [(2.5, 20.0)]
