"""Profit per ticker, returns, valuation audit and dividend check on small inputs with known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from ledgerlens.plans.performance import (
    dividend_check,
    money_weighted_return,
    profit_by_ticker,
    solve_return,
    valuation_audit,
)
from tests.scenario import ACCOUNT, END, by_key, ledger_rows, scenario_inputs


@pytest.fixture(scope="module")
def inputs(spark):
    return scenario_inputs(spark)


def test_profit_by_ticker_adds_sales_holdings_and_income(spark, inputs):
    rows = by_key(profit_by_ticker(inputs, "USD", END), "ticker")
    appl, googl = rows["APPL"], rows["GOOGL"]
    assert set(rows) == {"APPL", "GOOGL"}
    assert (appl.is_open, appl.realized_profit, appl.paper_profit, appl.dividends) == (True, 81.36, 78.14, 2.75)
    assert appl.total_profit == pytest.approx(162.25, abs=0.011)
    assert (googl.paper_profit, googl.dividends) == (-354.18, 3.26)
    assert googl.realized_profit == pytest.approx(17.075, abs=0.006)


def test_profit_of_a_sold_out_ticker_stays(spark):
    events = [(1, "2024-01-02", "Buy", "APPL", 2.0, 10.0), (2, "2024-02-02", "Sell", "APPL", 2.0, 15.0)]
    row = profit_by_ticker(scenario_inputs(spark, ledger_rows(events=events)), "USD", END).first()
    assert (row.is_open, row.realized_profit, row.paper_profit, row.total_profit) == (False, 10.0, 0.0, 10.0)


def test_audit_shows_old_and_missing_quotes(spark):
    events = [(1, "2024-01-02", "Buy", "APPL", 2.0, 10.0), (2, "2024-02-02", "Buy", "NOQUOTE", 2.0, 15.0)]
    rows = by_key(valuation_audit(scenario_inputs(spark, ledger_rows(events=events)), "GBP", END), "ticker")
    age = (END - dt.date(2024, 1, 2)).days
    assert rows["APPL"][1:] == ("position", "APPL", "USD", dt.date(2024, 1, 2), age, "USD", False, False)
    assert rows["NOQUOTE"][4:] == (None, None, None, False, None)
    assert rows["Cash"][1:] == ("cash", "Cash", "USD", None, None, None, False, None)


def test_audit_shows_missing_rates(spark, inputs):
    rows = valuation_audit(inputs, "BRL", END).collect()  # the scenario has no rate into BRL
    assert all(row.rate_missing for row in rows)
    assert {row.quote_rate_missing for row in rows} == {True, None}


def test_dividends_count_shares_held_before_the_payout(spark):
    events = [
        (1, "2024-01-02", "Buy", "APPL", 2.0, 10.0),
        (2, "2024-03-01", "Buy", "APPL", 3.0, 10.0),
        (3, "2024-03-02", "Dividend", "APPL", 1.0, 0.5),
        (4, "2024-05-01", "Sell", "APPL", 5.0, 10.0),
        (5, "2023-05-01", "Dividend", "OTHER", 1.0, 4.0),
    ]
    days = ["2024-01-02", "2024-03-01", "2024-05-01", "2024-06-01"]  # bought that day, before a buy, before a sale, sold out
    payouts = spark.createDataFrame(
        [("APPL", dt.date.fromisoformat(d), 1.0, "USD") for d in days], "ticker string, date date, price double, currency string"
    )
    rows = by_key(dividend_check(scenario_inputs(spark, ledger_rows(events=events)), payouts, "USD", END), "ticker")
    assert rows["APPL"] == (ACCOUNT, "APPL", 2024, 2, 7.0, 0.5, 6.5)
    assert rows["OTHER"] == (ACCOUNT, "OTHER", 2023, 0, 0.0, 4.0, -4.0)


def test_return_of_one_deposit_is_its_yearly_growth():
    assert solve_return(np.array([2.0]), np.array([100.0]), 121.0) == pytest.approx(0.1, abs=1e-9)
    assert solve_return(np.array([1.0]), np.array([100.0]), 50.0) == pytest.approx(-0.5, abs=1e-9)


def test_return_nearest_zero_counts_and_none_without_a_change_of_sides():
    # With x = 1 + r: (x - 1.05)(x - 1.0501)(x - 3) = 0, two solutions closer than the search grid.
    cubic = np.poly([1.05, 1.0501, 3.0])
    assert solve_return(np.array([3.0, 2.0, 1.0]), cubic[:3], -cubic[3]) == pytest.approx(0.05, abs=1e-6)
    assert solve_return(np.array([1.0]), np.array([100.0]), -5.0) is None
    assert solve_return(np.array([1.0]), np.array([0.0]), 0.0) is None


def test_return_of_accounts(spark, inputs):
    row = money_weighted_return(inputs, "USD", END).first()
    years = (END - dt.date(2024, 3, 14)).days / 365
    assert 1000 * (1 + row.annual_return) ** years == pytest.approx(row.end_value, abs=1e-3)
    no_flow = scenario_inputs(spark, ledger_rows(events=[(1, "2024-01-02", "Buy", "APPL", 2.0, 10.0)]))
    assert money_weighted_return(no_flow, "USD", END).first().annual_return is None
