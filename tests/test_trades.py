"""Tax lots, trade prices, missing history and the dividend forecast on small inputs with known answers."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace

import pytest

from ledgerlens.plans.performance import dividend_forecast
from ledgerlens.plans.trades import missing_history, tax_lots, trade_price_check
from ledgerlens.schema import SPLITS
from tests.scenario import END, by_key, ledger_rows, scenario_inputs


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def inputs_of(spark, events, splits=()):
    rows = [(ticker, day(date), ratio) for ticker, date, ratio in splits]
    return replace(scenario_inputs(spark, ledger_rows(events=events)), splits=spark.createDataFrame(rows, SPLITS))


def test_a_sale_closes_the_oldest_purchases_in_shares_after_splits(spark):
    events = [
        (1, "2024-01-02", "Buy", "APPL", 2.0, 10.0),
        (2, "2024-02-01", "Buy", "APPL", 6.0, 7.0),
        (3, "2024-03-01", "Sell", "APPL", 5.0, 9.0),
    ]
    lots = by_key(tax_lots(inputs_of(spark, events, [("APPL", "2024-01-15", 2.0)]), "USD", END), "buy_seq", "sell_seq")
    assert set(lots) == {(1, 3), (2, 3), (2, None)}
    assert lots[1, 3][5:] == (day("2024-01-02"), day("2024-03-01"), 4.0, 20.0, 36.0, 16.0, 59)
    assert lots[2, 3][7:] == (1.0, 7.0, 9.0, 2.0, 29)
    assert lots[2, None][5:] == (day("2024-02-01"), None, 5.0, 35.0, None, None, None)


def test_a_sale_closes_a_later_purchase_and_its_rest_stays_uncovered(spark):
    events = [(1, "2024-01-02", "Sell", "APPL", 3.0, 10.0), (2, "2024-02-02", "Buy", "APPL", 2.0, 15.0)]
    lots = by_key(tax_lots(inputs_of(spark, events), "USD", END), "buy_seq", "sell_seq")
    assert lots[2, 1][7:] == (2.0, 30.0, 20.0, -10.0, -31)
    assert lots[None, 1][7:] == (1.0, None, 10.0, None, None)


def fifo(events) -> dict:
    """Shares by (buy, sell), one share at a time."""
    lines = {
        action: [seq for seq, _, a, _, qty, _ in sorted(events, key=lambda e: (e[1], e[0])) if a == action for _ in range(int(qty))]
        for action in ("Buy", "Sell")
    }
    pairs: dict = {}
    for k in range(max(map(len, lines.values()))):
        pair = tuple(line[k] if k < len(line) else None for line in lines.values())
        pairs[pair] = pairs.get(pair, 0) + 1
    return pairs


@pytest.mark.parametrize("trades_at_once", [1, 100_000])
def test_lots_of_a_position_matched_in_one_range_or_many(spark, trades_at_once):
    draw = random.Random(5)
    events = [
        (seq, f"2024-0{draw.randint(1, 6)}-1{draw.randint(0, 9)}", draw.choice(["Buy", "Sell"]), "APPL", float(draw.choice([1, 2, 3, 90])), 10.0)
        for seq in range(300)
    ]
    lots = tax_lots(inputs_of(spark, events), "USD", END, trades_at_once).collect()
    assert {(lot.buy_seq, lot.sell_seq): lot.shares for lot in lots} == fifo(events)


def test_trade_prices_meet_the_quote_in_the_trades_own_currency_and_shares(spark):
    events = [
        (1, "2024-01-02", "Buy", "APPL", 1.0, 207.9),
        (2, "2024-09-27", "Buy", "APPL", 1.0, 10395.0),
        (3, "2024-01-01", "Buy", "APPL", 1.0, 5.0),
    ]
    rows = by_key(trade_price_check(inputs_of(spark, events, [("APPL", "2024-05-01", 2.0)]), END), "seq")
    assert rows[1].price_ratio == pytest.approx(1.0) and rows[1].quote_date == day("2024-01-02")
    assert rows[2].price_ratio == pytest.approx(100.0)
    assert rows[3][6:] == (None, None, None)  # older than the first quote


def test_trade_prices_have_no_market_price_without_a_rate(spark):
    base = scenario_inputs(spark)
    rows = [row[:11] + (currency,) + row[12:] for row, currency in zip(ledger_rows(events=[
        (1, "2024-09-27", "Buy", "APPL", 1.0, 90.4365), (2, "2024-03-01", "Buy", "APPL", 1.0, 90.0)]), ("GBP", "GBP"))]
    checked = by_key(trade_price_check(replace(base, ledger=spark.createDataFrame(rows, base.ledger.schema)), END), "seq")
    assert checked[1].market_price == pytest.approx(103.95 * 0.87)
    assert (checked[2].quote_date, checked[2].market_price) == (day("2024-01-02"), None)


def test_missing_history_looks_at_the_end_of_each_day(spark):
    events = [
        (1, "2024-01-01", "Deposit", "Cash", 1.0, 25.0),
        (2, "2024-01-02", "Sell", "APPL", 3.0, 10.0),
        (3, "2024-01-02", "Buy", "APPL", 3.0, 10.0),
        (4, "2024-02-01", "Sell", "GOOGL", 4.0, 1.0),
        (5, "2024-03-01", "Buy", "GOOGL", 6.0, 10.0),
        (6, "2024-04-01", "Deposit", "Cash", 1.0, 100.0),
    ]
    rows = by_key(missing_history(inputs_of(spark, events, [("GOOGL", "2024-02-10", 2.0)]), END), "ticker")
    assert set(rows) == {"GOOGL", "Cash"}  # the other ticker ends its day at 0
    assert rows["GOOGL"][4:] == (day("2024-02-01"), -8.0, -2.0)
    assert rows["Cash"][4:] == (day("2024-03-01"), -31.0, 69.0)


def test_forecast_repeats_last_years_payouts_for_the_shares_held_now(spark):
    events = [(1, "2024-08-01", "Buy", "APPL", 3.0, 10.0), (2, "2024-08-01", "Buy", "GOOGL", 1.0, 10.0), (3, "2024-08-02", "Sell", "GOOGL", 1.0, 10.0)]
    paid = [("APPL", "2023-09-28", 9.0), ("APPL", "2023-09-29", 1.0), ("APPL", "2024-09-27", 0.5), ("GOOGL", "2024-05-01", 1.0)]
    payouts = spark.createDataFrame([(t, day(d), p, "GBP") for t, d, p in paid], "ticker string, date date, price double, currency string")
    rows = by_key(dividend_forecast(inputs_of(spark, events, [("APPL", "2024-01-01", 2.0)]), payouts, "USD", END), "date")
    assert set(rows) == {day("2024-09-28"), day("2025-09-27")}
    first, second = rows[day("2024-09-28")], rows[day("2025-09-27")]
    assert (first.shares, first.per_share, first.expected) == pytest.approx((3.0, 0.5, 3 * 0.5 * 1.23))
    assert (second.per_share, second.expected) == pytest.approx((0.5, 3 * 0.5 * 1.23))


def test_empty_ledger_gives_no_rows(spark):
    base = scenario_inputs(spark)
    empty = replace(base, ledger=base.ledger.limit(0))
    assert tax_lots(empty, "USD", END).count() == trade_price_check(empty, END).count() == missing_history(empty, END).count() == 0
