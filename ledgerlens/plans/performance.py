"""How investments did, and how far the reported figures can be trusted.

Profit per ticker over its whole life, the yearly return on the money paid in,
dividends that should have arrived or can be expected, and an audit of the quotes
and rates behind a valuation.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import round2
from ledgerlens.operators.asof import quotes_as_of
from ledgerlens.operators.cash import capital_flow, capital_invested, cash_balances
from ledgerlens.operators.cost_basis import POSITION_KEY, latest_cost_basis, replay_events, replay_positions
from ledgerlens.operators.currency import convert_ledger_currency, rate_lookup, with_rate
from ledgerlens.operators.income import income_rows
from ledgerlens.operators.market import DAY_OF_TS
from ledgerlens.operators.positions import paper_profit_columns
from ledgerlens.operators.realized import REALIZED_CONVERTED_CTE, REALIZED_PROFIT_CTE
from ledgerlens.operators.realized import realized_profit, realized_profit_converted
from ledgerlens.plans.inputs import ReportInputs
from ledgerlens.plans.portfolio import PORTFOLIO_INPUT_CTES, market_prices, merged_holdings, portfolio_positions
from ledgerlens.plans.summary import portfolio_totals, replayed_as_of
from ledgerlens.plans.trades import with_later_splits
from ledgerlens.schema import BUY, CASH_POSITION, DEPOSIT, DIVIDEND, SELL, WITHDRAW
from ledgerlens.session import materialize

# Yearly returns are looked for between these two, as fractions.
LOWEST_RETURN, HIGHEST_RETURN = -0.99, 10.0
RETURN_STEPS = 1024


def profit_by_ticker(inputs: ReportInputs, target: str, as_of: dt.date) -> DataFrame:
    """Realized profit, paper profit and income of every ticker an account ever traded or earned on.

    Each part adds its rows to one union, so a single aggregate brings them
    together and a ticker needs no row in any particular part.
    """
    rates = rate_lookup(inputs.fx_rates, target, as_of)
    replayed = replayed_as_of(inputs, as_of)

    def part(rows: DataFrame, **values: Column) -> DataFrame:
        none = {"is_open": F.lit(False), "realized_profit": F.lit(0.0), "paper_profit": F.lit(0.0), "dividends": F.lit(0.0)}
        return rows.select("account_id", "ticker", *[v.alias(name) for name, v in (none | values).items()])

    held = merged_holdings(replayed.where(F.col("is_last")), rates)
    held = held.join(market_prices(inputs.quotes, rates, as_of), "ticker", "left").fillna(0.0, ["market_price"])
    sales = realized_profit_converted(realized_profit(replayed, as_of), rates, target)
    income = income_rows(convert_ledger_currency(inputs.ledger, inputs.fx_rates, target, as_of), as_of)
    parts = (
        part(replayed.where(F.col("action").isin(BUY, SELL)))
        .unionByName(part(sales, realized_profit=F.col("profit")))
        .unionByName(part(paper_profit_columns(held), is_open=F.lit(True), paper_profit=F.col("paper_profit")))
        .unionByName(part(income, dividends=F.col("income")))
    )
    sums = parts.groupBy("account_id", "ticker").agg(
        F.max("is_open").alias("is_open"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("realized_profit", "paper_profit", "dividends")],
    )
    total = F.col("realized_profit") + F.col("paper_profit") + F.col("dividends")
    return sums.select(
        "account_id",
        "ticker",
        "is_open",
        round2(F.col("realized_profit")).alias("realized_profit"),
        round2(F.col("paper_profit")).alias("paper_profit"),
        round2(F.col("dividends")).alias("dividends"),
        round2(total).alias("total_profit"),
    )


def valuation_audit(inputs: ReportInputs, target: str, as_of: dt.date) -> DataFrame:
    """One row per amount in a portfolio's value: the quote behind it, its age, and missing rates.

    The portfolio report values a holding without a quote at 0 and converts at 1
    where a rate is missing; both show here.
    """
    known = rate_lookup(inputs.fx_rates, target, as_of).select("from_currency")

    def with_missing(rows: DataFrame, currency: str, name: str) -> DataFrame:
        # One row per currency code, so the lookup is small whatever the ledger's size.
        lookup = F.broadcast(known.select(F.col("from_currency").alias("known_currency")))
        joined = rows.join(lookup, F.col(currency) == F.col("known_currency"), "left")
        return joined.withColumn(name, F.col("known_currency").isNull()).drop("known_currency")

    quotes = quotes_as_of(inputs.quotes, as_of).select(
        "ticker", F.col("date").alias("quote_date"), F.col("currency").alias("quote_currency")
    )
    held = latest_cost_basis(inputs.ledger, inputs.splits, as_of).where(F.col("accrued_qty") > 0)
    positions = held.select("account_id", F.lit("position").alias("kind"), "ticker", "currency").join(quotes, "ticker", "left")
    cash = cash_balances(inputs.ledger, as_of).select("account_id", F.lit("cash").alias("kind"), "ticker", "currency")
    rows = with_missing(positions.unionByName(cash, allowMissingColumns=True), "currency", "rate_missing")
    rows = with_missing(rows, "quote_currency", "quote_rate_missing")
    return rows.select(
        "account_id",
        "kind",
        "ticker",
        "currency",
        "quote_date",
        F.date_diff(F.lit(as_of), F.col("quote_date")).alias("quote_age_days"),
        "quote_currency",
        "rate_missing",
        F.when(F.col("quote_currency").isNotNull(), F.col("quote_rate_missing")).alias("quote_rate_missing"),
    )


def dividend_check(inputs: ReportInputs, dividends: DataFrame, target: str, as_of: dt.date) -> DataFrame:
    """Dividends due for the shares held before each payout, against those in the ledger, by year.

    ``dividends`` holds the market's payouts per share.  A position's quantity
    stands from the day after a trade to the next trade's day, so each payout
    meets one state of each position; a ticker's payouts travel as one list,
    which the calendar bounds.
    """
    rates = rate_lookup(inputs.fx_rates, target, as_of)
    events = replay_events(inputs.ledger, inputs.splits, as_of).withColumn("day", F.col("date"))
    of_day = replay_positions(events, bucket="day").where(F.col("is_bucket_last"))
    following = Window.partitionBy(*POSITION_KEY).orderBy("date")
    held = of_day.select("account_id", "ticker", "accrued_qty", "date", F.lead("date").over(following).alias("until"))
    held = materialize(held.where(F.col("accrued_qty") > 0), "held-shares")

    due = with_rate(dividends.where(F.col("date") <= F.lit(as_of)), "currency", rates)
    due = due.groupBy("ticker", "date").agg(
        F.coalesce(F.sum(F.col("price") * F.col("rate")), F.lit(0.0)).alias("per_share"), F.count("*").alias("payouts")
    )
    due = due.groupBy("ticker").agg(F.collect_list(F.struct("date", "per_share", "payouts")).alias("due"))

    def stands(payout: Column) -> Column:
        return (payout["date"] > F.col("date")) & (F.col("until").isNull() | (payout["date"] <= F.col("until")))

    met = held.join(due, "ticker").select("account_id", "ticker", "accrued_qty", F.explode(F.filter("due", stands)).alias("p"))
    # Written first, so that the join can split a ticker that very many accounts hold.
    met = materialize(met.select("account_id", "ticker", "accrued_qty", "p.*"), "shares-at-payouts")
    expected = met.groupBy("account_id", "ticker", "date", "payouts").agg(
        F.sum(F.col("accrued_qty") * F.col("per_share")).alias("expected")
    )
    paid = convert_ledger_currency(inputs.ledger, inputs.fx_rates, target, as_of).where(
        (F.col("action") == DIVIDEND) & (F.col("date") <= F.lit(as_of))
    )
    both = expected.withColumn("received", F.lit(0.0)).unionByName(
        paid.select(
            "account_id", "ticker", "date", F.lit(0).cast("long").alias("payouts"), F.lit(0.0).alias("expected"),
            F.coalesce("amount", F.lit(0.0)).alias("received"),
        )
    )
    sums = both.groupBy("account_id", "ticker", F.year("date").alias("year")).agg(
        F.sum("payouts").alias("payouts"), F.sum("expected").alias("expected"), F.sum("received").alias("received")
    )
    return sums.select(
        "account_id",
        "ticker",
        "year",
        "payouts",
        round2(F.col("expected")).alias("expected"),
        round2(F.col("received")).alias("received"),
        round2(F.col("expected") - F.col("received")).alias("missing"),
    )


def dividend_forecast(inputs: ReportInputs, dividends: DataFrame, target: str, as_of: dt.date) -> DataFrame:
    """Dividends to expect in the year after ``as_of``: last year's payouts again, for the shares held now.

    Held shares count every split, so a payout's amount per share is restated by the splits after it.
    """
    held = latest_cost_basis(inputs.ledger, inputs.splits, as_of).where(F.col("accrued_qty") > 0)
    held = held.groupBy("account_id", "ticker").agg(F.sum("accrued_qty").alias("shares"))
    recent = dividends.where((F.col("date") > F.date_sub(F.lit(as_of), 365)) & (F.col("date") <= F.lit(as_of)))
    payouts = with_rate(with_later_splits(recent, inputs.splits), "currency", rate_lookup(inputs.fx_rates, target, as_of))
    payouts = payouts.select(
        "ticker", F.date_add("date", 365).alias("date"), (F.col("price") / F.col("split_factor")).alias("per_share"), "currency", "rate"
    )
    return held.join(payouts, "ticker").select(
        "account_id", "ticker", "date", "shares", "per_share", "currency",
        (F.col("shares") * F.col("per_share") * F.col("rate")).alias("expected"),
    )


def _root(values, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Where ``values`` changes its sign between each ``low`` and ``high``, by bisection."""
    sign = np.sign(values(low))
    for _ in range(60):
        middle = (low + high) / 2
        before = np.sign(values(middle)) == sign
        low, high = np.where(before, middle, low), np.where(before, high, middle)
    return (low + high) / 2


def solve_return(years: np.ndarray, flows: np.ndarray, end_value: float) -> float | None:
    """The yearly return at which ``flows``, each growing for its ``years``, add up to ``end_value``.

    Of several solutions the one nearest 0 counts.  There is none unless the
    lowest and the highest return miss the end value on different sides.
    """

    def gap(growth: np.ndarray) -> np.ndarray:
        return np.exp(np.outer(growth, years)) @ flows - end_value

    def slope(growth: np.ndarray) -> np.ndarray:
        return np.exp(np.outer(growth, years)) @ (flows * years)

    grid = np.linspace(np.log1p(LOWEST_RETURN), np.log1p(HIGHEST_RETURN), RETURN_STEPS)
    missed = np.sign(gap(grid[[0, -1]]))
    if missed[0] * missed[1] >= 0:
        return None
    # Two solutions may lie between neighbours on the grid; the turning point between them tells.
    turns = np.flatnonzero(np.diff(np.sign(slope(grid))))
    grid = np.sort(np.append(grid, _root(slope, grid[turns], grid[turns + 1])))
    signs = np.sign(gap(grid))
    at = np.flatnonzero(signs[:-1] != signs[1:])
    found = np.expm1(_root(gap, grid[at], grid[at + 1]))
    return float(found[np.abs(found).argmin()])


def money_weighted_return(inputs: ReportInputs, target: str, as_of: dt.date) -> DataFrame:
    """Each account's value and the yearly return on the money paid in and taken out.

    An account's deposits and withdrawals are added up by day first, so the list
    that is solved for has at most one entry per calendar day.
    """
    converted = convert_ledger_currency(inputs.ledger, inputs.fx_rates, target, as_of)
    accounts = capital_invested(converted, as_of).select("account_id")
    totals = portfolio_totals(portfolio_positions(inputs, target, as_of)).fillna(0.0)
    moved = converted.where(F.col("action").isin(DEPOSIT, WITHDRAW) & (F.col("date") <= F.lit(as_of)))
    by_day = moved.groupBy("account_id", "date").agg(F.sum(capital_flow(F.col("action"), F.col("amount"))).alias("flow"))
    years = F.date_diff(F.lit(as_of), F.col("date")) / 365
    flows = by_day.groupBy("account_id").agg(F.sort_array(F.collect_list(F.struct(years.alias("years"), "flow"))).alias("flows"))

    @F.pandas_udf("double")
    def annual_return(years: pd.Series, flows: pd.Series, end_value: pd.Series) -> pd.Series:
        solved = [None if t is None else solve_return(t, c, e) for t, c, e in zip(years, flows, end_value)]
        return pd.Series(solved, dtype="float64")

    end_value = F.coalesce(F.col("market_value") + F.col("uninvested_cash"), F.lit(0.0))
    valued = accounts.join(totals, "account_id", "left").select("account_id", end_value.alias("end_value"))
    return valued.join(flows, "account_id", "left").select(
        "account_id", "end_value", annual_return("flows.years", "flows.flow", "end_value").alias("annual_return")
    )


# Reference SQL for tests (DuckDB), for report date 2024-06-28 and target USD.


def _cents(value: str) -> str:
    return f"CAST(round(CAST(CAST({value} AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)"


PROFIT_BY_TICKER_SQL = f"""{PORTFOLIO_INPUT_CTES},
{REALIZED_PROFIT_CTE},
{REALIZED_CONVERTED_CTE},
tickers AS (
    SELECT account_id, ticker FROM replayed WHERE action IN ('Buy', 'Sell')
    UNION
    SELECT account_id, ticker FROM income
),
sums AS (
    SELECT t.account_id, t.ticker,
           EXISTS (SELECT 1 FROM latest l WHERE l.account_id = t.account_id AND l.ticker = t.ticker AND l.accrued_qty > 0) AS is_open,
           coalesce((SELECT sum(profit) FROM realized_converted r WHERE r.account_id = t.account_id AND r.ticker = t.ticker), 0) AS realized,
           coalesce((SELECT sum(paper_profit) FROM portfolio_rows p WHERE p.account_id = t.account_id AND p.ticker = t.ticker), 0) AS paper,
           coalesce((SELECT sum(income) FROM income i WHERE i.account_id = t.account_id AND i.ticker = t.ticker), 0) AS dividends
    FROM tickers t
)
SELECT account_id, ticker, is_open, {_cents("realized")} AS realized_profit, {_cents("paper")} AS paper_profit,
       {_cents("dividends")} AS dividends, {_cents("realized + paper + dividends")} AS total_profit
FROM sums"""

VALUATION_AUDIT_SQL = f"""{PORTFOLIO_INPUT_CTES},
amounts AS (
    SELECT l.account_id, 'position' AS kind, l.ticker, l.currency, q.date AS quote_date, q.currency AS quote_currency
    FROM latest l LEFT JOIN quotes_as_of q ON l.ticker = q.ticker
    WHERE l.accrued_qty > 0
    UNION ALL
    SELECT account_id, 'cash', '{CASH_POSITION}', currency, NULL, NULL FROM cash_balances
)
SELECT account_id, kind, ticker, currency, quote_date,
       CAST(DATE '2024-06-28' - quote_date AS INTEGER) AS quote_age_days, quote_currency,
       NOT EXISTS (SELECT 1 FROM rates r WHERE r.from_currency = a.currency) AS rate_missing,
       CASE WHEN quote_currency IS NOT NULL
            THEN NOT EXISTS (SELECT 1 FROM rates r WHERE r.from_currency = a.quote_currency) END AS quote_rate_missing
FROM amounts a"""

DIVIDEND_CHECK_SQL = f"""{PORTFOLIO_INPUT_CTES},
newest_dividends AS (
    SELECT symbol, {DAY_OF_TS} AS date, arg_max(amount, {{'l': loaded_at, 'a': amount}}) AS price
    FROM dividend_events GROUP BY symbol, date
),
payouts AS (
    SELECT v.ticker, d.date, d.price * coalesce(r.rate, 1) AS per_share
    FROM newest_dividends d JOIN venues v ON d.symbol = v.venue_symbol
    LEFT JOIN rates r ON v.currency = r.from_currency
    WHERE d.date <= DATE '2024-06-28'
),
shares AS (
    SELECT p.ticker, p.date, p.per_share, e.account_id, e.currency, arg_max(e.accrued_qty, e.rn) AS held
    FROM payouts p JOIN replayed e ON e.ticker = p.ticker AND e.date < p.date
    GROUP BY ALL
),
expected AS (
    SELECT account_id, ticker, date, per_share * sum(greatest(held, 0)) AS expected
    FROM shares GROUP BY account_id, ticker, date, per_share HAVING sum(greatest(held, 0)) > 0
),
both_sides AS (
    SELECT account_id, ticker, year(date) AS year, 1 AS payouts, coalesce(expected, 0) AS expected, CAST(0 AS DOUBLE) AS received FROM expected
    UNION ALL
    SELECT account_id, ticker, year(date), 0, 0, coalesce(amount, 0) FROM converted
    WHERE action = 'Dividend' AND date <= DATE '2024-06-28'
)
SELECT account_id, ticker, CAST(year AS INTEGER) AS year, CAST(sum(payouts) AS BIGINT) AS payouts, {_cents("sum(expected)")} AS expected,
       {_cents("sum(received)")} AS received, {_cents("sum(expected) - sum(received)")} AS missing
FROM both_sides GROUP BY account_id, ticker, year"""

DIVIDEND_FORECAST_SQL = f"""{PORTFOLIO_INPUT_CTES},
newest_dividends AS (
    SELECT symbol, {DAY_OF_TS} AS date, arg_max(amount, {{'l': loaded_at, 'a': amount}}) AS price
    FROM dividend_events GROUP BY symbol, date
),
payouts AS (
    SELECT v.ticker, d.date, v.currency,
           d.price / coalesce((SELECT product(ratio) FROM splits s WHERE s.ticker = v.ticker AND s.date > d.date), 1) AS per_share
    FROM newest_dividends d JOIN venues v ON d.symbol = v.venue_symbol
    WHERE d.date > DATE '2024-06-28' - 365 AND d.date <= DATE '2024-06-28'
),
held_shares AS (SELECT account_id, ticker, sum(accrued_qty) AS shares FROM latest WHERE accrued_qty > 0 GROUP BY account_id, ticker)
SELECT h.account_id, h.ticker, p.date + 365 AS date, h.shares, p.per_share, p.currency,
       h.shares * p.per_share * coalesce(r.rate, 1) AS expected
FROM held_shares h JOIN payouts p ON h.ticker = p.ticker LEFT JOIN rates r ON p.currency = r.from_currency"""
