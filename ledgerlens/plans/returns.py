"""Each account's return by month, and what the same money would be worth in one chosen security.

Shares are restated by all later splits, so what a position holds is a running
sum of its trades, and all months come from one pass.  Every window runs over
the months of a position or an account, which the calendar bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import round2, signed_cash_amount
from ledgerlens.operators.asof import fx_rates_on_dates, quotes_on_dates
from ledgerlens.operators.cash import capital_flow
from ledgerlens.operators.cost_basis import POSITION_KEY, replay_events
from ledgerlens.plans.inputs import ReportInputs
from ledgerlens.plans.timeline import convert_on_day
from ledgerlens.schema import BUY, DEPOSIT, IGNORE, SPLIT, WITHDRAW
from ledgerlens.session import materialize

# A return needs at least this much money at work.
LEAST_CAPITAL = 0.01


def month_end(date: Column, end: dt.date) -> Column:
    """The last day of the month of ``date``, or ``end`` in the month of ``end``."""
    return F.least(F.last_day(date), F.lit(end))


def at_days_rate(rows: DataFrame, inputs: ReportInputs, target: str) -> DataFrame:
    """Attach ``rate``: that of ``currency`` into ``target`` on the row's own ``as_of``, 1 when there is none."""
    rates = fx_rates_on_dates(inputs.fx_rates, target, rows.select("as_of"))
    return convert_on_day(rows, "currency", rates.toDF("_cur", "_day", "_rate"))


def month_grid(ledger: DataFrame, end: dt.date) -> DataFrame:
    """``(account_id, as_of)``: every month's end from an account's first ledger row to ``end``."""
    first = ledger.where(F.col("date") <= F.lit(end)).groupBy("account_id").agg(F.min("date").alias("first"))
    months = F.sequence(F.trunc("first", "month"), F.lit(end), F.expr("interval 1 month"))
    return first.select("account_id", F.explode(months).alias("month")).select("account_id", month_end(F.col("month"), end).alias("as_of"))


def restated_trades(inputs: ReportInputs, end: dt.date) -> DataFrame:
    """Trades up to ``end`` with ``change``: the shares they add or take, after all later splits of the position."""
    events = replay_events(inputs.ledger, inputs.splits, end).withColumn("position", F.struct(*POSITION_KEY))
    splits = events.where(F.col("action") == SPLIT).groupBy("position").agg(
        F.array_sort(F.collect_list(F.struct("date", "seq", "qty"))).alias("splits")
    )
    later = F.filter("splits", lambda s: F.struct(s["date"], s["seq"]) > F.struct("date", "seq"))
    factor = F.coalesce(F.aggregate(later, F.lit(1.0), lambda product, s: product * s["qty"]), F.lit(1.0))
    signed = F.when(F.col("action") == BUY, F.col("qty")).otherwise(-F.col("qty"))
    return events.where(F.col("action") != SPLIT).join(splits, "position", "left").select(
        "position.*", "date", (signed * factor).alias("change")
    )


def month_balances(changes: DataFrame, keys: list[str], end: dt.date) -> DataFrame:
    """``(*keys, as_of, balance)``: the sum of all ``change`` so far at every month's end since the first."""
    months = changes.groupBy(*keys, month_end(F.col("date"), end).alias("as_of")).agg(F.sum("change").alias("change"))
    by_month = Window.partitionBy(*keys).orderBy("as_of")
    spans = months.select(
        *keys, "as_of", F.sum("change").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("balance"),
        F.coalesce(F.add_months(F.trunc(F.lead("as_of").over(by_month), "month"), -1), F.lit(end)).alias("until"),
    )
    lasting = F.sequence(F.trunc("as_of", "month"), F.col("until"), F.expr("interval 1 month"))
    return spans.where(F.col("balance") != 0).select(*keys, "balance", F.explode(lasting).alias("month")).select(
        *keys, month_end(F.col("month"), end).alias("as_of"), "balance"
    )


def month_values(inputs: ReportInputs, target: str, end: dt.date) -> DataFrame:
    """``(account_id, as_of, end_value)``: holdings at market value plus cash, at every month's end."""
    held = month_balances(restated_trades(inputs, end), POSITION_KEY, end).where(F.col("balance") > 0)
    held = materialize(held.groupBy("account_id", "ticker", "as_of").agg(F.sum("balance").alias("shares")), "month-holdings")
    prices = at_days_rate(materialize(quotes_on_dates(inputs.quotes, held), "month-prices"), inputs, target)
    prices = prices.select("ticker", "as_of", (F.col("price") * F.col("rate")).alias("price"))
    moves = inputs.ledger.where((F.col("date") <= F.lit(end)) & (F.col("action") != IGNORE)).select(
        "account_id", "currency", "date", signed_cash_amount(F.col("action"), F.col("amount")).alias("change")
    )
    cash = at_days_rate(materialize(month_balances(moves, ["account_id", "currency"], end), "month-cash"), inputs, target)
    parts = (
        held.join(prices, ["ticker", "as_of"]).select("account_id", "as_of", (F.col("shares") * F.col("price")).alias("value"))
        .unionByName(cash.select("account_id", "as_of", (F.col("balance") * F.col("rate")).alias("value")))
        .unionByName(month_grid(inputs.ledger, end).withColumn("value", F.lit(0.0)))
    )
    return parts.groupBy("account_id", "as_of").agg(F.sum("value").alias("end_value"))


def paid_in(inputs: ReportInputs, target: str, end: dt.date) -> DataFrame:
    """``(account_id, day, flow)``: deposits minus withdrawals by day, converted at that day's rate."""
    rows = inputs.ledger.where((F.col("date") <= F.lit(end)) & F.col("action").isin(DEPOSIT, WITHDRAW))
    days = rows.groupBy("account_id", "currency", F.col("date").alias("as_of")).agg(
        F.sum(capital_flow(F.col("action"), F.col("amount"))).alias("flow")
    )
    converted = at_days_rate(materialize(days, "flows-by-day"), inputs, target)
    return converted.groupBy("account_id", F.col("as_of").alias("day")).agg(F.sum(F.col("flow") * F.col("rate")).alias("flow"))


def monthly_returns(inputs: ReportInputs, target: str, end: dt.date) -> DataFrame:
    """Gain, return and compounded growth of every account in every month.

    A month's return is its gain over the money at work: the value at its start
    plus each payment, weighted by the share of the month it was there.  It is null
    where hardly any money was, and growth ends where more than everything was lost.
    """
    date = month_end(F.col("day"), end)
    weight = F.date_diff(date, F.col("day")) / F.dayofmonth(date)
    flows = paid_in(inputs, target, end).groupBy("account_id", date.alias("as_of")).agg(
        F.sum("flow").alias("net_deposits"), F.sum(F.col("flow") * weight).alias("weighted")
    )
    by_month = Window.partitionBy("account_id").orderBy("as_of")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    months = month_values(inputs, target, end).join(flows, ["account_id", "as_of"], "left").fillna(0.0, ["net_deposits", "weighted"])
    months = months.withColumn("start_value", F.coalesce(F.lag("end_value").over(by_month), F.lit(0.0)))
    months = months.withColumn("gain", F.col("end_value") - F.col("start_value") - F.col("net_deposits"))
    at_work = F.col("start_value") + F.col("weighted")
    months = months.withColumn("return_rate", F.when(at_work > LEAST_CAPITAL, F.col("gain") / at_work))
    growth = F.product(1 + F.coalesce("return_rate", F.lit(0.0))).over(so_far) - 1
    lost = F.coalesce(F.min("return_rate").over(so_far) < -1, F.lit(False))
    return months.select(
        "account_id",
        F.col("as_of").alias("date"),
        *[round2(F.col(c)).alias(c) for c in ("start_value", "net_deposits", "gain", "end_value")],
        F.round("return_rate", 6).alias("return_rate"),
        F.round(F.when(~lost, growth), 6).alias("growth"),
    )


def benchmark_comparison(inputs: ReportInputs, target: str, end: dt.date, benchmark: str) -> DataFrame:
    """Every account's value by month beside that of the same payments put into ``benchmark``.

    A payment buys at its own day's price, and a withdrawal sells.  Money paid on a
    day without a price stays cash.  Dividends and costs don't count.
    """
    values = materialize(month_values(inputs, target, end), "month-values")
    flows = materialize(paid_in(inputs, target, end), "payments")
    days = flows.select(F.col("day").alias("as_of")).union(values.select("as_of")).distinct()
    quotes = inputs.quotes.where(F.col("ticker") == benchmark)
    prices = materialize(quotes_on_dates(quotes, days.withColumn("ticker", F.lit(benchmark))), "benchmark-prices")
    prices = at_days_rate(prices, inputs, target).select("as_of", (F.col("price") * F.col("rate")).alias("price"))
    priced = flows.withColumnRenamed("day", "as_of").join(prices, "as_of", "left")
    has_price = F.coalesce(F.col("price") > 0, F.lit(False))
    bought = priced.groupBy("account_id", month_end(F.col("as_of"), end).alias("as_of")).agg(
        F.sum(F.when(has_price, F.col("flow") / F.col("price"))).alias("units"), F.sum(F.when(~has_price, F.col("flow"))).alias("cash")
    )
    so_far = Window.partitionBy("account_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    units, cash = (F.coalesce(F.sum(c).over(so_far), F.lit(0.0)) for c in ("units", "cash"))
    months = values.join(bought, ["account_id", "as_of"], "left").join(prices, "as_of", "left")
    months = months.withColumn("benchmark_value", units * F.coalesce("price", F.lit(0.0)) + cash)
    return months.select(
        "account_id",
        F.col("as_of").alias("date"),
        round2(F.col("end_value")).alias("end_value"),
        round2(F.col("benchmark_value")).alias("benchmark_value"),
        round2(F.col("end_value") - F.col("benchmark_value")).alias("advantage"),
    )
