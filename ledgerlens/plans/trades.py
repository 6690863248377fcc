"""What single trades tell: tax lots, prices that don't fit the market, and gaps in the history.

Shares of different days compare only after splits: a trade's shares are restated
by all later splits of its ticker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import round2, safe_divide, signed_cash_amount
from ledgerlens.operators.asof import fx_rates_on_dates, pair_rates_on_dates, quotes_on_dates
from ledgerlens.operators.cost_basis import POSITION_KEY, RUNNING_REPLAY_CTES, replay_events, replay_positions
from ledgerlens.operators.ledger import DEDUPED_LEDGER_CTE, usable_trades
from ledgerlens.operators.market import FX_RATES_CTE, QUOTES_CTE, SPLITS_CTE, VENUES_CTE
from ledgerlens.plans.inputs import ReportInputs
from ledgerlens.plans.timeline import convert_on_day
from ledgerlens.schema import BUY, CASH_POSITION, IGNORE, SELL
from ledgerlens.session import materialize

# Fewer shares than this are rounding noise.
LEAST_SHARES = 1e-6
# Positions with more trades than this are matched in up to 256 ranges of shares.
TRADES_AT_ONCE = 100_000
RANGES = 256


def with_later_splits(rows: DataFrame, splits: DataFrame) -> DataFrame:
    """Attach ``split_factor``: the product of the ratios of all splits of ``ticker`` after ``date``.

    A ticker's splits travel as one list, which has at most one entry a day.
    """
    lists = splits.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct("date", "ratio"))).alias("_splits"))
    later = F.filter("_splits", lambda s: s["date"] > F.col("date"))
    factor = F.aggregate(later, F.lit(1.0), lambda product, s: product * s["ratio"])
    return rows.join(lists, "ticker", "left").withColumn("split_factor", F.coalesce(factor, F.lit(1.0))).drop("_splits")


def _share_spans(trades: DataFrame) -> DataFrame:
    """Where each trade's shares ``begin`` and ``end`` among all shares its position bought, or sold.

    Days are summed first, so no task has to go through all trades of a position.
    """
    side = ["position", "action"]
    earlier_days = Window.partitionBy(*side).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = trades.groupBy(*side, "date").agg(F.sum("shares").alias("of_day"))
    days = days.select(*side, "date", F.coalesce(F.sum("of_day").over(earlier_days), F.lit(0.0)).alias("before"))
    earlier = Window.partitionBy(*side, "date").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.col("before") + F.coalesce(F.sum("shares").over(earlier), F.lit(0.0))
    spans = trades.join(days, [*side, "date"]).withColumn("begin", begin)
    return spans.select(
        *side, "begin", (F.col("begin") + F.col("shares")).alias("end"),
        F.struct("seq", "date", (F.col("value") / F.col("shares")).alias("price")).alias("trade"),
    )


def match_shares(trades: DataFrame, trades_at_once: int = TRADES_AT_ONCE) -> DataFrame:
    """Pair purchases with sales, first in first out: ``(position, buy, sell, shares)``.

    ``trades`` has ``position``, ``action``, ``date``, ``seq``, ``shares`` and
    ``value``.  Bought and sold shares are laid out on one line each.  Between two
    neighbouring places where a trade begins on either line, one purchase meets one
    sale, so a sort finds all pairs without comparing trades.  The line of a position with
    more than ``trades_at_once`` trades is cut at quantiles, and tasks share its ranges.
    ``buy`` or ``sell`` has null fields where the other side has no partner.
    """
    spans = materialize(_share_spans(trades), "share-spans")
    cuts = F.percentile_approx("begin", [i / RANGES for i in range(1, RANGES)])
    lines = spans.groupBy("position").agg(
        *[F.coalesce(F.max(F.when(F.col("action") == a, F.col("end"))), F.lit(0.0)).alias(a) for a in (BUY, SELL)],
        F.when(F.count("*") > trades_at_once, F.array_sort(F.array_distinct(cuts))).alias("cuts"),
    ).withColumn("cuts", F.coalesce("cuts", F.array().cast("array<double>")))
    lines = materialize(lines, "share-lines")
    nothing = F.lit(None).cast(spans.schema["trade"].dataType)
    # Behind its last trade each line goes on without one.
    rests = lines.select("position", F.explode(F.create_map(F.lit(BUY), BUY, F.lit(SELL), SELL)).alias("action", "begin"))
    rests = rests.withColumns({"end": F.lit(float("inf")), "trade": nothing})

    def range_of(place: Column, inclusive: bool) -> Column:
        return F.size(F.filter("cuts", lambda c: c <= place if inclusive else c < place))

    parts = spans.unionByName(rests).join(lines.select("position", "cuts"), "position")
    first = range_of(F.col("begin"), True)
    parts = parts.withColumn("range", F.explode(F.sequence(first, F.greatest(first, range_of(F.col("end"), False)))))
    parts = parts.withColumn("begin", F.greatest("begin", F.get("cuts", F.col("range") - 1)))
    in_range = Window.partitionBy("position", "range").orderBy("begin", "end")
    so_far = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def current(action: str) -> Column:
        return F.last(F.when(F.col("action") == action, F.struct("trade")), ignorenulls=True).over(so_far)["trade"]

    until = F.coalesce(F.lead("begin").over(in_range), F.get("cuts", F.col("range")))
    pairs = parts.select("position", current(BUY).alias("buy"), current(SELL).alias("sell"), (until - F.col("begin")).alias("shares"))
    pairs = pairs.where((F.col("shares") > 0) & (F.col("buy").isNotNull() | F.col("sell").isNotNull()))
    return pairs.groupBy("position", "buy", "sell").agg(F.sum("shares").alias("shares")).where(F.col("shares") >= LEAST_SHARES)


def tax_lots(inputs: ReportInputs, target: str, as_of: dt.date, trades_at_once: int = TRADES_AT_ONCE) -> DataFrame:
    """Every sale with the purchases it closes, first in first out, and what is still open.

    The k-th share a position sold closes the k-th it bought, even one bought
    later.  Money converts at the rate of each trade's own day, 1 where there is none.
    """
    trades = usable_trades(inputs.ledger).where((F.col("date") <= F.lit(as_of)) & (F.col("qty") > 0))
    trades = with_later_splits(trades, inputs.splits).withColumn("as_of", F.col("date"))
    rates = fx_rates_on_dates(inputs.fx_rates, target, trades.select("as_of")).toDF("_cur", "_day", "_rate")
    trades = convert_on_day(trades, "currency", rates).select(
        F.struct(*POSITION_KEY).alias("position"), "action", "date", "seq",
        (F.col("qty") * F.col("split_factor")).alias("shares"), (F.col("price") * F.col("qty") * F.col("rate")).alias("value"),
    )
    lots = match_shares(materialize(trades, "converted-trades"), trades_at_once)
    cost, proceeds = (F.col(f"{side}.price") * F.col("shares") for side in ("buy", "sell"))
    return lots.select(
        "position.*",
        F.col("buy.seq").alias("buy_seq"),
        F.col("sell.seq").alias("sell_seq"),
        F.col("buy.date").alias("buy_date"),
        F.col("sell.date").alias("sell_date"),
        F.round("shares", 4).alias("shares"),
        round2(cost).alias("cost"),
        round2(proceeds).alias("proceeds"),
        round2(proceeds - cost).alias("gain"),
        F.date_diff("sell.date", "buy.date").alias("held_days"),
    )


def trade_price_check(inputs: ReportInputs, as_of: dt.date) -> DataFrame:
    """The price of every trade beside the market's on its day, in the trade's currency and shares.

    ``price_ratio`` is near 1 for a correct trade and near 100 for pence booked
    as pounds.  Without a quote or an exchange rate there is no market price.
    """
    trades = usable_trades(inputs.ledger).where(F.col("date") <= F.lit(as_of)).select(
        "account_id", "seq", "date", "ticker", "currency", "price"
    )
    quotes = quotes_on_dates(inputs.quotes, trades.select("ticker", F.col("date").alias("as_of"))).select(
        "ticker", F.col("as_of").alias("date"), F.col("price").alias("quote"), F.col("currency").alias("from_currency"), "quote_date"
    )
    # Stored, so that the rates needed are known without looking up the quotes again.
    quoted = materialize(with_later_splits(trades, inputs.splits).join(quotes, ["ticker", "date"], "left"), "quoted-trades")
    quoted = quoted.withColumns({"to_currency": F.col("currency"), "as_of": F.col("date")})
    priced = quoted.join(pair_rates_on_dates(inputs.fx_rates, quoted), ["from_currency", "to_currency", "as_of"], "left")
    priced = priced.withColumn("market_price", F.col("quote") * F.col("split_factor") * F.col("rate"))
    return priced.select(
        "account_id", "seq", "date", "ticker", "currency", "price", "quote_date", "market_price",
        safe_divide(F.col("price"), F.col("market_price")).alias("price_ratio"),
    )


def missing_history(inputs: ReportInputs, as_of: dt.date) -> DataFrame:
    """Positions and cash whose balance was below zero at the end of any day, with since when and how much.

    That is a sign of purchases, transfers or deposits that the ledger lacks.
    """
    events = replay_events(inputs.ledger, inputs.splits).where(F.col("date") <= F.lit(as_of))
    of_day = replay_positions(events.withColumn("day", F.col("date")), bucket="day").where(F.col("is_bucket_last"))
    shares = of_day.select(
        "account_id", F.lit("position").alias("kind"), "ticker", "currency", "date", F.col("accrued_qty").alias("balance")
    )
    moves = inputs.ledger.where((F.col("date") <= F.lit(as_of)) & (F.col("action") != IGNORE))
    days = moves.groupBy("account_id", "currency", "date").agg(
        F.sum(signed_cash_amount(F.col("action"), F.col("amount"))).alias("moved")
    )
    so_far = Window.partitionBy("account_id", "currency").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    cash = days.select(
        "account_id", F.lit("cash").alias("kind"), F.lit(CASH_POSITION).alias("ticker"), "currency", "date",
        F.sum("moved").over(so_far).alias("balance"),
    )
    below = F.col("balance") < -LEAST_SHARES
    found = shares.unionByName(cash).groupBy("account_id", "kind", "ticker", "currency").agg(
        F.min(F.when(below, F.col("date"))).alias("first_date"),
        F.round(F.min("balance"), 4).alias("lowest"),
        F.round(F.max_by("balance", "date"), 4).alias("last_balance"),
    )
    return found.where(F.col("first_date").isNotNull())


# Reference SQL for tests (DuckDB), for report date 2024-06-28 and target USD.

_TRADES_CTES = f"""WITH RECURSIVE {DEDUPED_LEDGER_CTE},
{VENUES_CTE},
{SPLITS_CTE},
{FX_RATES_CTE},
{QUOTES_CTE},
trades AS (
    SELECT *, coalesce((SELECT product(ratio) FROM splits s WHERE s.ticker = d.ticker AND s.date > d.date), 1) AS factor
    FROM deduped d
    WHERE action IN ('Buy', 'Sell') AND qty IS NOT NULL AND price IS NOT NULL AND date <= DATE '2024-06-28'
)"""

TAX_LOTS_SQL = f"""{_TRADES_CTES},
valued AS (
    SELECT *, qty * factor AS shares,
           price * qty * CASE WHEN currency = 'USD' THEN 1 ELSE coalesce(
               (SELECT arg_max(rate, f.date) FROM fx f WHERE f.from_currency = t.currency AND f.to_currency = 'USD'
                AND f.date BETWEEN t.date - 3 AND t.date), 1) END AS value
    FROM trades t WHERE qty > 0
),
placed AS (
    SELECT *, sum(shares) OVER (PARTITION BY account_id, ticker, currency, action ORDER BY date, seq ROWS UNBOUNDED PRECEDING) AS upto,
           coalesce(sum(shares) FILTER (action = 'Buy') OVER (PARTITION BY account_id, ticker, currency), 0) AS bought,
           coalesce(sum(shares) FILTER (action = 'Sell') OVER (PARTITION BY account_id, ticker, currency), 0) AS sold
    FROM valued
),
lots AS (
    SELECT b.account_id, b.ticker, b.currency, b.seq AS buy_seq, s.seq AS sell_seq, b.date AS buy_date, s.date AS sell_date,
           least(b.upto, s.upto) - greatest(b.upto - b.shares, s.upto - s.shares) AS shares,
           b.value / b.shares AS buy_price, s.value / s.shares AS sell_price
    FROM placed b JOIN placed s ON b.account_id = s.account_id AND b.ticker = s.ticker AND b.currency = s.currency
    WHERE b.action = 'Buy' AND s.action = 'Sell'
    UNION ALL
    SELECT account_id, ticker, currency, seq, NULL, date, NULL, upto - greatest(upto - shares, sold), value / shares, NULL
    FROM placed WHERE action = 'Buy'
    UNION ALL
    SELECT account_id, ticker, currency, NULL, seq, NULL, date, upto - greatest(upto - shares, bought), NULL, value / shares
    FROM placed WHERE action = 'Sell'
)
SELECT account_id, ticker, currency, buy_seq, sell_seq, buy_date, sell_date, round(shares, 4) AS shares,
       round(buy_price * shares, 2) AS cost, round(sell_price * shares, 2) AS proceeds,
       round((sell_price - buy_price) * shares, 2) AS gain, CAST(sell_date - buy_date AS INTEGER) AS held_days
FROM lots WHERE shares >= 1e-6"""

TRADE_PRICE_CHECK_SQL = f"""{_TRADES_CTES},
quoted AS (
    SELECT t.*, q.date AS quote_date, q.price AS quote, q.currency AS quote_currency
    FROM trades t ASOF LEFT JOIN quotes q ON t.ticker = q.ticker AND t.date >= q.date
),
priced AS (
    SELECT *, quote * factor * CASE WHEN quote_currency = currency THEN 1 ELSE
               (SELECT arg_max(rate, f.date) FROM fx f WHERE f.from_currency = t.quote_currency AND f.to_currency = t.currency
                AND f.date BETWEEN t.date - 3 AND t.date) END AS market_price
    FROM quoted t
)
SELECT account_id, seq, date, ticker, currency, price, quote_date, market_price, price / nullif(market_price, 0) AS price_ratio
FROM priced"""

MISSING_HISTORY_SQL = f"""{RUNNING_REPLAY_CTES},
balances AS (
    SELECT account_id, 'position' AS kind, ticker, currency, date, arg_max(accrued_qty, rn) AS balance
    FROM replayed WHERE date <= DATE '2024-06-28' GROUP BY ALL
    UNION ALL
    SELECT DISTINCT account_id, 'cash', '{CASH_POSITION}', currency, date,
           sum(CASE WHEN action IN ('Buy', 'Withdraw', 'Tax', 'Fee') THEN -coalesce(amount, 0) ELSE coalesce(amount, 0) END)
               OVER (PARTITION BY account_id, currency ORDER BY date)
    FROM deduped WHERE action <> 'Ignore' AND date <= DATE '2024-06-28'
)
SELECT account_id, kind, ticker, currency, min(date) FILTER (balance < -1e-6) AS first_date,
       round(min(balance), 4) AS lowest, round(arg_max(balance, date), 4) AS last_balance
FROM balances GROUP BY account_id, kind, ticker, currency HAVING min(balance) < -1e-6"""
