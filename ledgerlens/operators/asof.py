"""As-of lookups of prices and exchange rates.

For one date, a lookup is a filter plus a partial ``max_by`` aggregate per key.
For many dates at once (the timeline), prices use a forward fill over the
union of quotes and probe dates per ticker; normalised quotes hold at most one
row per ticker and calendar day, so each window group is bounded by the
calendar, not by the raw row count.  Rates look back a fixed three days, so a
rate lookup is an equi-join against four candidate days, with no window at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.market import FX_RATES_CTE, QUOTES_CTE, VENUES_CTE

# How many days before the valuation date a rate may be dated and still be used.
FX_LOOKBACK_DAYS = 3


def quotes_as_of(quotes: DataFrame, as_of: dt.date) -> DataFrame:
    """Each ticker's latest quote dated on or before ``as_of``, however old."""
    latest = (
        quotes.where(F.col("date") <= F.lit(as_of))
        .groupBy("ticker")
        .agg(F.max_by(F.struct("date", "price", "currency"), F.col("date")).alias("q"))
    )
    return latest.select("ticker", "q.date", "q.price", "q.currency")


def fx_rates_as_of(fx_rates: DataFrame, target: str, as_of: dt.date) -> DataFrame:
    """Rate from each currency into ``target`` on ``as_of``, looking back at most three days.

    Only direct rates are used; ``target`` itself converts at 1.  The result has
    at most one row per currency code, so it is safe to broadcast.
    """
    start = as_of - dt.timedelta(days=FX_LOOKBACK_DAYS)
    direct = (
        fx_rates.where(
            (F.col("to_currency") == target)
            & (F.col("from_currency") != target)
            & F.col("date").between(F.lit(start), F.lit(as_of))
        )
        .groupBy("from_currency")
        .agg(F.max_by(F.struct("rate", "date"), F.col("date")).alias("r"))
        .select("from_currency", F.lit(target).alias("to_currency"), "r.rate", "r.date")
    )
    identity = fx_rates.sparkSession.createDataFrame(
        [(target, target, 1.0, as_of)], "from_currency string, to_currency string, rate double, date date"
    )
    return direct.unionByName(identity)


def fx_rates_on_dates(fx_rates: DataFrame, target: str, dates: DataFrame) -> DataFrame:
    """Rates into ``target`` for every date in ``dates`` (column ``as_of``).

    Each date probes its own day and the three before it with an equi-join, and
    keeps the latest rate found.  Returns ``(from_currency, as_of, rate)``;
    ``target`` itself is included at rate 1 for every date.
    """
    probes = dates.select("as_of").distinct().withColumn(
        "date", F.explode(F.sequence(F.date_sub("as_of", FX_LOOKBACK_DAYS), F.col("as_of")))
    )
    direct = fx_rates.where((F.col("to_currency") == target) & (F.col("from_currency") != target))
    found = (
        probes.join(direct, "date")
        .groupBy("from_currency", "as_of")
        .agg(F.max_by("rate", "date").alias("rate"))
    )
    identity = dates.select("as_of").distinct().select(
        F.lit(target).alias("from_currency"), "as_of", F.lit(1.0).alias("rate")
    )
    return found.unionByName(identity)


def pair_rates_on_dates(fx_rates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Direct rates for every ``(from_currency, to_currency, as_of)`` in ``pairs``, at most three days old.

    Returns the same columns and ``rate``.  A currency converts into itself at 1;
    other pairs without a rate are left out.
    """
    wanted = pairs.select("from_currency", "to_currency", "as_of").distinct()
    same = F.col("from_currency") == F.col("to_currency")
    probes = wanted.where(~same).withColumn(
        "date", F.explode(F.sequence(F.date_sub("as_of", FX_LOOKBACK_DAYS), F.col("as_of")))
    )
    found = (
        probes.join(fx_rates, ["from_currency", "to_currency", "date"])
        .groupBy("from_currency", "to_currency", "as_of")
        .agg(F.max_by("rate", "date").alias("rate"))
    )
    return found.unionByName(wanted.where(same).withColumn("rate", F.lit(1.0)))


def quotes_on_dates(quotes: DataFrame, probes: DataFrame) -> DataFrame:
    """Latest quote on or before each probe ``(ticker, as_of)``, however old.

    Probes and quotes are unioned per ticker and a running ``last(ignorenulls)``
    carries the newest quote forward; a quote on the probe's own day comes
    first.  Returns ``(ticker, as_of, price, currency, quote_date)``; the last three
    are null for probes with no earlier quote.
    """
    probe_rows = probes.select(
        "ticker",
        F.col("as_of").alias("date"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("string").alias("currency"),
    ).distinct()
    quote_rows = quotes.join(probes.select("ticker").distinct(), "ticker", "left_semi").select(
        "ticker", "date", F.lit(0).alias("kind"), "price", "currency"
    )
    by_ticker = (
        Window.partitionBy("ticker")
        .orderBy("date", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    quote = F.when(F.col("kind") == 0, F.struct("price", "currency", F.col("date").alias("quote_date")))
    filled = probe_rows.unionByName(quote_rows).select(
        "ticker",
        "date",
        "kind",
        F.last(quote, ignorenulls=True).over(by_ticker).alias("q"),
    )
    return filled.where(F.col("kind") == 1).select(
        "ticker", F.col("date").alias("as_of"), "q.price", "q.currency", "q.quote_date"
    )


# Reference SQL for tests (DuckDB), for report date 2024-06-28 and target USD.
# QUOTES_AS_OF_SQL needs the quote CTEs of ``market``; RATES_AS_OF_CTE needs ``fx``.

QUOTES_AS_OF_CTE = """quotes_as_of AS (
    SELECT ticker, max(date) AS date, arg_max(price, date) AS price, arg_max(currency, date) AS currency
    FROM quotes WHERE date <= DATE '2024-06-28'
    GROUP BY ticker
)"""

QUOTES_AS_OF_SQL = f"""WITH {VENUES_CTE},
{QUOTES_CTE},
{QUOTES_AS_OF_CTE}
SELECT ticker, date, price, currency FROM quotes_as_of"""

RATES_AS_OF_CTE = """rates AS (
    SELECT from_currency, to_currency, arg_max(rate, date) AS rate, max(date) AS date
    FROM fx
    WHERE to_currency = 'USD' AND from_currency <> 'USD'
      AND date BETWEEN DATE '2024-06-25' AND DATE '2024-06-28'
    GROUP BY from_currency, to_currency
    UNION ALL
    SELECT 'USD', 'USD', CAST(1 AS DOUBLE), DATE '2024-06-28'
)"""

FX_RATES_AS_OF_SQL = f"""WITH {FX_RATES_CTE},
{RATES_AS_OF_CTE}
SELECT from_currency, to_currency, rate, date FROM rates"""
