"""Market data: instrument attributes, normalised quotes, rates, splits and dividends.

Provider rows arrive dirty: reloads of the same bar, revised closes under a
later load time, exact repeats, null closes, zero denominators.  Every
normaliser first reduces the raw rows per (symbol, day) with a partial
aggregate (``max_by`` over ``(loaded_at, value)``), so repeated loads of a hot
symbol collapse map-side before any shuffle, and only then joins the much
smaller result to the instrument attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import (
    country_of_isin,
    currency_of_country,
    date_of_epoch_seconds,
    venue_multiplier,
    venue_symbol,
)

# Provider symbol of a currency pair: six capital letters then "=X", e.g. GBPUSD=X.
FX_PAIR_PATTERN = r"^[A-Z]{6}=X$"


def is_fx_pair(symbol: Column) -> Column:
    return symbol.rlike(FX_PAIR_PATTERN)


def instrument_attributes(instruments: DataFrame) -> DataFrame:
    """Currency, venue symbol, price multiplier and ISIN country of every instrument."""
    country = F.col("country")
    return instruments.select(
        "ticker",
        "country",
        currency_of_country(country).alias("currency"),
        venue_symbol(F.col("ticker"), country).alias("venue_symbol"),
        venue_multiplier(country).alias("multiplier"),
        country_of_isin(F.col("isin")).alias("isin_country"),
    )


def _venues(instruments: DataFrame) -> DataFrame:
    return instrument_attributes(instruments).where(F.col("venue_symbol").isNotNull())


def _newest_per_symbol_day(raw: DataFrame, value: str) -> DataFrame:
    """One value per (symbol, UTC day): the latest load wins, ties to the larger value."""
    return (
        raw.select("symbol", date_of_epoch_seconds(F.col("ts")).alias("date"), value, "loaded_at")
        .groupBy("symbol", "date")
        .agg(F.max_by(F.col(value), F.struct("loaded_at", value)).alias(value))
    )


def normalize_quotes(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """One daily quote per ticker, in the ticker's currency and major units."""
    newest = _newest_per_symbol_day(bars.where(F.col("close").isNotNull()), "close")
    venues = _venues(instruments).select("ticker", "venue_symbol", "multiplier", "currency")
    return newest.join(venues, newest["symbol"] == venues["venue_symbol"]).select(
        "ticker",
        "date",
        (F.col("close") * F.col("multiplier")).alias("price"),
        "currency",
    )


def normalize_fx_rates(bars: DataFrame) -> DataFrame:
    """Daily direct exchange rates: units of ``to_currency`` per unit of ``from_currency``."""
    pairs = bars.where(is_fx_pair(F.col("symbol")) & F.col("close").isNotNull())
    newest = _newest_per_symbol_day(pairs, "close")
    return newest.select(
        "date",
        F.substring("symbol", 1, 3).alias("from_currency"),
        F.substring("symbol", 4, 3).alias("to_currency"),
        F.col("close").alias("rate"),
    )


def normalize_splits(split_events: DataFrame, instruments: DataFrame) -> DataFrame:
    """New shares per old share, per ticker and day; impossible ratios removed first."""
    ratio = F.try_divide(F.col("numerator"), F.col("denominator"))
    valid = split_events.where((F.col("denominator") != 0) & (ratio > 0)).withColumn("ratio", ratio)
    newest = _newest_per_symbol_day(valid, "ratio")
    venues = _venues(instruments).select("ticker", "venue_symbol")
    return newest.join(venues, newest["symbol"] == venues["venue_symbol"]).select(
        "ticker", "date", "ratio"
    )


def normalize_market_dividends(dividend_events: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per-share cash dividends per ticker and day, as paid (no pence conversion)."""
    newest = _newest_per_symbol_day(dividend_events, "amount")
    venues = _venues(instruments).select("ticker", "venue_symbol", "currency")
    return newest.join(venues, newest["symbol"] == venues["venue_symbol"]).select(
        "ticker", "date", F.col("amount").alias("price"), "currency"
    )


def quarantine_market_rows(
    bars: DataFrame, split_events: DataFrame, dividend_events: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Raw market rows that no normaliser can use, each with its reason.

    Rows superseded by a newer load are not listed; exact repeats are listed
    once per occurrence.
    """
    known = _venues(instruments).select(F.col("venue_symbol").alias("symbol")).distinct()
    known = known.withColumn("has_venue", F.lit(True))

    def tagged(raw: DataFrame, source: str, reason: Column) -> DataFrame:
        joined = raw.join(known, "symbol", "left")
        return joined.select(
            F.lit(source).alias("source"),
            "symbol",
            "ts",
            "loaded_at",
            reason.alias("reason"),
        ).where(F.col("reason").isNotNull())

    has_venue = F.coalesce(F.col("has_venue"), F.lit(False))
    bar_reason = (
        F.when(~has_venue & ~is_fx_pair(F.col("symbol")), F.lit("no_venue"))
        .when(F.col("close").isNull(), F.lit("null_close"))
    )
    ratio = F.try_divide(F.col("numerator"), F.col("denominator"))
    split_reason = (
        F.when(~has_venue, F.lit("no_venue"))
        .when((F.col("denominator") == 0) | ~(ratio > 0), F.lit("bad_ratio"))
    )
    dividend_reason = F.when(~has_venue, F.lit("no_venue"))
    return (
        tagged(bars, "bars", bar_reason)
        .unionByName(tagged(split_events, "split_events", split_reason))
        .unionByName(tagged(dividend_events, "dividend_events", dividend_reason))
    )


def market_data_needs(ledger: DataFrame, as_of) -> DataFrame:
    """Traded tickers, each with its first country, and the one period of data needed.

    ``start_date`` is the earliest trade of the whole table, computed once as a
    scalar subquery instead of a join.
    """
    trades = ledger.where(F.col("action").isin("Buy", "Sell"))
    start = trades.select(F.min("date")).scalar()
    return trades.groupBy("ticker").agg(
        F.min_by("country", F.struct("date", "seq")).alias("country")
    ).select(
        "ticker",
        "country",
        start.alias("start_date"),
        F.lit(as_of).cast("date").alias("end_date"),
    )


def slice_market(table: DataFrame, needs: DataFrame) -> DataFrame:
    """Rows of a (ticker, date) market table for needed tickers within the needed period."""
    wanted = needs.select("ticker", "start_date", "end_date")
    return (
        table.join(wanted, "ticker")
        .where(F.col("date").between(F.col("start_date"), F.col("end_date")))
        .select(*table.columns)
    )


# Reference SQL for tests (DuckDB, with the stored tables registered as views).

DAY_OF_TS = "(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER))"

VENUES_CTE = """venues AS (
    SELECT ticker, country,
           CASE country WHEN 'Usa' THEN 'USD' WHEN 'Uk' THEN 'GBP' WHEN 'Ireland' THEN 'GBP'
                        WHEN 'EU' THEN 'EUR' WHEN 'Brazil' THEN 'BRL' ELSE 'NA' END AS currency,
           CASE country WHEN 'Usa' THEN ticker WHEN 'Uk' THEN ticker || '.L'
                        WHEN 'Ireland' THEN ticker || '.L' WHEN 'Brazil' THEN ticker || '.SA'
           END AS venue_symbol,
           CASE country WHEN 'Uk' THEN CAST(0.01 AS DOUBLE) WHEN 'Usa' THEN CAST(1 AS DOUBLE)
                        WHEN 'Ireland' THEN CAST(1 AS DOUBLE) WHEN 'Brazil' THEN CAST(1 AS DOUBLE)
           END AS multiplier,
           CASE substr(isin, 1, 2) WHEN 'US' THEN 'Usa' WHEN 'GB' THEN 'Uk' WHEN 'IE' THEN 'Ireland'
                ELSE 'Unknown' END AS isin_country
    FROM instruments
)"""

QUOTES_CTE = f"""newest_bars AS (
    SELECT symbol, {DAY_OF_TS} AS date,
           arg_max(close, {{'l': loaded_at, 'c': close}}) AS close
    FROM bars WHERE close IS NOT NULL
    GROUP BY symbol, date
),
quotes AS (
    SELECT v.ticker, b.date, b.close * v.multiplier AS price, v.currency
    FROM newest_bars b JOIN venues v ON b.symbol = v.venue_symbol
)"""

FX_RATES_CTE = f"""fx AS (
    SELECT date, substr(symbol, 1, 3) AS from_currency, substr(symbol, 4, 3) AS to_currency,
           arg_max(close, {{'l': loaded_at, 'c': close}}) AS rate
    FROM (SELECT symbol, {DAY_OF_TS} AS date, close, loaded_at FROM bars
          WHERE regexp_matches(symbol, '^[A-Z]{{6}}=X$') AND close IS NOT NULL)
    GROUP BY symbol, date
)"""

SPLITS_CTE = f"""split_ratios AS (
    SELECT symbol, {DAY_OF_TS} AS date,
           arg_max(numerator / denominator, {{'l': loaded_at, 'r': numerator / denominator}}) AS ratio
    FROM split_events
    WHERE denominator <> 0 AND numerator / nullif(denominator, 0) > 0
    GROUP BY symbol, date
),
splits AS (
    SELECT v.ticker, s.date, s.ratio FROM split_ratios s JOIN venues v ON s.symbol = v.venue_symbol
)"""

MARKET_DIVIDENDS_CTE = f"""newest_dividends AS (
    SELECT symbol, {DAY_OF_TS} AS date, arg_max(amount, {{'l': loaded_at, 'a': amount}}) AS amount
    FROM dividend_events GROUP BY symbol, date
),
market_dividends AS (
    SELECT v.ticker, d.date, d.amount AS price, v.currency
    FROM newest_dividends d JOIN venues v ON d.symbol = v.venue_symbol
)"""

INSTRUMENT_ATTRIBUTES_SQL = f"""WITH {VENUES_CTE}
SELECT ticker, country, currency, venue_symbol, multiplier, isin_country FROM venues"""

NORMALIZED_QUOTES_SQL = f"WITH {VENUES_CTE},\n{QUOTES_CTE}\nSELECT ticker, date, price, currency FROM quotes"

NORMALIZED_FX_RATES_SQL = f"WITH {FX_RATES_CTE}\nSELECT date, from_currency, to_currency, rate FROM fx"

NORMALIZED_SPLITS_SQL = f"WITH {VENUES_CTE},\n{SPLITS_CTE}\nSELECT ticker, date, ratio FROM splits"

NORMALIZED_MARKET_DIVIDENDS_SQL = (
    f"WITH {VENUES_CTE},\n{MARKET_DIVIDENDS_CTE}\nSELECT ticker, date, price, currency FROM market_dividends"
)

REJECTED_MARKET_ROWS_SQL = f"""WITH {VENUES_CTE},
known AS (SELECT DISTINCT venue_symbol AS symbol FROM venues WHERE venue_symbol IS NOT NULL),
tagged AS (
    SELECT 'bars' AS source, symbol, ts, loaded_at,
           CASE WHEN symbol NOT IN (SELECT symbol FROM known)
                     AND NOT regexp_matches(symbol, '^[A-Z]{{6}}=X$') THEN 'no_venue'
                WHEN close IS NULL THEN 'null_close' END AS reason
    FROM bars
    UNION ALL
    SELECT 'split_events', symbol, ts, loaded_at,
           CASE WHEN symbol NOT IN (SELECT symbol FROM known) THEN 'no_venue'
                WHEN denominator = 0 OR NOT (numerator / nullif(denominator, 0) > 0) THEN 'bad_ratio' END
    FROM split_events
    UNION ALL
    SELECT 'dividend_events', symbol, ts, loaded_at,
           CASE WHEN symbol NOT IN (SELECT symbol FROM known) THEN 'no_venue' END
    FROM dividend_events
)
SELECT source, symbol, ts, loaded_at, reason FROM tagged WHERE reason IS NOT NULL"""

# For the default report date 2024-06-28.
MARKET_DATA_NEEDS_SQL = """WITH trades AS (SELECT * FROM ledger_entries WHERE action IN ('Buy', 'Sell'))
SELECT ticker, arg_min(country, {'d': date, 's': seq}) AS country,
       (SELECT min(date) FROM trades) AS start_date, DATE '2024-06-28' AS end_date
FROM trades GROUP BY ticker"""

SLICED_QUOTES_SQL = f"""WITH {VENUES_CTE},
{QUOTES_CTE},
needs AS ({MARKET_DATA_NEEDS_SQL})
SELECT q.ticker, q.date, q.price, q.currency
FROM quotes q JOIN needs n ON q.ticker = n.ticker
WHERE q.date BETWEEN n.start_date AND n.end_date"""
