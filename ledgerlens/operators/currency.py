"""Currency conversion at the rate known on a date.

A rate table from ``fx_rates_as_of`` has at most one row per currency code
(three capital letters, so never more than 17,576 rows), which bounds its size
whatever the data volume; it is broadcast to the ledger side of the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.asof import fx_rates_as_of
from ledgerlens.operators.asof import RATES_AS_OF_CTE
from ledgerlens.operators.ledger import DEDUPED_LEDGER_CTE
from ledgerlens.operators.market import FX_RATES_CTE


def rate_lookup(fx_rates: DataFrame, target: str, as_of: dt.date) -> DataFrame:
    """``(from_currency, rate)`` into ``target`` on ``as_of``; size bounded by currency codes."""
    return fx_rates_as_of(fx_rates, target, as_of).select("from_currency", "rate")


def with_rate(df: DataFrame, currency_col: str, rates: DataFrame, name: str = "rate") -> DataFrame:
    """Attach the rate of ``currency_col``; a currency without a rate converts at 1.

    ``rates`` holds one row per currency code, so it is broadcast.
    """
    lookup = F.broadcast(
        rates.select(F.col("from_currency").alias("_fx_from"), F.col("rate").alias("_fx_rate"))
    )
    joined = df.join(lookup, df[currency_col] == lookup["_fx_from"], "left")
    return joined.withColumn(name, F.coalesce(F.col("_fx_rate"), F.lit(1.0))).drop(
        "_fx_from", "_fx_rate"
    )


# What to do with a row whose currency has no rate: convert at 1, give null, or fail.
MISSING_RATE_POLICIES = ("one", "null", "error")


def convert_currency(
    df: DataFrame,
    currency_col: str,
    columns: list[str],
    fx_rates: DataFrame,
    target: str,
    as_of: dt.date,
    on_missing: str = "one",
) -> DataFrame:
    """Restate ``columns`` of ``df`` in ``target`` at the rate of ``currency_col`` on ``as_of``.

    ``currency_col`` becomes ``target``.  A currency without a rate converts
    at 1 by default; ``on_missing="null"`` nulls the converted columns instead,
    and ``"error"`` fails the job at the first such row.
    """
    if on_missing not in MISSING_RATE_POLICIES:
        raise ValueError(f"on_missing must be one of {MISSING_RATE_POLICIES}")
    lookup = F.broadcast(
        rate_lookup(fx_rates, target, as_of).select(
            F.col("from_currency").alias("_fx_from"), F.col("rate").alias("_fx_rate")
        )
    )
    joined = df.join(lookup, df[currency_col] == lookup["_fx_from"], "left")
    rate = F.col("_fx_rate")
    if on_missing == "one":
        rate = F.coalesce(rate, F.lit(1.0))
    elif on_missing == "error":
        rate = F.when(
            rate.isNull(),
            F.raise_error(F.concat(F.lit("no exchange rate into " + target + " for "), F.col(currency_col))),
        ).otherwise(rate)
    converted = joined.withColumns({c: F.col(c) * rate for c in columns})
    return converted.withColumn(currency_col, F.lit(target)).drop("_fx_from", "_fx_rate")


def convert_ledger_currency(
    ledger: DataFrame, fx_rates: DataFrame, target: str, as_of: dt.date
) -> DataFrame:
    """Every ledger row's price and amount in ``target`` at the rate known on ``as_of``.

    All rows convert at that one date's rate, whatever their own date.
    """
    rated = with_rate(ledger, "currency", rate_lookup(fx_rates, target, as_of))
    return rated.select(
        "account_id",
        "seq",
        "date",
        "action",
        "ticker",
        "qty",
        (F.col("price") * F.col("rate")).alias("price"),
        (F.col("amount") * F.col("rate")).alias("amount"),
        F.lit(target).alias("currency"),
        "rate",
    )


# Reference SQL for tests (DuckDB), for report date 2024-06-28 and target USD.

CONVERTED_LEDGER_CTE = """converted AS (
    SELECT l.account_id, l.seq, l.date, l.action, l.ticker, l.qty,
           l.price * coalesce(r.rate, CAST(1 AS DOUBLE)) AS price,
           l.amount * coalesce(r.rate, CAST(1 AS DOUBLE)) AS amount,
           'USD' AS currency, coalesce(r.rate, CAST(1 AS DOUBLE)) AS rate
    FROM deduped l LEFT JOIN rates r ON l.currency = r.from_currency
)"""

CONVERTED_LEDGER_SQL = f"""WITH {DEDUPED_LEDGER_CTE},
{FX_RATES_CTE},
{RATES_AS_OF_CTE},
{CONVERTED_LEDGER_CTE}
SELECT * FROM converted"""
