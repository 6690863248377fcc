"""Money parsing, signs, safe division and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schema import CASH_OUTFLOWS, TAX


def parse_number(text: Column) -> Column:
    """Text to double after removing thousands separators; null when empty or unparseable."""
    cleaned = F.regexp_replace(F.trim(text), ",", "")
    return F.nullif(cleaned, F.lit("")).try_cast("double")


def money_magnitude(text: Column) -> Column:
    """A broker money field such as ``-$1,292.76`` as its magnitude; null when unparseable.

    Currency symbols, separators, spaces and the sign are removed.
    """
    cleaned = F.regexp_replace(text, r"[$,\s+\-]", "")
    return F.nullif(cleaned, F.lit("")).try_cast("double")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Division that gives null instead of failing or returning infinity on a zero divisor."""
    return F.try_divide(numerator, denominator)


def round2(value: Column) -> Column:
    """Round to cents, half away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(value, 2)


def signed_cash_amount(action: Column, amount: Column) -> Column:
    """Cash effect of a ledger row: outflows negative, everything else positive, null as 0."""
    value = F.coalesce(amount, F.lit(0.0))
    return F.when(action.isin(*CASH_OUTFLOWS), -value).otherwise(value)


def signed_income_amount(action: Column, amount: Column) -> Column:
    """Income effect of a Dividend, Interest or Tax row: withheld tax negative, null as 0."""
    value = F.coalesce(amount, F.lit(0.0))
    return F.when(action == F.lit(TAX), -value).otherwise(value)
