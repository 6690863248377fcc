"""Column expressions shared by the jobs: all built-in Spark functions, no UDFs."""

from ledgerlens.functions.mappings import (
    country_of_currency,
    country_of_isin,
    currency_of_country,
    venue_multiplier,
    venue_symbol,
)
from ledgerlens.functions.money import (
    money_magnitude,
    parse_number,
    round2,
    safe_divide,
    signed_cash_amount,
    signed_income_amount,
)
from ledgerlens.functions.dates import date_of_epoch_seconds, utc_timestamp

__all__ = [
    "country_of_currency",
    "country_of_isin",
    "currency_of_country",
    "venue_multiplier",
    "venue_symbol",
    "money_magnitude",
    "parse_number",
    "round2",
    "safe_divide",
    "signed_cash_amount",
    "signed_income_amount",
    "date_of_epoch_seconds",
    "utc_timestamp",
]
