"""Lookups between countries, currencies, ISIN prefixes and market venues.

Each lookup is a literal map evaluated inside the JVM, so it stays within
whole-stage code generation.  Values not in a map fall to the stated default.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trading currency of an issuer country; any other country has "NA".
COUNTRY_CURRENCY = {"Usa": "USD", "Uk": "GBP", "Ireland": "GBP", "EU": "EUR", "Brazil": "BRL"}

# Country implied by a currency; any other currency has "NA".
CURRENCY_COUNTRY = {"USD": "Usa", "GBP": "Uk", "GBX": "Uk", "BRL": "Brazil", "EUR": "EU"}

# Country implied by the first two letters of an ISIN; anything else is "Unknown".
ISIN_PREFIX_COUNTRY = {"US": "Usa", "GB": "Uk", "IE": "Ireland"}

# Market-data venue per issuer country: symbol suffix, and the factor that turns
# the venue's quoting unit into major currency units (London quotes UK issuers in
# pence).  Countries without a venue get no market data.
VENUE_SUFFIX = {"Usa": "", "Uk": ".L", "Ireland": ".L", "Brazil": ".SA"}
VENUE_MULTIPLIER = {"Usa": 1.0, "Uk": 0.01, "Ireland": 1.0, "Brazil": 1.0}


def _lookup(mapping: dict, key: Column) -> Column:
    literal = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(literal, key)


def currency_of_country(country: Column) -> Column:
    return F.coalesce(_lookup(COUNTRY_CURRENCY, country), F.lit("NA"))


def country_of_currency(currency: Column) -> Column:
    return F.coalesce(_lookup(CURRENCY_COUNTRY, currency), F.lit("NA"))


def country_of_isin(isin: Column) -> Column:
    return F.coalesce(_lookup(ISIN_PREFIX_COUNTRY, F.substring(isin, 1, 2)), F.lit("Unknown"))


def venue_symbol(ticker: Column, country: Column) -> Column:
    """Provider symbol of a ticker on its venue, or null when the country has no venue."""
    return F.concat(ticker, _lookup(VENUE_SUFFIX, country))


def venue_multiplier(country: Column) -> Column:
    return _lookup(VENUE_MULTIPLIER, country)
