"""Table schemas and the fixed vocabularies of the ledger.

Raw tables are read with these schemas instead of inferring them, so a file
with a missing or re-typed column fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TEXT, DATE, LONG, DOUBLE, TIMESTAMP = StringType(), DateType(), LongType(), DoubleType(), TimestampType()

INSTRUMENTS = _struct(
    ("ticker", TEXT), ("isin", TEXT), ("name", TEXT), ("country", TEXT), ("listed_on", DATE), ("delisted_on", DATE)
)
BARS = _struct(("symbol", TEXT), ("ts", LONG), ("close", DOUBLE), ("volume", LONG), ("loaded_at", TIMESTAMP))
SPLIT_EVENTS = _struct(
    ("symbol", TEXT), ("ts", LONG), ("numerator", DOUBLE), ("denominator", DOUBLE), ("loaded_at", TIMESTAMP)
)
DIVIDEND_EVENTS = _struct(("symbol", TEXT), ("ts", LONG), ("amount", DOUBLE), ("loaded_at", TIMESTAMP))
LEDGER_ENTRIES = _struct(
    ("account_id", LONG), ("seq", LONG), ("date", DATE), ("action", TEXT), ("ticker", TEXT), ("qty", DOUBLE),
    ("price", DOUBLE), ("amount", DOUBLE), ("tax", DOUBLE), ("commission", DOUBLE), ("country", TEXT),
    ("currency", TEXT), ("type", TEXT), ("loaded_at", TIMESTAMP),
)
SCHWAB_ROWS = _struct(
    ("account_id", LONG), ("file_path", TEXT), ("line_no", LONG), ("date", TEXT), ("action", TEXT),
    ("symbol", TEXT), ("description", TEXT), ("quantity", TEXT), ("price", TEXT), ("fees_comm", TEXT),
    ("amount", TEXT),
)
T212_LINES = _struct(("account_id", LONG), ("file_path", TEXT), ("line_no", LONG), ("line", TEXT))

RAW_TABLES = {
    "instruments": INSTRUMENTS,
    "bars": BARS,
    "split_events": SPLIT_EVENTS,
    "dividend_events": DIVIDEND_EVENTS,
    "ledger_entries": LEDGER_ENTRIES,
    "schwab_rows": SCHWAB_ROWS,
    "t212_lines": T212_LINES,
}

# The eleven event columns of a ledger row, in their published order.
EVENT_COLUMNS = [
    "date", "action", "ticker", "qty", "price", "amount", "tax", "commission",
    "country", "currency", "type",
]
# A ledger row: the account, its order key, then the event.
LEDGER_COLUMNS = ["account_id", "seq", *EVENT_COLUMNS]
LEDGER = _struct(
    ("account_id", LONG), ("seq", LONG), ("date", DATE), ("action", TEXT), ("ticker", TEXT), ("qty", DOUBLE),
    ("price", DOUBLE), ("amount", DOUBLE), ("tax", DOUBLE), ("commission", DOUBLE), ("country", TEXT),
    ("currency", TEXT), ("type", TEXT),
)

# Market tables after normalisation.
QUOTES = _struct(("ticker", TEXT), ("date", DATE), ("price", DOUBLE), ("currency", TEXT))
FX_RATES = _struct(("date", DATE), ("from_currency", TEXT), ("to_currency", TEXT), ("rate", DOUBLE))
SPLITS = _struct(("ticker", TEXT), ("date", DATE), ("ratio", DOUBLE))
MARKET_DIVIDENDS = _struct(("ticker", TEXT), ("date", DATE), ("price", DOUBLE), ("currency", TEXT))

# Ledger actions, spelled as stored.
BUY, SELL, SPLIT, DIVIDEND, DEPOSIT, TAX, FEE, INTEREST, WITHDRAW, IGNORE = (
    "Buy", "Sell", "Split", "Dividend", "Deposit", "Tax", "Fee", "Interest", "Withdraw", "Ignore"
)
ACTIONS = [BUY, SELL, SPLIT, DIVIDEND, DEPOSIT, TAX, FEE, INTEREST, WITHDRAW, IGNORE]
# Actions whose amount leaves the cash balance.
CASH_OUTFLOWS = [BUY, WITHDRAW, TAX, FEE]
# Actions that count as income.
INCOME_ACTIONS = [DIVIDEND, INTEREST, TAX]

# The ticker of the uninvested-cash position in reports, and of cash events in exports.
CASH_POSITION = "Cash"
CASH_TICKER = "CASH"

# Calendar month names for pivots, January first.
MONTHS = [
    "january", "february", "march", "april", "may", "june", "july", "august",
    "september", "october", "november", "december",
]
