"""Reading raw CSV export folders, and the small named ledger and currency operators.

All file contents and rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from ledgerlens.operators.currency import convert_currency
from ledgerlens.operators.ledger import (
    conform_ledger,
    ledger_as_of,
    merge_ledgers,
    select_actions,
    signed_flows,
)
from ledgerlens.schema import FX_RATES, LEDGER, QUOTES
from ledgerlens.sources.sinks import write_market_tables
from ledgerlens.sources.tables import read_market_tables

SCHWAB_FILE = '''"Date","Action","Symbol","Description","Quantity","Price","Fees & Comm","Amount"
"12/29/2021","Buy","ABC","ABC CORP","10","$12.50","","-$125.00"
"12/28/2021","Wire Received","","WIRED FUNDS RECEIVED","","","","$1,660.00"
"12/27/2021","Journal","","TRANSFER OF SECURITY","3","","",""
'''

# the same layout with the columns in another order
SCHWAB_FILE_REORDERED = '''"Action","Date","Amount","Symbol","Description","Quantity","Price","Fees & Comm"
"Sell","01/03/2022","$58.75","ABC","ABC CORP","4","$15.00","$1.25"
'''

T212_FILE = '''Action,Time,ISIN,Ticker,Name,No. of shares,Price / share,Total,ID
Market buy,2022-01-12 13:51:39,GB00TEST0001,ABCL,"Abc, Plc",10,1.53,15.30,EOF1
Deposit,2022-01-10 08:00:00,,,,,,500.00,EOF2
'''


@pytest.fixture(scope="module")
def export_root():
    root = tempfile.mkdtemp(prefix="exports-")
    files = {
        "schwab/7/2021.csv": SCHWAB_FILE,
        "schwab/7/2022.csv": SCHWAB_FILE_REORDERED,
        "schwab/7/notes.txt": "not an export\n",
        "t212/8/2022.csv": T212_FILE,
    }
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(text)
    return root


def write_file(folder, name, text):
    path = os.path.join(str(folder), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def plain_records(text):
    """(first line, record) by one pass over the characters; every line where the quotes do not balance."""
    if text.count('"') % 2:
        return [(i, line.rstrip("\r")) for i, line in enumerate(text.split("\n"), 1) if line.strip()]
    records, begin, first, line, quoted = [], 0, 1, 1, False
    for i, c in enumerate(text + "\n"):
        quoted ^= c == '"'
        line += c == "\n"
        if c == "\n" and not quoted:
            records.append((first, text[begin:i].rstrip("\r")))
            begin, first = i + 1, line
    return [(n, r) for n, r in records if r.strip()]


def _ledger(spark):
    rows = [
        (1, 1, dt.date(2024, 1, 1), "Buy", "ABC", 2.0, 5.0, 10.0, 0.0, 0.0, "Usa", "USD", "Stock"),
        (1, 2, dt.date(2024, 2, 1), "Sell", "ABC", 1.0, 6.0, 6.0, 0.0, 0.0, "Usa", "USD", "Stock"),
        (1, 3, dt.date(2024, 3, 1), "Withdraw", "CASH", 1.0, 4.0, 4.0, 0.0, 0.0, "Uk", "GBP", "Stock"),
        (1, -1, dt.date(2025, 1, 1), "Split", "ABC", 2.0, 0.0, 0.0, 0.0, 0.0, "NA", "USD", "Stock"),
        (1, 4, dt.date(2024, 3, 2), "Deposit", "CASH", 1.0, 9.0, 9.0, 0.0, 0.0, "Uk", "CHF", "Stock"),
    ]
    return spark.createDataFrame(rows, LEDGER)


def test_named_ledger_operators(spark):
    ledger = _ledger(spark)
    assert [r.action for r in select_actions(ledger, "transfers").collect()] == ["Withdraw", "Deposit"]
    assert select_actions(ledger, "position_events").count() == 3
    kept = {r.seq for r in ledger_as_of(ledger, dt.date(2024, 2, 15)).collect()}
    assert kept == {1, 2, -1}
    signed = {r.seq: (r.qty, r.amount) for r in signed_flows(ledger).collect()}
    assert signed[2] == (-1.0, 6.0) and signed[3] == (1.0, -4.0)
    extra = ledger.withColumn("loaded_at", ledger.date).select("loaded_at", *reversed(ledger.columns))
    assert conform_ledger(extra).columns == LEDGER.fieldNames()
    assert merge_ledgers(ledger, extra).count() == 10


def test_convert_currency_missing_rate_policies(spark):
    ledger = _ledger(spark)
    day = dt.date(2024, 3, 2)
    fx = spark.createDataFrame([(day, "GBP", "USD", 1.25)], FX_RATES)
    one = {r.seq: (r.amount, r.currency) for r in convert_currency(ledger, "currency", ["amount", "price"], fx, "USD", day).collect()}
    assert one[3] == (5.0, "USD") and one[4] == (9.0, "USD")
    null = {r.seq: r.amount for r in convert_currency(ledger, "currency", ["amount"], fx, "USD", day, "null").collect()}
    assert null[4] is None and null[1] == 10.0
    with pytest.raises(Exception, match="no exchange rate"):
        convert_currency(ledger, "currency", ["amount"], fx, "USD", day, "error").collect()


def test_market_tables_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="market-")
    empty = read_market_tables(spark, os.path.join(folder, "nothing-stored"))
    assert all(df.count() == 0 for df in empty.values())
    quotes = spark.createDataFrame([("ABC", dt.date(2024, 1, 2), 10.0, "USD")], QUOTES)
    tables = dict(empty, quotes=quotes)
    write_market_tables(tables, os.path.join(folder, "v1"))
    back = read_market_tables(spark, os.path.join(folder, "v1"))
    assert back["quotes"].collect() == quotes.collect()
    assert back["splits"].count() == 0
