"""The transaction ledger: deduplication, rejected rows, bounds and split injection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.market import SPLITS_CTE, VENUES_CTE
from ledgerlens.schema import (
    ACTIONS,
    BUY,
    DEPOSIT,
    EVENT_COLUMNS,
    LEDGER,
    LEDGER_COLUMNS,
    SELL,
    SPLIT,
    TAX,
    WITHDRAW,
)

# seq given to injected split rows: before every stored event of the same day,
# since that day's trades are already in post-split shares.
SPLIT_SEQ = -1


# Named action sets used to pick ledger rows.
ACTION_SETS = {
    "buy": [BUY],
    "sell": [SELL],
    "split": [SPLIT],
    "trades": [BUY, SELL],
    "position_events": [BUY, SELL, SPLIT],
    "transfers": [DEPOSIT, WITHDRAW],
}


def conform_ledger(df: DataFrame) -> DataFrame:
    """Any broker's rows as ledger rows: the thirteen columns, in order, with their types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER.fields])


def merge_ledgers(*ledgers: DataFrame) -> DataFrame:
    """Union of several brokers' ledgers, without deduplication."""
    merged = conform_ledger(ledgers[0])
    for other in ledgers[1:]:
        merged = merged.unionByName(conform_ledger(other))
    return merged


def select_actions(ledger: DataFrame, action_set: str) -> DataFrame:
    """Rows whose action is in one of the named sets of ``ACTION_SETS``."""
    return ledger.where(F.col("action").isin(*ACTION_SETS[action_set]))


def ledger_as_of(ledger: DataFrame, as_of) -> DataFrame:
    """Rows dated on or before ``as_of``, plus every Split however late.

    Quotes are split-adjusted, so a later split must still apply to holdings
    valued at an earlier date.
    """
    return ledger.where((F.col("date") <= F.lit(as_of)) | (F.col("action") == SPLIT))


def signed_flows(ledger: DataFrame) -> DataFrame:
    """Quantities and amounts with their direction: sells reduce the quantity,
    withdrawals and taxes reduce the amount."""
    action = F.col("action")
    return ledger.withColumns(
        {
            "qty": F.when(action == SELL, -F.col("qty")).otherwise(F.col("qty")),
            "amount": F.when(action.isin(WITHDRAW, TAX), -F.col("amount")).otherwise(F.col("amount")),
        }
    )


def dedupe_ledger(ledger: DataFrame) -> DataFrame:
    """One row per distinct (account, event), keeping the smallest ``seq``.

    Grouping on every event column treats nulls as equal.  The aggregate is
    partial, so many copies of one event collapse map-side before the shuffle.
    """
    return (
        ledger.groupBy("account_id", *EVENT_COLUMNS)
        .agg(F.min("seq").alias("seq"))
        .select(*LEDGER_COLUMNS)
    )


def _rejection_reason():
    action = F.col("action")
    return F.when(~action.isin(*ACTIONS) | action.isNull(), F.lit("unknown_action")).when(
        action.isin(BUY, SELL) & (F.col("qty").isNull() | F.col("price").isNull()),
        F.lit("null_trade"),
    )


def quarantine_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Deduplicated rows the cost-basis replay cannot use, with the reason."""
    return (
        ledger.withColumn("reason", _rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("account_id", "seq", "date", "action", "ticker", "reason")
    )


def usable_trades(ledger: DataFrame) -> DataFrame:
    """Buy and Sell rows with a quantity and a price: the trades the replay accepts."""
    return ledger.where(
        F.col("action").isin(BUY, SELL) & F.col("qty").isNotNull() & F.col("price").isNotNull()
    )


def ledger_date_bounds(ledger: DataFrame) -> DataFrame:
    """Each account's first and latest ledger date, over rows of any action."""
    return ledger.groupBy("account_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("latest_date")
    )


def position_keys(ledger: DataFrame) -> DataFrame:
    """Distinct (account, ticker, currency) with at least one Buy or Sell row."""
    return (
        ledger.where(F.col("action").isin(BUY, SELL))
        .select("account_id", "ticker", "currency")
        .distinct()
    )


def split_rows(ledger: DataFrame, splits: DataFrame) -> DataFrame:
    """One Split ledger row per position and split of its ticker, at any date.

    A ticker held in two currencies gets every split once per currency.  The
    join is on ticker between the distinct positions and the splits table; both
    are small next to the ledger, and adaptive execution picks the strategy
    from their measured sizes.
    """
    positions = position_keys(ledger)
    return positions.join(splits, "ticker").select(
        "account_id",
        F.lit(SPLIT_SEQ).cast("bigint").alias("seq"),
        "date",
        F.lit(SPLIT).alias("action"),
        "ticker",
        F.col("ratio").alias("qty"),
        F.lit(0.0).alias("price"),
        F.lit(0.0).alias("amount"),
        F.lit(0.0).alias("tax"),
        F.lit(0.0).alias("commission"),
        F.lit("NA").alias("country"),
        "currency",
        F.lit("Stock").alias("type"),
    )


def inject_splits(ledger: DataFrame, splits: DataFrame) -> DataFrame:
    """The ledger plus market splits as Split events of every position in the ticker."""
    return ledger.select(*LEDGER_COLUMNS).unionByName(split_rows(ledger, splits))


# Reference SQL for tests (DuckDB, with the stored tables registered as views).

DEDUPED_LEDGER_CTE = """deduped AS (
    SELECT account_id, min(seq) AS seq, date, action, ticker, qty, price, amount, tax,
           commission, country, currency, type
    FROM ledger_entries
    GROUP BY account_id, date, action, ticker, qty, price, amount, tax, commission,
             country, currency, type
)"""

DEDUPED_LEDGER_SQL = f"WITH {DEDUPED_LEDGER_CTE}\nSELECT * FROM deduped"

LEDGER_DATE_BOUNDS_SQL = """SELECT account_id, min(date) AS first_date, max(date) AS latest_date
FROM ledger_entries GROUP BY account_id"""

REJECTED_LEDGER_ROWS_SQL = f"""WITH {DEDUPED_LEDGER_CTE},
tagged AS (
    SELECT account_id, seq, date, action, ticker,
           CASE WHEN action IS NULL OR action NOT IN ('Buy', 'Sell', 'Split', 'Dividend', 'Deposit',
                     'Tax', 'Fee', 'Interest', 'Withdraw', 'Ignore') THEN 'unknown_action'
                WHEN action IN ('Buy', 'Sell') AND (qty IS NULL OR price IS NULL) THEN 'null_trade'
           END AS reason
    FROM deduped
)
SELECT * FROM tagged WHERE reason IS NOT NULL"""

# Split rows for every position; needs the ``deduped`` and ``splits`` CTEs.
SPLIT_ROWS_CTE = """split_rows AS (
    SELECT p.account_id, CAST(-1 AS BIGINT) AS seq, s.date, 'Split' AS action, p.ticker,
           s.ratio AS qty, CAST(0 AS DOUBLE) AS price, CAST(0 AS DOUBLE) AS amount,
           CAST(0 AS DOUBLE) AS tax, CAST(0 AS DOUBLE) AS commission, 'NA' AS country,
           p.currency, 'Stock' AS type
    FROM (SELECT DISTINCT account_id, ticker, currency FROM deduped
          WHERE action IN ('Buy', 'Sell')) p
    JOIN splits s ON p.ticker = s.ticker
)"""

LEDGER_WITH_SPLITS_SQL = f"""WITH {DEDUPED_LEDGER_CTE},
{VENUES_CTE},
{SPLITS_CTE},
{SPLIT_ROWS_CTE}
SELECT * FROM deduped UNION ALL SELECT * FROM split_rows"""
