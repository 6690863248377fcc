"""Perpetual-inventory average cost: replaying each position's trades and splits.

The average cost after a sell depends on every earlier buy, sell and split of
the position, in order, and the result must follow one exact order of
floating-point operations.  No window frame or aggregate expresses that, so
the replay is a streaming scan: rows are hash-partitioned by position, sorted
within each partition by (position, date, seq), and folded by ``mapInArrow``
with the running state carried across Arrow batches.  Memory stays bounded by
one batch, however many rows a position has, and nothing is collected per
group.  The scan also flags the last row of every position (and optionally of
every (position, bucket) run), so callers get final states without another
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from ledgerlens.operators.ledger import split_rows, usable_trades
from ledgerlens.operators.ledger import DEDUPED_LEDGER_CTE, SPLIT_ROWS_CTE
from ledgerlens.operators.market import SPLITS_CTE, VENUES_CTE
from ledgerlens.schema import BUY, SELL, SPLIT

POSITION_KEY = ["account_id", "ticker", "currency"]
REPLAY_COLUMNS = [*POSITION_KEY, "date", "seq", "action", "qty", "price", "amount"]


def _make_replay(bucket: str | None):
    """The per-partition fold.  Self-contained so it ships to Python workers by value."""
    buy, sell, split = BUY, SELL, SPLIT

    def replay(batches):
        import pyarrow as pa

        key = None
        avg = 0.0
        held = 0.0
        carry = None  # last row of the previous batch; its flags wait for the next row
        carry_key = None
        carry_bucket = None

        def with_flags(batch, last, bucket_last):
            arrays = [batch.column(i) for i in range(batch.num_columns - (2 if bucket else 1))]
            arrays.append(pa.array(last, pa.bool_()))
            if bucket:
                arrays.append(pa.array(bucket_last, pa.bool_()))
            return pa.RecordBatch.from_arrays(arrays, schema=batch.schema)

        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            accounts = batch.column("account_id").to_pylist()
            tickers = batch.column("ticker").to_pylist()
            currencies = batch.column("currency").to_pylist()
            actions = batch.column("action").to_pylist()
            qtys = batch.column("qty").to_pylist()
            prices = batch.column("price").to_pylist()
            buckets = batch.column(bucket).to_pylist() if bucket else None
            avgs = [0.0] * n
            helds = [0.0] * n
            last = [False] * n
            for i in range(n):
                row_key = (accounts[i], tickers[i], currencies[i])
                if row_key != key:
                    if i > 0:
                        last[i - 1] = True
                    key = row_key
                    avg = 0.0
                    held = 0.0
                action = actions[i]
                q = qtys[i]
                if action == buy:
                    total = held + q
                    avg = 0.0 if total == 0 else (avg * held + prices[i] * q) / total
                    held = total
                elif action == sell:
                    held = held - q
                elif action == split and q:
                    avg = avg / q
                    held = held * q
                avgs[i] = avg
                helds[i] = held
            bucket_last = list(last)
            if bucket:
                for i in range(n - 1):
                    if buckets[i] != buckets[i + 1]:
                        bucket_last[i] = True
            first_key = (accounts[0], tickers[0], currencies[0])
            if carry is not None:
                c_last = carry_key != first_key
                c_bucket_last = c_last or (bucket is not None and carry_bucket != buckets[0])
                yield with_flags(carry, [c_last], [c_bucket_last])
            arrays = [batch.column(i) for i in range(batch.num_columns)]
            arrays += [pa.array(avgs, pa.float64()), pa.array(helds, pa.float64())]
            arrays.append(pa.array(last, pa.bool_()))
            if bucket:
                arrays.append(pa.array(bucket_last, pa.bool_()))
            names = batch.schema.names + ["average_price", "accrued_qty", "is_last"]
            if bucket:
                names.append("is_bucket_last")
            full = pa.RecordBatch.from_arrays(arrays, names=names)
            if n > 1:
                yield full.slice(0, n - 1)
            carry = full.slice(n - 1, 1)
            carry_key = (accounts[n - 1], tickers[n - 1], currencies[n - 1])
            carry_bucket = buckets[n - 1] if bucket else None
        if carry is not None:
            yield with_flags(carry, [True], [True])

    return replay


def replay_positions(events: DataFrame, bucket: str | None = None) -> DataFrame:
    """Run the average-cost recurrence over Buy, Sell and Split rows.

    ``events`` needs the columns of ``REPLAY_COLUMNS`` (and ``bucket`` when
    given).  Each output row carries ``average_price`` and ``accrued_qty`` after
    it, ``is_last`` on the position's final row and, with ``bucket``,
    ``is_bucket_last`` on the final row of each bucket of the position.

    Buy: avg = (avg * held + p * q) / (held + q), or 0 when held + q is 0;
    held += q.  Sell: held -= q, avg unchanged (held may go negative).
    Split with ratio q: avg /= q, held *= q.
    """
    columns = REPLAY_COLUMNS + ([bucket] if bucket else [])
    # Hash partitioning by position: one pass, and a heavy position shares its
    # partition with only 1/N of the others.  (Range partitioning would isolate
    # it completely but evaluates the input twice to sample the bounds.)
    ordered = (
        events.select(*columns)
        .repartition(*POSITION_KEY)
        .sortWithinPartitions(*POSITION_KEY, "date", "seq")
    )
    fields = list(ordered.schema.fields) + [
        StructField("average_price", DoubleType(), True),
        StructField("accrued_qty", DoubleType(), True),
        StructField("is_last", BooleanType(), True),
    ]
    if bucket:
        fields.append(StructField("is_bucket_last", BooleanType(), True))
    return ordered.mapInArrow(_make_replay(bucket), StructType(fields))


def replay_events(ledger: DataFrame, splits: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The replay input: usable trades (dated on or before ``as_of`` if given) plus all splits.

    Market splits are injected for every position whatever their date, so a
    split after ``as_of`` still adjusts the position, as the reports expect.
    Split rows already in the ledger (with a positive ratio) count the same way.
    """
    trades = usable_trades(ledger)
    if as_of is not None:
        trades = trades.where(F.col("date") <= F.lit(as_of))
    stored_splits = ledger.where((F.col("action") == SPLIT) & (F.col("qty") > 0))
    return (
        trades.select(*REPLAY_COLUMNS)
        .unionByName(stored_splits.select(*REPLAY_COLUMNS))
        .unionByName(split_rows(ledger, splits).select(*REPLAY_COLUMNS))
    )


def running_cost_basis(ledger: DataFrame, splits: DataFrame) -> DataFrame:
    """Average cost and held quantity after every trade and split of every position."""
    replayed = replay_positions(replay_events(ledger, splits))
    return replayed.select(*REPLAY_COLUMNS, "average_price", "accrued_qty")


def latest_cost_basis(ledger: DataFrame, splits: DataFrame, as_of: dt.date) -> DataFrame:
    """Each position's final average cost and quantity as of a date, closed ones included."""
    replayed = replay_positions(replay_events(ledger, splits, as_of))
    return replayed.where(F.col("is_last")).select(*POSITION_KEY, "average_price", "accrued_qty")


# Reference SQL for tests (DuckDB).  The replay is a recursive walk over each
# position's rows in (date, seq) order, with the same arithmetic in the same order.


def replay_sql_ctes(trade_filter: str = "") -> str:
    """CTEs ending in ``replayed``; needs ``deduped`` and ``split_rows`` before them."""
    return f"""events AS (
    SELECT account_id, ticker, currency, date, seq, action, qty, price, amount FROM deduped
    WHERE action IN ('Buy', 'Sell') AND qty IS NOT NULL AND price IS NOT NULL {trade_filter}
    UNION ALL
    SELECT account_id, ticker, currency, date, seq, action, qty, price, amount FROM deduped
    WHERE action = 'Split' AND qty > 0
    UNION ALL
    SELECT account_id, ticker, currency, date, seq, action, qty, price, amount FROM split_rows
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY account_id, ticker, currency ORDER BY date, seq) AS rn
    FROM events
),
walk(account_id, ticker, currency, rn, avg, held) AS (
    SELECT DISTINCT account_id, ticker, currency, CAST(0 AS BIGINT), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE)
    FROM ordered
    UNION ALL
    SELECT o.account_id, o.ticker, o.currency, o.rn,
           CASE o.action
                WHEN 'Buy' THEN CASE WHEN w.held + o.qty = 0 THEN CAST(0 AS DOUBLE)
                                     ELSE (w.avg * w.held + o.price * o.qty) / (w.held + o.qty) END
                WHEN 'Sell' THEN w.avg
                ELSE w.avg / o.qty END,
           CASE o.action WHEN 'Buy' THEN w.held + o.qty WHEN 'Sell' THEN w.held - o.qty
                ELSE w.held * o.qty END
    FROM walk w JOIN ordered o
      ON o.account_id = w.account_id AND o.ticker = w.ticker AND o.currency = w.currency
     AND o.rn = w.rn + 1
),
replayed AS (
    SELECT o.account_id, o.ticker, o.currency, o.date, o.seq, o.action, o.qty, o.price, o.amount,
           w.avg AS average_price, w.held AS accrued_qty, o.rn
    FROM ordered o JOIN walk w USING (account_id, ticker, currency, rn)
)"""


_REPLAY_INPUTS = f"""WITH RECURSIVE {DEDUPED_LEDGER_CTE},
{VENUES_CTE},
{SPLITS_CTE},
{SPLIT_ROWS_CTE}"""

RUNNING_REPLAY_CTES = f"""{_REPLAY_INPUTS},
{replay_sql_ctes()}"""

RUNNING_COST_BASIS_SQL = f"""{RUNNING_REPLAY_CTES}
SELECT account_id, ticker, currency, date, seq, action, qty, price, amount, average_price, accrued_qty
FROM replayed"""

# For report date 2024-06-28: trades up to the date, splits of any date.
REPLAYED_AS_OF_CTES = replay_sql_ctes("AND date <= DATE '2024-06-28'")

LATEST_COST_BASIS_CTE = """latest AS (
    SELECT account_id, ticker, currency, arg_max(average_price, rn) AS average_price,
           arg_max(accrued_qty, rn) AS accrued_qty
    FROM replayed GROUP BY account_id, ticker, currency
)"""

LATEST_COST_BASIS_SQL = f"""{_REPLAY_INPUTS},
{REPLAYED_AS_OF_CTES},
{LATEST_COST_BASIS_CTE}
SELECT * FROM latest"""
