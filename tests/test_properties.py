"""Properties that hold whatever the data: order and partitioning do not matter,
accounts do not affect each other, and a split preserves cost.

The generated trades are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.operators.cost_basis import latest_cost_basis, replay_events, replay_positions
from ledgerlens.operators.ledger import dedupe_ledger
from ledgerlens.plans.inputs import report_inputs
from ledgerlens.schema import LEDGER
from tests.compare import assert_same_rows

AS_OF = dt.date(2024, 6, 28)


def test_results_ignore_input_order_and_partitioning(spark, sf001):
    inputs = report_inputs(spark, sf001)
    baseline = latest_cost_basis(inputs.ledger, inputs.splits, AS_OF).toPandas()
    shuffled = inputs.ledger.repartition(13).orderBy((inputs.ledger.seq * 7919) % 104729)
    again = latest_cost_basis(shuffled, inputs.splits, AS_OF).toPandas()
    assert_same_rows(again, baseline, atol=0)


def test_copies_collapse_in_dedupe(spark, sf001):
    inputs = report_inputs(spark, sf001)
    doubled = inputs.ledger.unionByName(inputs.ledger.withColumn("seq", inputs.ledger.seq + 10**12))
    assert_same_rows(dedupe_ledger(doubled).toPandas(), inputs.ledger.toPandas(), atol=0)


trade = st.tuples(
    st.sampled_from(["Buy", "Buy", "Sell"]),
    st.floats(min_value=0.01, max_value=100, allow_nan=False),
    st.floats(min_value=0.5, max_value=500, allow_nan=False),
)


def _plain_fold(events):
    """Plain-Python replay of one position's (action, qty, price) rows."""
    avg = held = 0.0
    states = []
    for action, q, p in events:
        if action == "Buy":
            total = held + q
            avg = 0.0 if total == 0 else (avg * held + p * q) / total
            held = total
        elif action == "Sell":
            held = held - q
        else:
            avg, held = avg / q, held * q
        states.append((avg, held))
    return states


@settings(max_examples=15, deadline=None)
@given(st.lists(trade, min_size=1, max_size=40), st.sampled_from([0.5, 2.0, 3.0, 0.1]), st.integers(1, 5))
def test_replay_matches_plain_fold_and_split_preserves_cost(spark, trades, ratio, batch_rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        start = dt.date(2024, 1, 1)
        rows = [
            (1, i, start + dt.timedelta(days=i), action, "T", q, p, q * p, 0.0, 0.0, "Usa", "USD", "Stock")
            for i, (action, q, p) in enumerate(trades)
        ]
        # a second position interleaved, to exercise key changes inside batches
        rows += [(2, i, start, "Buy", "T", 1.0, 1.0, 1.0, 0.0, 0.0, "Usa", "USD", "Stock") for i in range(3)]
        random.Random(len(rows)).shuffle(rows)
        ledger = spark.createDataFrame(rows, LEDGER)
        split_day = start + dt.timedelta(days=len(trades))
        splits = spark.createDataFrame([("T", split_day, ratio)], "ticker string, date date, ratio double")
        replayed = replay_positions(replay_events(ledger, splits)).where("account_id = 1").orderBy("date", "seq")
        got = [(r.average_price, r.accrued_qty) for r in replayed.collect()]
        expected = _plain_fold(trades + [("Split", ratio, 0.0)])
        assert got == expected
        before, after = expected[-2], expected[-1]
        assert abs(before[0] * before[1] - after[0] * after[1]) <= 1e-9 * max(1.0, abs(before[0] * before[1]))
        flags = replay_positions(replay_events(ledger, splits)).where("is_last").collect()
        assert sorted(r.account_id for r in flags) == [1, 2]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_hot_position_streams_through_small_batches(spark):
    """One position holding most rows is folded batch by batch, with its neighbours intact."""
    rng = random.Random(7)
    hot = [("Buy" if rng.random() < 0.6 else "Sell", round(rng.uniform(0.1, 5), 4), round(rng.uniform(1, 100), 2))
           for _ in range(20000)]
    start = dt.date(2000, 1, 1)
    rows = [
        (1, i, start + dt.timedelta(days=i // 5), action, "HOT", q, p, q * p, 0.0, 0.0, "Usa", "USD", "Stock")
        for i, (action, q, p) in enumerate(hot)
    ]
    rows += [(2 + i, i, start, "Buy", "COLD", 1.0, 2.0, 2.0, 0.0, 0.0, "Usa", "USD", "Stock") for i in range(50)]
    ledger = spark.createDataFrame(rows, LEDGER)
    splits = spark.createDataFrame([], "ticker string, date date, ratio double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
    try:
        final = {
            (r.account_id, r.ticker): (r.average_price, r.accrued_qty)
            for r in replay_positions(replay_events(ledger, splits)).where("is_last").collect()
        }
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert final[(1, "HOT")] == _plain_fold(hot)[-1]
    assert len(final) == 51
    assert all(final[(2 + i, "COLD")] == (2.0, 1.0) for i in range(50))
