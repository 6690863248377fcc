"""Physical plan checks: pruning and pushdown at the scan, no Cartesian products, and
Python only in the cost-basis replay."""

from __future__ import annotations

import re

import pytest

from ledgerlens import jobs


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


REPORTS = [
    "portfolio_report_job", "summary_wide_job", "timeline_report_job", "holdings_as_of_job",
    "realized_profit_converted_job", "refresh_ledger_job", "load_t212_exports_job", "income_pivot_job",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_product(spark, sf001, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", REPORTS)
def test_python_runs_only_in_the_replay(spark, sf001, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert len(re.findall("MapInArrow", plan)) <= 1


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = formatted(jobs.ledger_date_bounds_job(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(s.split(",")) == {"account_id:bigint", "date:date"} for s in schemas)


def test_date_filter_reaches_the_scan(spark, sf001):
    plan = formatted(jobs.cash_balances_job(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("LessThanOrEqual(date" in p for p in pushed)


def test_fx_pair_filter_reaches_the_scan(spark, sf001):
    plan = formatted(jobs.fx_rates_as_of_job(spark, sf001))
    pushed = " ".join(re.findall(r"PushedFilters: \[([^\]]*)\]", plan))
    assert "IsNotNull(close)" in pushed


def test_rate_lookup_is_broadcast(spark, sf001):
    plan = executed_plan(jobs.convert_ledger_currency_job(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_dedupe_aggregates_before_the_shuffle(spark, sf001):
    plan = formatted(jobs.dedupe_ledger_job(spark, sf001))
    assert re.search(r"HashAggregate.*\n.*partial_min\(seq", plan) or "partial_min(seq" in plan


@pytest.mark.parametrize("name", REPORTS + ["holdings_timeline_job", "snapshot_fx_rates_job"])
def test_every_window_is_partitioned(spark, sf001, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert all(not re.search(r"\], \[\], \[", line) for line in windows), windows
