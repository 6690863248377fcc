"""The cleaned inputs every report starts from."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.ledger import dedupe_ledger
from ledgerlens.operators.market import normalize_fx_rates, normalize_quotes, normalize_splits
from ledgerlens.session import materialize
from ledgerlens.sources.tables import read_table


@dataclass(frozen=True)
class ReportInputs:
    """Deduplicated ledger and normalised market tables, as lazy DataFrames."""

    ledger: DataFrame
    quotes: DataFrame
    fx_rates: DataFrame
    splits: DataFrame


def report_inputs(spark: SparkSession, data_dir: str) -> ReportInputs:
    """Build the report inputs from the stored raw tables in ``data_dir``."""
    instruments = read_table(spark, data_dir, "instruments")
    bars = read_table(spark, data_dir, "bars")
    return ReportInputs(
        ledger=dedupe_ledger(read_table(spark, data_dir, "ledger_entries")),
        quotes=normalize_quotes(bars, instruments),
        fx_rates=normalize_fx_rates(bars),
        splits=normalize_splits(read_table(spark, data_dir, "split_events"), instruments),
    )


def materialized_inputs(
    inputs: ReportInputs, tables: tuple[str, ...] = ("ledger", "fx_rates")
) -> ReportInputs:
    """The same inputs with ``tables`` stored once in the shared folder.

    A report reads the cleaned ledger (and the rates) in several branches,
    each needing different columns, so the optimizer cannot share one
    deduplication shuffle between them.  Storing them runs each cleaning
    shuffle once; every branch then scans only the columns it needs from the
    stored copy, and the lineage back to the raw tables is cut.  Tables read
    by a single branch are better left lazy.
    """
    return replace(inputs, **{name: materialize(getattr(inputs, name), name) for name in tables})
