"""Named jobs: each takes ``(spark, data_dir)`` and returns the job's result DataFrame.

``data_dir`` holds the stored tables as ``<name>.parquet``: ``ledger_entries``,
``instruments``, ``bars``, ``split_events``, ``dividend_events``,
``schwab_rows`` and ``t212_lines``.  Parameters take the defaults below; call
the functions in ``operators`` and ``plans`` directly for other values.  Jobs
that publish a table write it under the session's shared folder and return the
stored table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import asof, cash, cost_basis, currency, income, ledger, market
from ledgerlens.operators import pivot, positions, realized
from ledgerlens.plans import performance, portfolio, publish, refresh, returns, summary, timeline, trades
from ledgerlens.plans.inputs import materialized_inputs, report_inputs
from ledgerlens.session import new_output_dir, shared_dir
from ledgerlens.sources import exports
from ledgerlens.sources.ledger_store import LedgerStore
from ledgerlens.sources.sinks import write_and_read
from ledgerlens.sources.tables import read_parquet_or_empty, read_table
from ledgerlens.functions import utc_timestamp
from ledgerlens.schema import MARKET_DIVIDENDS, QUOTES, SPLITS

# Default report parameters.
AS_OF = dt.date(2024, 6, 28)
TARGET = "USD"
STEP_DAYS = 30
TIMELINE_END = dt.date(2024, 12, 31)
BENCHMARK = "QZMX"
MARKET_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return write_and_read(df, new_output_dir(spark, name))


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.dedupe_ledger(read_table(spark, data_dir, "ledger_entries"))


def _splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.normalize_splits(
        read_table(spark, data_dir, "split_events"), read_table(spark, data_dir, "instruments")
    )


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.normalize_quotes(
        read_table(spark, data_dir, "bars"), read_table(spark, data_dir, "instruments")
    )


def _fx(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.normalize_fx_rates(read_table(spark, data_dir, "bars"))


# Ledger


def dedupe_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ledger events collapsed to one row each (the start of every report)."""
    return _ledger(spark, data_dir)


def ledger_date_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and latest ledger date of every account."""
    return ledger.ledger_date_bounds(read_table(spark, data_dir, "ledger_entries"))


def quarantine_ledger_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows the reports reject, with the reason, published as a table."""
    return _publish(spark, ledger.quarantine_ledger_rows(_ledger(spark, data_dir)), "rejected_ledger_rows")


def inject_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger plus every market split as a Split event of each position in the ticker."""
    return ledger.inject_splits(_ledger(spark, data_dir), _splits(spark, data_dir))


# Market data


def instrument_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency, venue symbol, multiplier and ISIN country of every instrument."""
    return market.instrument_attributes(read_table(spark, data_dir, "instruments"))


def normalize_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quotes per ticker from raw bars, published as the quotes table."""
    return _publish(spark, _quotes(spark, data_dir), "quotes")


def normalize_fx_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily direct exchange rates from currency-pair bars, published as the rates table."""
    return _publish(spark, _fx(spark, data_dir), "fx_rates")


def normalize_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratios per ticker and day, published as the splits table."""
    return _publish(spark, _splits(spark, data_dir), "splits")


def normalize_market_dividends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-share dividends per ticker and day, published as the market dividends table."""
    dividends = market.normalize_market_dividends(
        read_table(spark, data_dir, "dividend_events"), read_table(spark, data_dir, "instruments")
    )
    return _publish(spark, dividends, "market_dividends")


def quarantine_market_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw market rows no normaliser can use, with the reason, published as a table."""
    rejected = market.quarantine_market_rows(
        read_table(spark, data_dir, "bars"),
        read_table(spark, data_dir, "split_events"),
        read_table(spark, data_dir, "dividend_events"),
        read_table(spark, data_dir, "instruments"),
    )
    return _publish(spark, rejected, "rejected_market_rows")


def market_data_needs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded tickers with their country and the period of market data the reports need."""
    return market.market_data_needs(read_table(spark, data_dir, "ledger_entries"), AS_OF)


def slice_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes and market dividends cut to the traded tickers and the needed period.

    Publishes the sliced dividends as a table and returns the sliced quotes;
    splits are not sliced.
    """
    needs = market.market_data_needs(read_table(spark, data_dir, "ledger_entries"), AS_OF)
    dividends = market.normalize_market_dividends(
        read_table(spark, data_dir, "dividend_events"), read_table(spark, data_dir, "instruments")
    )
    _publish(spark, market.slice_market(dividends, needs), "sliced_market_dividends")
    return market.slice_market(_quotes(spark, data_dir), needs)


def quotes_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's latest quote on the report date."""
    return asof.quotes_as_of(_quotes(spark, data_dir), AS_OF)


def fx_rates_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates into the report currency on the report date, at most three days old."""
    return asof.fx_rates_as_of(_fx(spark, data_dir), TARGET, AS_OF)


# Cost basis and positions


def running_cost_basis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average cost and held quantity after every trade and split of every position."""
    return cost_basis.running_cost_basis(_ledger(spark, data_dir), _splits(spark, data_dir))


def latest_cost_basis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position's average cost and quantity on the report date."""
    return cost_basis.latest_cost_basis(_ledger(spark, data_dir), _splits(spark, data_dir), AS_OF)


def net_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buys and sells netted per account and ticker, positive quantities only."""
    return positions.net_positions(_ledger(spark, data_dir), AS_OF)


def holdings_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each account holds on the report date, its cost and its value."""
    latest = cost_basis.latest_cost_basis(_ledger(spark, data_dir), _splits(spark, data_dir), AS_OF)
    return positions.holdings_as_of(latest, asof.quotes_as_of(_quotes(spark, data_dir), AS_OF))


# Money


def convert_ledger_currency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row's money in the report currency at the report date's rate."""
    return currency.convert_ledger_currency(_ledger(spark, data_dir), _fx(spark, data_dir), TARGET, AS_OF)


def cash_balances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uninvested cash per account and currency on the report date."""
    return cash.cash_balances(_ledger(spark, data_dir), AS_OF)


def capital_invested_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposits minus withdrawals per account, in the report currency."""
    converted = currency.convert_ledger_currency(_ledger(spark, data_dir), _fx(spark, data_dir), TARGET, AS_OF)
    return cash.capital_invested(converted, AS_OF)


def _income(spark: SparkSession, data_dir: str) -> DataFrame:
    converted = currency.convert_ledger_currency(_ledger(spark, data_dir), _fx(spark, data_dir), TARGET, AS_OF)
    return income.income_rows(converted, AS_OF)


def income_by_ticker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividend and interest income net of withheld tax, per account and ticker."""
    return income.income_by_ticker(_income(spark, data_dir))


def income_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income per account, day and ticker."""
    return income.income_by_day(_income(spark, data_dir))


def income_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income by year and month with totals, per account."""
    return pivot.pivot_year_month(_income(spark, data_dir), "date", "income")


def _realized(spark: SparkSession, data_dir: str) -> DataFrame:
    replayed = cost_basis.replay_positions(
        cost_basis.replay_events(_ledger(spark, data_dir), _splits(spark, data_dir), AS_OF)
    )
    return realized.realized_profit(replayed, AS_OF)


def realized_profit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realized profit of every sale against the average cost at the time, in trade currency."""
    return _realized(spark, data_dir)


def _realized_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = currency.rate_lookup(_fx(spark, data_dir), TARGET, AS_OF)
    return realized.realized_profit_converted(_realized(spark, data_dir), rates, TARGET)


def realized_profit_converted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realized profit restated in the report currency, profit included."""
    return _realized_converted(spark, data_dir)


def realized_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realized profit by year and month of sale with totals, per account."""
    return pivot.pivot_year_month(_realized_converted(spark, data_dir), "date", "profit")


# Reports


def portfolio_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings and cash of every account valued in the report currency."""
    return portfolio.portfolio_report(materialized_inputs(report_inputs(spark, data_dir)), TARGET, AS_OF)


def summary_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's eight summary measures in one row."""
    return summary.summary_wide(materialized_inputs(report_inputs(spark, data_dir)), TARGET, AS_OF)


def summary_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's summary as eight labelled rows with shares of capital."""
    return summary.summary_report(materialized_inputs(report_inputs(spark, data_dir)), TARGET, AS_OF)


def snapshot_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's timeline dates."""
    return timeline.snapshot_dates(read_table(spark, data_dir, "ledger_entries"), STEP_DAYS, TIMELINE_END)


def timeline_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's summary at every snapshot date with an open position."""
    return timeline.timeline_report(materialized_inputs(report_inputs(spark, data_dir)), TARGET, STEP_DAYS, TIMELINE_END)


# Broker exports


def _schwab_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.load_schwab_exports(read_table(spark, data_dir, "schwab_rows"))


def _t212_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.load_t212_exports(read_table(spark, data_dir, "t212_lines"))


def load_schwab_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows from Schwab export lines, published as a table."""
    return _publish(spark, _schwab_ledger(spark, data_dir), "schwab_ledger")


def load_t212_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows from Trading 212 export lines, published as a table."""
    return _publish(spark, _t212_ledger(spark, data_dir), "t212_ledger")


def quarantine_export_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that cannot become ledger rows, with the reason, published as a table."""
    rejected = exports.quarantine_export_rows(
        read_table(spark, data_dir, "schwab_rows"), read_table(spark, data_dir, "t212_lines")
    )
    return _publish(spark, rejected, "rejected_export_lines")


def ledger_from_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ledger from every broker's exports."""
    return exports.ledger_from_exports(read_table(spark, data_dir, "schwab_rows"), read_table(spark, data_dir, "t212_lines"))


def load_export_folders(spark: SparkSession, schwab_dir: str, t212_dir: str, **patterns: str) -> DataFrame:
    """The ledger of two folders of brokers' CSV files, published as a table; rejected lines become a table beside it.

    ``patterns`` are those of ``read_export_lines``: where a path names the account, and which files to read.
    """
    ledger_rows, rejected = exports.load_export_folders(spark, schwab_dir, t212_dir, **patterns)
    _publish(spark, rejected, "rejected_export_lines")
    return _publish(spark, ledger_rows, "exported_ledger")


def refreshed_ledger(spark: SparkSession, data_dir: str, store_path: str) -> DataFrame:
    """The stored ledger with fresh export rows added, in a ledger store at ``store_path``."""
    store = LedgerStore(store_path)
    store.create(read_table(spark, data_dir, "ledger_entries"))
    new_events = exports.exported_events(
        read_table(spark, data_dir, "schwab_rows"), read_table(spark, data_dir, "t212_lines")
    )
    store.add(new_events, 0)
    return store.read(spark)


def refresh_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ledger with fresh export rows merged in, published as the new ledger."""
    return refreshed_ledger(spark, data_dir, new_output_dir(spark, "ledger"))


def refresh_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored market history (loads before the cutoff) refreshed with later loads.

    Stores the history as of the cutoff, reads it back (a table never stored
    reads as empty), merges the newer loads for traded tickers, and publishes
    quotes, splits and market dividends.  Returns the merged quotes.
    """
    out = new_output_dir(spark, "market")
    cutoff = utc_timestamp(MARKET_CUTOFF)
    instruments = read_table(spark, data_dir, "instruments")
    bars = read_table(spark, data_dir, "bars")
    splits = read_table(spark, data_dir, "split_events")
    dividends = read_table(spark, data_dir, "dividend_events")
    tables = {
        "quotes": (market.normalize_quotes, bars, QUOTES, ["price", "currency"]),
        "splits": (market.normalize_splits, splits, SPLITS, ["ratio"]),
        "market_dividends": (market.normalize_market_dividends, dividends, MARKET_DIVIDENDS, ["price", "currency"]),
    }
    wanted = market.market_data_needs(read_table(spark, data_dir, "ledger_entries"), AS_OF)
    merged = {}
    for name, (normalize, raw, schema, values) in tables.items():
        stored_path = f"{out}/stored/{name}"
        write_and_read(normalize(raw.where(F.col("loaded_at") < cutoff), instruments), stored_path)
        stored = read_parquet_or_empty(spark, stored_path, schema)
        fresh = normalize(raw.where(F.col("loaded_at") >= cutoff), instruments)
        merged[name] = write_and_read(
            refresh.refresh_market_table(stored, fresh, wanted, values), f"{out}/merged/{name}"
        )
    return merged["quotes"]


def publish_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six dashboard datasets and return each one's row count.

    They lie in ``reports/<name>`` of the shared folder, where each run replaces the last.
    """
    return publish.publish_reports(
        report_inputs(spark, data_dir), f"{shared_dir(spark)}/reports",
        TARGET, AS_OF, STEP_DAYS, TIMELINE_END,
    )


def refresh_and_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add fresh exports to the stored ledger, publish every report from it, and return the published summary.

    The reports lie in ``refreshed-reports/<name>`` of the shared folder, where each run
    replaces the last.  Rejected export lines become a table.
    """
    quarantine_export_rows_job(spark, data_dir)
    ledger_rows = refreshed_ledger(spark, data_dir, new_output_dir(spark, "ledger"))
    inputs = replace(report_inputs(spark, data_dir), ledger=ledger_rows)
    out_dir = f"{shared_dir(spark)}/refreshed-reports"
    publish.publish_reports(inputs, out_dir, TARGET, AS_OF, STEP_DAYS, TIMELINE_END)
    summary_schema = "account_id bigint, description string, amount double, rate double"
    return spark.read.schema(summary_schema).option("header", "true").csv(f"{out_dir}/summary")


def holdings_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every open holding of every account at every timeline date, valued in the report currency."""
    return timeline.holdings_timeline(
        materialized_inputs(report_inputs(spark, data_dir)), TARGET, STEP_DAYS, TIMELINE_END
    )


def snapshot_fx_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate used for each currency on every timeline date, for auditing conversions."""
    return timeline.snapshot_fx_rates(report_inputs(spark, data_dir), TARGET, STEP_DAYS, TIMELINE_END)


def profit_by_ticker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each investment has earned over its whole life, sold-out ones included."""
    return performance.profit_by_ticker(materialized_inputs(report_inputs(spark, data_dir)), TARGET, AS_OF)


def money_weighted_return_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's yearly rate of return on the money paid in."""
    return performance.money_weighted_return(materialized_inputs(report_inputs(spark, data_dir)), TARGET, AS_OF)


def valuation_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quotes and exchange rates behind every reported value, with their age and gaps."""
    return performance.valuation_audit(materialized_inputs(report_inputs(spark, data_dir)), TARGET, AS_OF)


def dividend_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividends each account should have received against those in its ledger."""
    dividends = normalize_market_dividends_job(spark, data_dir)
    return performance.dividend_check(materialized_inputs(report_inputs(spark, data_dir)), dividends, TARGET, AS_OF)


def dividend_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividends each account can expect over the next year from the shares it holds now."""
    dividends = normalize_market_dividends_job(spark, data_dir)
    return performance.dividend_forecast(materialized_inputs(report_inputs(spark, data_dir)), dividends, TARGET, AS_OF)


def tax_lots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with the purchases it closes, first in first out, and the lots still open."""
    return trades.tax_lots(materialized_inputs(report_inputs(spark, data_dir)), TARGET, AS_OF)


def trade_price_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price of every trade beside the market's on its day."""
    return trades.trade_price_check(materialized_inputs(report_inputs(spark, data_dir)), AS_OF)


def missing_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings and cash that the ledger takes below zero, with since when and how much."""
    return trades.missing_history(materialized_inputs(report_inputs(spark, data_dir), ("ledger",)), AS_OF)


def monthly_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's gain, return and compounded growth by month."""
    return returns.monthly_returns(materialized_inputs(report_inputs(spark, data_dir)), TARGET, AS_OF)


def benchmark_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each account would be worth by month had all money paid in bought one security."""
    return returns.benchmark_comparison(materialized_inputs(report_inputs(spark, data_dir)), TARGET, AS_OF, BENCHMARK)


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """The portfolio report: the main dashboard table."""
    return portfolio_report_job(spark, data_dir).orderBy("account_id", "ticker")
