"""Portfolio analytics over brokerage ledgers and market data, as Spark DataFrame jobs.

The package turns broker exports and provider market data into one clean
transaction ledger per account, and from it computes average cost, holdings,
income, cash, realized profit, currency conversion, monthly pivots, account
summaries and their history over time.  Every operator is a function from
DataFrames to a DataFrame, keyed by ``account_id`` so that one plan serves
any number of accounts.

Layout:

* ``functions``  column expressions (mappings, money parsing, rounding, dates)
* ``sources``    table readers, broker export loaders and dataset writers
* ``operators``  ledger, market, as-of, cost-basis and report building blocks
* ``plans``      end-to-end reports (portfolio, summary, timeline, publishing)
* ``streaming``  incremental ingestion of exports and market data
* ``jobs``       one ``(spark, data_dir)`` entry point per named query
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
