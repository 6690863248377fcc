"""Continuous folding of newly landed bars, splits and dividends into the market tables.

Rows may arrive in any order and grouping, and a revised close may arrive
after newer days.  Each micro-batch reduces its own rows to one candidate per
(symbol, day) that keeps its load time, and adds them to a log by quarter
(``BatchLog``, whose merged parts keep the newest candidates only).  The quarters the
batch touched are then rebuilt from the log with the same newest-load-wins rule as the batch
normalisers and replaced in the published quotes, splits and dividends.  So a stale
reload never replaces a newer row, no row is discarded as late, and a day's bars
rewrite one quarter, however long the history is.

The log keeps rows of all symbols.  When an instrument is listed later, or its venue
changes, the next start publishes what the log already has of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType, TimestampType

from ledgerlens.functions import date_of_epoch_seconds
from ledgerlens.operators.market import NORMALIZED_QUOTES_SQL, instrument_attributes
from ledgerlens.schema import BARS, DIVIDEND_EVENTS, MARKET_DIVIDENDS, QUOTES, SPLIT_EVENTS, SPLITS
from ledgerlens.sources.batch_log import BatchLog, quarter_of
from ledgerlens.sources.tables import read_parquet_or_empty

PUBLISHED_SCHEMAS = {"quotes": QUOTES, "splits": SPLITS, "market_dividends": MARKET_DIVIDENDS}

# Per published table: the raw source and its value column; the value of a split is a quotient.
TABLES = {
    "quotes": ("bars", "close"),
    "splits": ("split_events", None),
    "market_dividends": ("dividend_events", "amount"),
}


def market_event_stream(
    spark: SparkSession, bars_dir: str, splits_dir: str, dividends_dir: str,
    max_files_per_trigger: int = 64,
) -> DataFrame:
    """The three landed raw tables as one stream, tagged with ``source``."""

    def stream(folder: str, schema, source: str) -> DataFrame:
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder)
            .withColumn("source", F.lit(source))
        )

    return (
        stream(bars_dir, BARS, "bars")
        .unionByName(stream(splits_dir, SPLIT_EVENTS, "split_events"), allowMissingColumns=True)
        .unionByName(stream(dividends_dir, DIVIDEND_EVENTS, "dividend_events"), allowMissingColumns=True)
    )


VENUE = StructType([
    StructField("ticker", StringType()), StructField("venue_symbol", StringType()),
    StructField("currency", StringType()), StructField("multiplier", DoubleType()),
])
CANDIDATE = StructType([
    StructField("symbol", StringType()), StructField("date", DateType()),
    StructField("loaded_at", TimestampType()), StructField("value", DoubleType()),
])


def newest(candidates: DataFrame) -> DataFrame:
    """Per (symbol, day), the candidate with the newest load; of equal loads the larger value."""
    best = candidates.groupBy("symbol", "date").agg(F.max(F.struct("loaded_at", "value")).alias("best"))
    return best.select("symbol", "date", "best.loaded_at", "best.value")


def candidates(batch: DataFrame, table: str) -> DataFrame:
    """The newest candidates among the batch's rows for ``table``."""
    source, value = TABLES[table]
    rows = batch.where(F.col("source") == source)
    if table == "splits":
        value = F.try_divide(F.col("numerator"), F.col("denominator"))
        rows = rows.where((F.col("denominator") != 0) & (value > 0))
    elif table == "quotes":
        rows = rows.where(F.col(value).isNotNull())
    value = value if isinstance(value, Column) else F.col(value)
    return newest(rows.select("symbol", date_of_epoch_seconds(F.col("ts")).alias("date"), "loaded_at", value.alias("value")))


def published_rows(candidates: DataFrame, venues: DataFrame, table: str) -> DataFrame:
    """The rows of the published ``table``: the newest candidates of listed instruments."""
    listed = newest(candidates).join(venues, F.col("symbol") == F.col("venue_symbol"))
    columns = {
        "quotes": [(F.col("value") * F.col("multiplier")).alias("price"), F.col("currency")],
        "splits": [F.col("value").alias("ratio")],
        "market_dividends": [F.col("value").alias("price"), F.col("currency")],
    }[table]
    return listed.select("ticker", "date", *columns)


def read_published(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A published market table (quotes, splits or market_dividends) as plain rows."""
    schema = PUBLISHED_SCHEMAS[table]
    return read_parquet_or_empty(spark, f"{out_dir}/{table}", schema).select(*schema.fieldNames())


class MarketFold:
    """``foreachBatch`` handler folding one micro-batch into the market tables.

    Rebuilding from the log, not from the published rows, keeps a repeated batch
    idempotent.
    """

    def __init__(self, instruments: DataFrame, out_dir: str):
        self.venues = instrument_attributes(instruments).where(F.col("venue_symbol").isNotNull()).select(*VENUE.fieldNames())
        self.out_dir = out_dir
        self.logs = {t: BatchLog(f"{out_dir}/log/{t}", CANDIDATE, quarter_of(F.col("date")), newest) for t in TABLES}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for table, log in self.logs.items():
                found = candidates(batch, table).persist()
                log.write(found, batch_id)
                self._publish(batch.sparkSession, table, batch_id + 1, log.keys_of(found))
                found.unpersist()
        finally:
            batch.unpersist()

    def _publish(self, spark: SparkSession, table: str, batches: int, quarters: list[int]) -> None:
        """Replace the given quarters of a published table by what the first ``batches`` batches say."""
        if not quarters:
            return
        rows = published_rows(self.logs[table].read(spark, batches, quarters), self.venues, table)
        (
            rows.withColumn("quarter", quarter_of(F.col("date")))
            .repartition("quarter").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("quarter").parquet(f"{self.out_dir}/{table}")
        )

    def publish_newly_listed(self, spark: SparkSession) -> None:
        """Publish the logged rows of instruments that are new or have changed since the last start."""
        path = f"{self.out_dir}/venues"
        changed = self.venues.exceptAll(read_parquet_or_empty(spark, path, VENUE)).persist()
        if not changed.isEmpty():
            for table, log in self.logs.items():
                batches = log.batches(spark)
                logged = log.read(spark, batches)
                own = logged.join(changed, logged["symbol"] == changed["venue_symbol"], "left_semi")
                self._publish(spark, table, batches, log.keys_of(own))
            self.venues.write.mode("overwrite").parquet(path)
        changed.unpersist()


def start_market_stream(
    spark: SparkSession,
    instruments: DataFrame,
    bars_dir: str,
    splits_dir: str,
    dividends_dir: str,
    out_dir: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint_path``) folding landed market rows into ``out_dir``."""
    fold = MarketFold(instruments, out_dir)
    fold.publish_newly_listed(spark)
    writer = (
        market_event_stream(spark, bars_dir, splits_dir, dividends_dir, max_files_per_trigger)
        .writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Reference SQL for tests (DuckDB): once every landed row is folded in, the
# published quotes equal the batch normalisation of all bars.
FOLDED_QUOTES_SQL = NORMALIZED_QUOTES_SQL
