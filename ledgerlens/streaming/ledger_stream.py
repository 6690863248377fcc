"""Continuous merge of broker export files into the stored ledger.

Export files land in two folders (Schwab rows and Trading 212 lines, as
Parquet, each landed file holding whole export files).  One streaming query
reads both folders and adds every micro-batch to the ledger store with
``foreachBatch``:

* A batch compares its rows with the last days of the history and with what earlier
  batches added in the same quarters.  If the job dies after writing but before the
  checkpoint commit, the repeated batch computes the same rows and replaces
  its own part, so nothing is lost or doubled.
* Resume dates come from the stored history alone, so an old export of any
  account still merges under the same rule as a one-off refresh, and no row is
  discarded as late.  No watermark is used: it would drop a new account's old
  history.

Rejected lines go to a quarantine log of the same kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlens.schema import SCHWAB_ROWS, T212_LINES
from ledgerlens.sources import exports
from ledgerlens.sources.batch_log import BatchLog
from ledgerlens.sources.ledger_store import LedgerStore

REJECTED_LINES = StructType([
    StructField("broker", StringType()), StructField("account_id", LongType()),
    StructField("file_path", StringType()), StructField("line_no", LongType()),
    StructField("reason", StringType()), StructField("label", StringType()),
])
FILE_BUCKETS = 64
SCHWAB_COLUMNS = SCHWAB_ROWS.fieldNames()
T212_COLUMNS = T212_LINES.fieldNames()
# A file delivered twice in one micro-batch brings copies of its lines.
LINE_KEY = ["file_path", "line_no"]


def export_line_stream(
    spark: SparkSession, schwab_dir: str, t212_dir: str, max_files_per_trigger: int = 64
) -> DataFrame:
    """Both brokers' landed export files as one stream, tagged with ``broker``."""

    def stream(folder: str, schema, broker: str) -> DataFrame:
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder)
            .withColumn("broker", F.lit(broker))
        )

    return stream(schwab_dir, SCHWAB_ROWS, "schwab").unionByName(
        stream(t212_dir, T212_LINES, "t212"), allowMissingColumns=True
    )


def rejected_line_log(path: str) -> BatchLog:
    """The log of rejected lines under ``path``; the lines of one file lie together."""
    return BatchLog(path, REJECTED_LINES, F.pmod(F.hash("file_path"), F.lit(FILE_BUCKETS)))


def read_ledger(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged ledger: stored history plus every added batch."""
    return LedgerStore(table_path).read(spark)


def read_rejected_lines(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Every line that could not become a ledger row, once."""
    log = rejected_line_log(quarantine_path)
    return log.read(spark, log.batches(spark))


class LedgerMerge:
    """``foreachBatch`` handler adding one micro-batch of export lines to the ledger."""

    def __init__(self, table_path: str, quarantine_path: str):
        self.store = LedgerStore(table_path)
        self.rejected = rejected_line_log(quarantine_path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            schwab_rows = batch.where(F.col("broker") == "schwab").select(*SCHWAB_COLUMNS).dropDuplicates(LINE_KEY)
            t212_lines = batch.where(F.col("broker") == "t212").select(*T212_COLUMNS).dropDuplicates(LINE_KEY)
            self.store.add(exports.exported_events(schwab_rows, t212_lines), batch_id)

            rejected = exports.quarantine_export_rows(schwab_rows, t212_lines).persist()
            seen = self.rejected.read(spark, batch_id, self.rejected.keys_of(rejected))
            self.rejected.write(rejected.join(seen.select(*LINE_KEY), LINE_KEY, "left_anti"), batch_id)
            rejected.unpersist()
        finally:
            batch.unpersist()


def start_ledger_stream(
    spark: SparkSession,
    stored: DataFrame,
    schwab_dir: str,
    t212_dir: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint_path``) the continuous ledger merge.

    On first start the deduplicated ``stored`` ledger becomes the store's
    history; later starts keep it.  With ``available_now`` the query
    processes every landed file and stops; otherwise it polls for new files.
    """
    LedgerStore(table_path).create(stored)
    writer = (
        export_line_stream(spark, schwab_dir, t212_dir, max_files_per_trigger)
        .writeStream.foreachBatch(LedgerMerge(table_path, quarantine_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
    return writer.start()
