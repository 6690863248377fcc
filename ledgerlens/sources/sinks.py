"""Writing result datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_dataset(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_sort: list[str] | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` to ``path``, replacing any earlier output there.

    Text formats carry a header line.  ``partition_sort`` sorts rows within
    each task's output (for example by date within each account) without a
    global sort; ``partition_by`` deals rows out by ranges of those keys first,
    so files follow one another in their order and a large key spans several.
    """
    out = df
    if partition_by:
        out = out.repartitionByRange(*partition_by)
    if partition_sort:
        out = out.sortWithinPartitions(*partition_sort)
    writer = out.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return the stored table."""
    write_dataset(df, path)
    return df.sparkSession.read.parquet(path)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of the table at ``path``, replacing only that partition.

    Writing the same batch again replaces its earlier output, which makes a
    replayed micro-batch idempotent.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def write_market_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each market table under ``folder/<name>``, replacing the earlier copy.

    ``folder`` must not be the folder the tables were read from: Spark would
    delete the files it is about to read.
    """
    for name, df in tables.items():
        write_dataset(df, f"{folder}/{name}")
