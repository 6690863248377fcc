"""Reading the stored tables with explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schema import MARKET_DIVIDENDS, QUOTES, RAW_TABLES, SPLITS

# The stored market tables and their schemas.
MARKET_TABLES = {"quotes": QUOTES, "splits": SPLITS, "market_dividends": MARKET_DIVIDENDS}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    The explicit schema skips footer inference and keeps column pruning and
    filter pushdown working against the Parquet scan.
    """
    return spark.read.schema(RAW_TABLES[name]).parquet(os.path.join(data_dir, f"{name}.parquet"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored Parquet table, or an empty table of that schema when nothing is stored yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def read_market_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The stored quotes, splits and market dividends under ``folder``; a missing one is empty."""
    return {
        name: read_parquet_or_empty(spark, os.path.join(folder, name), schema)
        for name, schema in MARKET_TABLES.items()
    }
