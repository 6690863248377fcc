"""Reading the documents table, and column expressions several operators share."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``<data_dir>/documents.parquet``: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id written in decimal, modulo ``divisor``; a null id counts as an empty text.

    Splits a corpus into folds that do not depend on row order or partitioning.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % divisor


def free_name(df: DataFrame, base: str) -> str:
    """A column name no column of ``df`` has, for a helper column beside arbitrary others."""
    taken = {c.lower() for c in df.columns}
    return base if base.lower() not in taken else f"{base}_{uuid.uuid4().hex}"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of a URI or of a plain absolute path."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
