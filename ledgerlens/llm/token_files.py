"""Counting the tokens of every document in flat token files.

A flat token file holds nothing but ids of two bytes, low byte first, one
document after another, with an end-of-document id after each.  There is no
index, so finding the documents means searching all of it:

1. Spark reads the files in blocks.  Its text reader does that for any file
   system and any file size, as "lines" between occurrences of a byte that the
   end-of-document id does not contain; joined again they are the file's bytes.
   Each piece is searched with numpy in one comparison.
2. A piece does not know where in its file it starts.  A running sum over the
   pieces of a file gives each its start, and with it which matches lie on an id
   and not across two.
3. A running maximum gives each piece the last end before it, which stitches
   documents that reach over pieces.

Only one small row for each piece takes part in 2 and 3, so the documents of a
large file stay spread over all tasks.  Tokens after a file's
last end count as one more document that is not closed.  An empty file has no
documents; two ends in a row enclose one of 0 tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.session import materialize

ID_BYTES = 2
BYTE_ORDER_MARK = 3
PIECE = ["file", "block", "piece"]


def search_pieces(spark: SparkSession, path: str, end_id: int) -> DataFrame:
    """(file, file_size, block, piece, size, ends): byte places of possible end ids in each piece."""
    first, second = end_id.to_bytes(ID_BYTES, "little")
    gap = next(bytes([b]) for b in (10, 1, 2) if b not in (first, second))
    lines = spark.read.option("lineSep", gap.decode()).text(path)
    blocks = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("line"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = 0
        for batch in batches:
            files, starts = batch.column("file"), batch.column("block").to_numpy()
            codes = files.dictionary_encode().indices.to_numpy()
            changes = np.flatnonzero((np.diff(starts) != 0) | (np.diff(codes) != 0)) + 1
            bounds = [0, *changes.tolist(), batch.num_rows] if batch.num_rows else []
            for begin, stop in zip(bounds, bounds[1:]):
                data = gap.join([*batch.column("line")[begin:stop].to_pylist(), b""])
                values = np.frombuffer(data, np.uint8)
                ends = np.flatnonzero((values[:-1] == first) & (values[1:] == second))
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "file": files[begin].as_py(),
                            "file_size": batch.column("file_size")[begin].as_py(),
                            "block": int(starts[begin]),
                            "piece": pieces,
                            "size": len(data),
                            "ends": ends,
                        }
                    ],
                    pa.schema(
                        [
                            ("file", pa.string()),
                            ("file_size", pa.int64()),
                            ("block", pa.int64()),
                            ("piece", pa.int64()),
                            ("size", pa.int64()),
                            ("ends", pa.list_(pa.int64())),
                        ]
                    ),
                )
                pieces += 1

    schema = "file string, file_size bigint, block bigint, piece bigint, size bigint, ends array<bigint>"
    return blocks.mapInArrow(search, schema)


def document_token_counts(spark: SparkSession, path: str, end_id: int) -> DataFrame:
    """One row per document of the files under ``path``: file, first_token, n_tokens, closed."""
    pieces = materialize(search_pieces(spark, path, end_id), "token-file-pieces")
    # The running sums need one small row for each piece: its last possible ends at an even and at an odd place.
    in_file = Window.partitionBy("file").orderBy("block", "piece")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    last = [F.expr(f"array_max(filter(ends, e -> e % {ID_BYTES} = {odd})) AS last_{odd}") for odd in (0, 1)]
    read = F.sum("size").over(Window.partitionBy("file"))
    # The text reader drops the three bytes of a byte order mark at a file's start; here they are ids.
    lost = F.when(read < F.col("file_size"), BYTE_ORDER_MARK).otherwise(0)
    start = F.coalesce(F.sum("size").over(before), F.lit(0)) + lost
    placed = pieces.select(*PIECE, "file_size", "size", *last).withColumn("start", start)
    last_end = F.col("start") + F.when(F.col("start") % ID_BYTES == 0, F.col("last_0")).otherwise(F.col("last_1"))
    placed = placed.withColumn("last_end", last_end).select(
        *PIECE,
        "start",
        F.coalesce(F.max("last_end").over(before) + ID_BYTES, F.lit(0)).alias("opened"),
        F.when(F.lead("file").over(in_file).isNull(), F.col("file_size")).alias("file_end"),
    )
    stitched = pieces.select(*PIECE, "ends").join(placed, PIECE).withColumn(
        "ends", F.expr(f"filter(transform(ends, e -> e + start), e -> e % {ID_BYTES} = 0)")
    )
    # Each document begins after the end before it; the rest of a file after its last end is a document too.
    begins = F.expr(f"concat(array(opened), transform(ends, e -> e + {ID_BYTES}))")
    stops = F.expr("concat(ends, array(file_end))")
    documents = stitched.select("file", F.explode(F.arrays_zip(begins.alias("begin"), stops.alias("stop"))).alias("d"), "file_end")
    closed = ~F.col("d.stop").eqNullSafe(F.col("file_end"))
    return documents.filter("d.stop > d.begin OR (d.stop = d.begin AND NOT d.stop <=> file_end)").select(
        "file",
        (F.col("d.begin") / ID_BYTES).cast("long").alias("first_token"),
        ((F.col("d.stop") - F.col("d.begin")) / ID_BYTES).cast("long").alias("n_tokens"),
        closed.alias("closed"),
    )
