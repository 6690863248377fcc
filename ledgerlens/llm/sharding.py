"""Dealing documents into shards of nearly equal size, equal texts together.

Longest processing time first: groups, largest first, each go to the shard that
has least so far, found through a heap.  The groups of a corpus are too many for
one machine, so the heap gets a bounded number of items: every group larger
than one part in ``BUNDLES`` of the corpus on its own (there are fewer than
``BUNDLES`` of those), and the small ones in ``BUNDLES`` bundles by their hash.
Shards then differ by less than a small bundle, unless one group alone is larger
than a shard's share.

Slots number each shard's rows from 0 without gaps.  Rows are numbered within
small random buckets, which start where the buckets before them end, so no task
has to sort a whole shard.

A text's size is its UTF-8 bytes plus 1.  Null texts have no bytes and form a
group of their own.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.corpus import read_documents
from ledgerlens.session import materialize

BUNDLES = 4096
ROWS_PER_BUCKET = 20_000


def longest_first(sizes: dict[str, int], n_shards: int) -> dict[str, int]:
    """A shard for each named item: the largest first, each to the least loaded shard; ties by name and number."""
    loads = [(0, shard) for shard in range(n_shards)]
    shards = {}
    for name, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        load, shard = loads[0]
        shards[name] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return shards


def deal_into_shards(
    docs: DataFrame, n_shards: int = 8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot."""
    spark, text = docs.sparkSession, F.col(text_col)
    measured = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256).alias("group"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = materialize(
        measured.withColumn("bundle", F.concat(F.lit("bundle "), F.pmod(F.xxhash64("group"), F.lit(BUNDLES)))), "measured"
    )
    groups = materialize(rows.groupBy("group", "bundle").agg(F.sum("size").alias("size")), "text-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    is_large = F.col("size") > total / BUNDLES
    items = groups.groupBy(F.when(is_large, F.col("group")).otherwise(F.col("bundle")).alias("item")).agg(F.sum("size"))
    shards = spark.createDataFrame(
        list(longest_first(dict(map(tuple, items.collect())), n_shards).items()), "item string, shard int"
    )
    # At most 2 * BUNDLES rows, whatever the corpus.
    own = F.broadcast(shards.select(F.col("item").alias("group"), F.col("shard").alias("own_shard")))
    bundled = F.broadcast(shards.select(F.col("item").alias("bundle"), F.col("shard").alias("bundle_shard")))
    dealt = rows.join(own, "group", "left").join(bundled, "bundle", "left")
    n_buckets = rows.count() // (ROWS_PER_BUCKET * n_shards) + 1
    placed = materialize(
        dealt.select(
            "doc_id",
            "size",
            "text_crc32",
            F.coalesce("own_shard", "bundle_shard").alias("shard"),
            F.pmod(F.xxhash64("row"), F.lit(n_buckets)).alias("bucket"),
            "row",
        ),
        "placed",
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    starts = starts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "row")) - 1
    numbered = placed.withColumn("place", place).join(starts, ["shard", "bucket"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"))


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents in eight shards of nearly equal bytes."""
    return deal_into_shards(read_documents(spark, data_dir)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
