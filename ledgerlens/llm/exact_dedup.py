"""Exact deduplication that shuffles only rows whose text may be repeated.

Texts are equal when they are identical after every run of white space became
one space.  Most texts of a corpus occur once, and moving them between
executors to find that out is the main cost of a plain ``GROUP BY``.  So two
passes go over the texts' hashes:

1. Each hash sets two slots of a Bloom filter.  Slots that were hit more than
   once are packed into 4 KB bitmaps.
2. Every row tests its own two slots.  A row with a slot that nothing else hit
   is the only one of its text and passes straight through.  The others are
   grouped by SHA-256, which decides exactly; false alarms of the filter
   only cost a little shuffling.

The bitmaps are broadcast; ``max_filter_bits`` bounds them (2**30 bits are
128 MB).  A corpus too large for that filter still gets the right result, but
more of its rows shuffle.  All of it is built-in column functions.

A null text counts as empty.  Rows with a null id sort after all others of
their text.  Of rows equal in both id and text exactly one is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import free_name, read_documents
from ledgerlens.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BITS_PER_ROW = 16
BITS_PER_BITMAP = 32768

# The same classes by a plain GROUP BY, for DuckDB.
EXACT_COPIES_SQL = r"""
WITH hashed AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text_sha256) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY text_sha256) AS kept,
       text_sha256
FROM hashed
"""


def text_digest(text: Column) -> Column:
    """SHA-256, as 32 bytes, of the text with runs of white space made one space."""
    even = F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")
    return F.unhex(F.sha2(even.cast("binary"), 256))


def _slots(digest: Column, bits: int) -> list[Column]:
    """The two filter slots of a digest, from 1 to ``bits``."""
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(bits)) + 1 for i in range(2)]


def repeat_filter(digests: DataFrame, bits: int) -> DataFrame:
    """Bitmaps (bucket, bits) of the slots that column ``digest`` hits more than once."""
    repeated = (
        digests.select(F.explode(F.array(*_slots(F.col("digest"), bits))).alias("slot"))
        .groupBy("slot")
        .agg(F.count("*").alias("hits"))
        .filter("hits > 1")
    )
    return repeated.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )


def _has_bit(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return byte.cast("long").bitwiseAND(F.pow(F.lit(2), position % 8).cast("long")) != 0


def flag_possible_repeats(rows: DataFrame, digest: str, filters: DataFrame, bits: int, flag: str) -> DataFrame:
    """``rows`` with a boolean ``flag``: false only where no other row has the same digest."""
    out, hits = rows, []
    for slot in _slots(F.col(digest), bits):
        bucket, bitmap = free_name(out, "filter_bucket"), free_name(out, "filter_bits")
        side = filters.select(F.col("bucket").alias(bucket), F.col("bits").alias(bitmap))
        hit = free_name(out, f"filter_hit_{len(hits)}")
        out = (
            out.join(F.broadcast(side), F.bitmap_bucket_number(slot) == F.col(bucket), "left")
            .withColumn(hit, F.coalesce(_has_bit(F.col(bitmap), F.bitmap_bit_position(slot)), F.lit(False)))
            .drop(bucket, bitmap)
        )
        hits.append(hit)
    return out.withColumn(flag, F.col(hits[0]) & F.col(hits[1])).drop(*hits)


def filter_bits(n_rows: int, max_filter_bits: int) -> int:
    """A power of two with about ``BITS_PER_ROW`` bits for each row, within the bound."""
    wanted = 1 << max(n_rows * BITS_PER_ROW, BITS_PER_BITMAP).bit_length()
    return min(wanted, max_filter_bits)


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_filter_bits: int = 2**30
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest id with the same text and ``kept`` marks the
    one row of each text that stays.
    """
    hashed = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            text_digest(F.col(text_col)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-digests",
    )
    bits = filter_bits(hashed.count(), max_filter_bits)
    flagged = materialize(
        flag_possible_repeats(hashed, "digest", repeat_filter(hashed, bits), bits, "maybe_repeated"),
        "flagged-digests",
    )
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    groups = materialize(
        flagged.filter("maybe_repeated")
        .groupBy("digest")
        .agg(F.min(order).alias("first"), F.count("*").alias("group_size")),
        "repeated-texts",
    )
    # Both join inputs are plain scans, so adaptive execution can split a text with very many copies.
    repeated = (
        flagged.filter("maybe_repeated")
        .join(groups, "digest")
        .select(
            "doc_id",
            F.col("first.doc_id").alias("keep_id"),
            "group_size",
            (F.col("row") == F.col("first.row")).alias("kept"),
            "digest",
        )
    )
    single = flagged.filter("NOT maybe_repeated").select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "digest",
    )
    return single.unionAll(repeated).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_filter_bits: int = 2**30
) -> DataFrame:
    """``docs`` with one whole row left of each text, the one with the smallest id.

    Rows whose text occurs once are never shuffled.  Copies meet in an
    aggregate that keeps one row per task first, so a text that makes up much
    of the corpus does not gather in one place.
    """
    digest, flag, row = (free_name(docs, n) for n in ("text_digest", "maybe_repeated", "whole_row"))
    hashed = docs.withColumn(digest, text_digest(F.col(text_col)))
    digests = materialize(hashed.select(F.col(digest).alias("digest")), "text-digests")
    bits = filter_bits(digests.count(), max_filter_bits)
    filters = materialize(repeat_filter(digests, bits), "repeat-filter")
    flagged = flag_possible_repeats(hashed, digest, filters, bits, flag)
    first = F.min_by(F.struct(*[F.col(f"`{c}`") for c in docs.columns]), F.struct(F.col(id_col).isNull(), F.col(id_col)))
    repeated = flagged.filter(F.col(flag)).groupBy(digest).agg(first.alias(row)).select(f"{row}.*")
    return flagged.filter(~F.col(flag)).select(*docs.columns).unionAll(repeated)


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of the stored documents, dropped rows included."""
    return exact_copies(read_documents(spark, data_dir))
