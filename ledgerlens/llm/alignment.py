"""Aligning the tokens of two tokenizers: which ids of one stand for the same bytes as which of the other.

Both tokenizers encode a space and the text.  Where a token of A and a token of B end at
the same byte, the tokens are cut into groups; each pair of tokens whose bytes
overlap is a link.  Id pairs that are linked often in the whole corpus are
trustworthy translations, so each document is also scored by them.

Tokens never reach over a space that follows another character (``units``), so
within a block of texts each distinct unit is encoded and aligned once.  That
part stays in Arrow from the token ids on:

1. The lists of ids are flattened, and a running sum of their bytes gives each
   token's end.  The units lie one after another and are equally long for both
   tokenizers, so one number names a unit and an end in it.
2. An outer hash join on the ends finds where both end.  In order of their ends,
   every row is one link: its tokens are the next of either side.
3. Grouping counts a document's links by id pair.  Spark adds these partial counts
   up over the corpus, and joins the sums back to the documents.

Texts that are null or empty, and texts that a tokenizer does not give back byte
for byte, have no tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.corpus import read_documents
from ledgerlens.session import materialize

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
TEXT_BYTES_AT_ONCE = 3 << 20
UNITS_AT_ONCE = 5_000
# Id pairs that every executor may hold; beyond that the join shuffles.
MOST_BROADCAST_PAIRS = 4_000_000

# From a space after another character to before the next such space, which a text's last character is not.
UNIT = re.compile(r"(?: [^ ]*+(?<=\s))* [^ ]*+(?: \Z)?")

ALIGNED = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
    "links array<struct<a: int, b: int, times: bigint>>"
)


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters stand for themselves, and the other bytes, in order, for characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def piece_bytes(piece: str) -> bytes:
    """The bytes that a piece stands for: <0x0A> is one byte, and the mark is a space."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace(SPACE_MARK, " ").encode()


def id_lists(ids: list[list[int]]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])))


@dataclass
class TokenizerPair:
    """Both tokenizers, from the content of their files; each Python worker sets them up once."""

    byte_level: str
    pieces: bytes

    @cached_property
    def a(self) -> tokenizers.Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
        tokenizer = tokenizers.Tokenizer.from_str(self.byte_level)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def a_bytes(self) -> pa.Array:
        byte, tokens = byte_of_character(), sorted(self.a.get_vocab().items(), key=lambda item: item[1])
        return pa.array([bytes(byte.get(c, 63) for c in token) for token, _ in tokens], pa.binary())

    @cached_property
    def b_bytes(self) -> pa.Array:
        return pa.array([piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())], pa.binary())

    @cached_property
    def has_units(self) -> bool:
        """Whether no piece goes on after a space that follows another character."""
        return not any(SPACE_MARK in self.b.id_to_piece(i).lstrip(SPACE_MARK) for i in range(self.b.get_piece_size()))

    def encode(self, units: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids of texts that begin with a space, which B puts there itself."""
        a = []
        for begin in range(0, len(units), UNITS_AT_ONCE):  # an encoding holds far more than its ids
            part = self.a.encode_batch_fast(units[begin : begin + UNITS_AT_ONCE], add_special_tokens=False)
            a += [e.ids for e in part]
        return id_lists(a), id_lists(self.b.encode([u[1:] for u in units], num_threads=1))


def read_tokenizers(tokenizer_dir: str | None = None) -> TokenizerPair:
    """The two tokenizers in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        return TokenizerPair(a.read(), b.read())


def joined(offsets: np.ndarray, parts: pa.Array, between: str) -> pa.Array:
    """Consecutive strings joined to one for each list."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts), between)


def align_units(units: pa.Array, pair: TokenizerPair) -> pa.Table:
    """For each unit: whole (both tokenizers give its bytes back), n_a, n_b, n_groups, groups, and links as a list of (a, b)."""
    a, b = pair.encode(units.to_pylist())
    a_bytes, b_bytes = pair.a_bytes.take(a.flatten()), pair.b_bytes.take(b.flatten())
    spelled = [pc.binary_join(pa.ListArray.from_arrays(x.offsets, y), b"") for x, y in ((a, a_bytes), (b, b_bytes))]
    whole = pc.and_(*(pc.equal(s, units.cast(pa.binary())) for s in spelled))

    # The tokens of units that are not whole are left out, so that all ends agree.
    whole_np = whole.to_numpy(zero_copy_only=False)
    sides, counts = [], []
    for name, ids, own in (("a", a, a_bytes), ("b", b, b_bytes)):
        keep = pc.take(whole, pc.list_parent_indices(ids))
        ends = pc.cumulative_sum(pc.binary_length(own.filter(keep)).cast(pa.int64()))
        sides.append(pa.table({"end": ends, name: ids.flatten().filter(keep)}))
        counts.append(np.where(whole_np, pc.list_value_length(ids).to_numpy(zero_copy_only=False), 0))
    rows = sides[0].join(sides[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    both = pc.and_(rows["a"].is_valid(), rows["b"].is_valid()).to_numpy()
    ends = rows["end"].to_numpy()
    unit_ends = np.cumsum(np.where(whole_np, pc.binary_length(units.cast(pa.binary())).to_numpy(), 0))
    link_offsets = np.append(0, np.searchsorted(ends, unit_ends, side="right"))
    group_offsets = np.append(0, np.searchsorted(ends[both], unit_ends, side="right"))

    texts = []
    for side in sides:
        stops = np.searchsorted(side["end"].to_numpy(), ends[both], side="right")
        texts.append(joined(np.append(0, stops), side.column(1).combine_chunks().cast(pa.string()), ","))
    links = pa.StructArray.from_arrays(
        [pc.fill_null_backward(rows[name]).combine_chunks() for name in ("a", "b")], ["a", "b"]
    )
    return pa.table(
        {
            "whole": whole, "n_a": counts[0], "n_b": counts[1], "n_groups": np.diff(group_offsets),
            "groups": joined(group_offsets, pc.binary_join_element_wise(*texts, "|"), ";"),
            "links": pa.ListArray.from_arrays(pa.array(link_offsets, pa.int32()), links),
        }
    )


def align_block(texts: list[str | None], pair: TokenizerPair) -> list[pa.Array]:
    """The columns of ``ALIGNED`` for some texts."""
    split = [(UNIT.findall(f" {t}") if pair.has_units else [f" {t}"]) if t else [] for t in texts]
    offsets = np.cumsum([0, *map(len, split)])
    coded = pa.array(chain.from_iterable(split), pa.string(), size=int(offsets[-1])).dictionary_encode()
    units, places = align_units(coded.dictionary, pair), coded.indices
    totals = {}
    for name in ("whole", "n_a", "n_b", "n_groups"):
        running = np.append(0, np.cumsum(units[name].to_numpy()[places.to_numpy()], dtype=np.int64))
        totals[name] = running[offsets[1:]] - running[offsets[:-1]]

    # A text that is not whole has no tokens at all.
    usable = totals["whole"] == np.diff(offsets)
    keep = np.repeat(usable, np.diff(offsets))
    places, sizes = places.filter(pa.array(keep)), np.where(usable, np.diff(offsets), 0)
    links = pc.take(units["links"].combine_chunks(), places)
    text = np.repeat(np.repeat(np.arange(len(texts)), sizes), pc.list_value_length(links).to_numpy(zero_copy_only=False))
    flat = links.flatten()
    counted = pa.table({"text": text, "a": flat.field("a"), "b": flat.field("b")})
    counted = counted.group_by(["text", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("text")
    link_offsets = np.searchsorted(counted["text"].to_numpy(), np.arange(len(texts) + 1))
    pairs = pa.StructArray.from_arrays(
        [counted[name].combine_chunks() for name in ("a", "b", "count_all")], ["a", "b", "times"]
    )
    return [
        *(pa.array(np.where(usable, totals[name], 0)) for name in ("n_a", "n_b", "n_groups")),
        pa.array(np.bincount(text, minlength=len(texts)).astype(np.int64)),
        joined(np.append(0, np.cumsum(sizes)), pc.take(units["groups"].combine_chunks(), places), ";"),
        pa.ListArray.from_arrays(pa.array(link_offsets, pa.int32()), pairs),
    ]


def align_tokenizers(docs: DataFrame, pair: TokenizerPair, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``ALIGNED``.

    ``groups`` has the ids in order, as ``a1,a2|b1;a3|b2,b3``; ``links`` how often the text links each id pair.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(pair)
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {chosen.schema['id'].dataType.simpleString()}, {ALIGNED}"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
            blocks = np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES_AT_ONCE
            bounds = np.flatnonzero(np.diff(blocks, prepend=-1, append=-2)) if len(sizes) else []
            for begin, end in zip(bounds, bounds[1:]):
                part = batch.slice(begin, end - begin)
                columns = align_block(part.column("text").to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], names=names)

    return chosen.mapInArrow(align, schema).withColumnRenamed("id", id_col)


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """(a, b, count, is_best) of each id pair that any document links; best for its B id, ties included."""
    each = aligned.select(F.explode("links").alias("link")).select("link.*")
    counts = each.groupBy("a", "b").agg(F.sum("times").alias("count"))
    return counts.withColumn("is_best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def score_links(aligned: DataFrame, pairs: DataFrame, row_col: str) -> DataFrame:
    """(row, n_best, count_sum) for each document with links: how many are the best of their B id, and all their counts."""
    if pairs.count() <= MOST_BROADCAST_PAIRS:
        pairs = F.broadcast(pairs)
    each = aligned.select(row_col, F.explode("links").alias("link")).select(row_col, "link.*")
    return each.join(pairs, ["a", "b"]).groupBy(row_col).agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )


def aligned_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of every stored document align, and how usual its links are in the corpus."""
    aligned = align_tokenizers(read_documents(spark, data_dir), read_tokenizers())
    groups_sha256 = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256))
    aligned = materialize(
        aligned.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links",
            groups_sha256.alias("groups_sha256"), "links",
        ),
        "aligned-documents",
    )
    scores = score_links(aligned, materialize(linked_pairs(aligned), "linked-pairs"), "row")
    return aligned.drop("links").join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )
