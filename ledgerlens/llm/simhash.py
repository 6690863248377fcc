"""SimHash near-duplicates by exact, tiled comparison of all fingerprints.

A text's fingerprint has 64 bits; a bit is set when it is set in more than half
of the hashes of the text's word shingles.  Texts that share most shingles have
fingerprints that differ in few bits.

Fingerprints within the radius are found exactly, without banding:

1. Equal fingerprints are one from here on.  Each is classed by how many bits
   are set in each of its four quarters.
2. Sorted by class they are cut into tiles of at most ``TILE`` fingerprints.
   A bit that differs changes one quarter's count by one, so two tiles are
   compared only if their counts differ by no more than the radius in all.
   Other pairs of tiles are never formed, and nothing within the radius is lost.
3. A pair of tiles is compared with one exclusive-or and a bit count over numpy
   arrays.  Many links between the same fingerprints (a large group of near
   copies) leave the task as a spanning set, so output stays in proportion to
   the fingerprints and not to their pairs.

The comparisons still grow with the square of the number of different
fingerprints, about a twentieth of all pairs being compared.

A null text counts as empty.  A text without words has fingerprint zero and is
linked like any other.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.corpus import free_name, read_documents
from ledgerlens.session import materialize

SEED = 42
TILE = 2048
WORDS_AT_ONCE = 100_000
QUARTER = 16
CELLS_AT_ONCE = 1 << 18


def shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    """XXH64 of every ``width`` consecutive words, in blocks; of all words if there are fewer."""
    carried: list[bytes] = []
    rest = text.lower()  # for bytes, A to Z only
    hashed = False
    while rest:
        words = rest.split(None, WORDS_AT_ONCE)  # for bytes, space and \x09 to \x0D only
        rest = words.pop() if len(words) > WORDS_AT_ONCE else b""
        words = carried + words
        if len(words) < width:
            carried = words
            continue
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
        yield np.fromiter(map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), np.uint64)
        hashed = True
        carried = words[len(words) - width + 1 :]
    if carried and not hashed:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(carried), SEED)], np.uint64)


def fingerprint(text: bytes, width: int) -> int:
    """The SimHash of a text as an unsigned integer; 0 if it has no words."""
    counts, n = np.zeros(2048, np.int64), 0
    for hashes in shingle_hashes(text, width):
        # Count the values of each of the eight bytes instead of 64 single bits.
        places = hashes.view(np.uint8).reshape(-1, 8) + (np.arange(8, dtype=np.uint16) << 8)
        counts += np.bincount(places.ravel(), minlength=2048)
        n += len(hashes)
    bits_of_byte = (np.arange(256)[:, None] >> np.arange(8)) & 1
    ones = (counts.reshape(8, 256) @ bits_of_byte).ravel()
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a bigint holding its 64 bits."""

    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = [fingerprint((t.as_py() or "").encode(), shingle_words) for t in texts]
            yield pa.array(np.array(values, np.uint64).view(np.int64))

    return F.arrow_udf(of_batches, "bigint")(text)


def spanning_links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different values of ``a`` and ``b`` that join all that lie within the radius of each other."""
    ends = [], []
    step = max(1, CELLS_AT_ONCE // len(b))
    for start in range(0, len(a), step):
        rows = a[start : start + step]
        i, j = np.nonzero(np.bitwise_count(rows[:, None] ^ b[None, :]) <= radius)
        x, y = rows[i], b[j]
        if len(x) > len(rows) + len(b):
            nodes, at = np.unique(np.concatenate([x, y]), return_inverse=True)
            left, right, root = at[: len(x)], at[len(x) :], np.arange(len(nodes))
            while True:
                low = np.minimum(root[left], root[right])
                new = root.copy()
                np.minimum.at(new, left, low)
                np.minimum.at(new, right, low)
                if (new == root).all():
                    break
                root = new
            x, y = nodes, nodes[root]
        ends[0].append(x[x != y])
        ends[1].append(y[x != y])
    return np.concatenate(ends[0]), np.concatenate(ends[1])


def _tiles(fingerprints: DataFrame) -> DataFrame:
    """Rows (counts, first, tile): fingerprints of one class, packed, with the smallest of them."""
    quarters = [
        F.bit_count(F.shiftrightunsigned("fingerprint", QUARTER * q).bitwiseAND(F.lit(0xFFFF))) for q in range(4)
    ]
    classed = fingerprints.select("fingerprint", *[c.cast("int").alias(f"q{i}") for i, c in enumerate(quarters)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            counts = np.stack([batch.column(f"q{i}").to_numpy() for i in range(4)], axis=1)
            new_class = np.flatnonzero((counts[1:] != counts[:-1]).any(axis=1)) + 1
            edges = [0, *new_class.tolist(), len(values)]
            starts = [s for lo, hi in itertools.pairwise(edges) for s in range(lo, hi, TILE)]
            stops = [*starts[1:], len(values)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(counts[starts].tolist(), pa.list_(pa.int32())),
                    pa.array(values[starts]),
                    pa.array([values[s:e].tobytes() for s, e in zip(starts, stops)], pa.binary()),
                ],
                names=["counts", "first", "tile"],
            )

    ordered = classed.orderBy("q0", "q1", "q2", "q3", "fingerprint")
    return ordered.mapInArrow(cut, "counts array<int>, first bigint, tile binary")


def close_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprints`` (one bigint column, no repeats) -> links (node, near) joining all within ``max_bits``."""
    tiles = materialize(_tiles(fingerprints), "fingerprint-tiles")
    reach = range(-max_bits, max_bits + 1)
    shifts = [s for s in itertools.product(reach, repeat=4) if sum(map(abs, s)) <= max_bits and s >= (0, 0, 0, 0)]
    near_counts = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in shifts])).alias("shift")
    left = tiles.select(F.col("first").alias("first_a"), F.col("tile").alias("a"), "counts", near_counts).select(
        "first_a", "a", F.col("counts").alias("own"), F.zip_with("counts", "shift", lambda c, s: c + s).alias("counts")
    )
    pairs = left.join(tiles, "counts").filter("own <> counts OR first_a <= first").select("a", F.col("tile").alias("b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                spanning_links(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), max_bits)
                for a, b in zip(batch.column("a"), batch.column("b"))
            ]
            if found:
                ends = [np.concatenate([f[side] for f in found]).view(np.int64) for side in range(2)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, ends)), names=["node", "near"])

    return pairs.mapInArrow(compare, "node bigint, near bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the document's own included.
    """
    prints = materialize(
        docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    roots = components(close_links(distinct.select("fingerprint"), max_bits))
    rooted = materialize(
        distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root")
        ),
        "rooted-fingerprints",
    )
    first = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    # Written first, so that the join below reads two plain scans and a hot fingerprint can be split.
    classes = materialize(rooted.join(first, "root").select("fingerprint", "component_id"), "near-duplicate-classes")
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with one document left of each group of near-duplicates, the one with the smallest id.

    Rows that share an id are one document.  Rows without an id cannot be told
    apart and all stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    dropped_id = free_name(docs, "dropped_id")
    dropped = materialize(found.filter("doc_id <> component_id").select(F.col("doc_id").alias(dropped_id)), "dropped")
    return docs.join(dropped, docs[id_col] == F.col(dropped_id), "left_anti")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored documents."""
    return near_duplicates(read_documents(spark, data_dir))
