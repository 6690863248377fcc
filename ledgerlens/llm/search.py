"""Exact BM25 top-k search of many query texts in a sharded inverted index.

A shard is an inverted index of some thousand documents; for every term it knows the
largest weight of all postings and, for frequent terms, that of each block of
``BLOCK`` documents.  Once ``k`` documents with a certain score are known, a query is
answered as in block-max WAND:

1. Terms that very many documents have are added up for all documents of a shard and many
   queries at once.  Of the others, terms whose largest weights add up to a part of that
   score only are optional: a better document has others too, so only the postings of those are read.  The
   terms with most postings for their weight become optional first.
2. What a document has from the others, plus the largest weights of the optional terms
   in its block, bounds its score.  Only documents whose bound reaches the known score
   are scored in full, so the result is exact.

The known score is shared between shards: a few shards are searched first, then four
times as many, and so on, and each wave starts from the best ``k`` of all waves
before.  Document frequencies, the number of documents and their mean length are those
of the whole corpus, so scores of different shards compare directly.

The terms of documents and queries are stored once in the shared folder.  A task reads
the shard and the queries it compares from there, so neither is copied or
shuffled however many queries and shards there are.

Terms are runs of letters and digits after A to Z became lower case, known by
their 64-bit hash.  A null text is empty; an empty query finds nothing.  Ties go
to the smaller id.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.dataset
import xxhash
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.corpus import open_folder, read_documents
from ledgerlens.session import materialize, new_output_dir

K1, B = 1.2, 0.75
BLOCK = 32
SHARD_DOCUMENTS = 4096  # the index of so many long texts takes some ten megabytes of a task's memory
QUERIES_AT_ONCE = 4096
WAVE_GROWTH = 4
MOST_TASKS = 20_000
OPTIONAL_SHARE = 0.1  # more leaves fewer postings to read, but more documents to score in full
COMMON = 8  # a term is very frequent if more than one in so many documents has it
QUERIES_IN_PRODUCT = 128
POSTINGS_AT_ONCE = 1 << 18
TEXTS_AT_ONCE = 500  # whole texts and their terms are held several times over, in Spark and in Python
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
ALMOST = 1 - 1e-9  # sums in another order may differ by rounding
NEARLY = 1 - 1e-5  # the same for sums in single precision
NOT_TERM = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

TERMS = "terms array<bigint>, times array<int>, length int"
FOUND = "query_id bigint, doc_id bigint, score double"


def text_terms(text: Column) -> Column:
    """A struct for each text: the hashes of its distinct terms, how often each occurs, and the number of words."""

    def terms_of(texts: pa.Array) -> pa.StructArray:
        counts = [Counter((t.as_py() or "").encode().lower().translate(NOT_TERM).split()) for t in texts]
        offsets = np.cumsum([0, *map(len, counts)], dtype=np.int32)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(counts)), np.uint64, offsets[-1])
        times = np.fromiter(chain.from_iterable(c.values() for c in counts), np.int32, offsets[-1])
        lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)) for values in (hashes.view(np.int64), times)]
        return pa.StructArray.from_arrays([*lists, pa.array([c.total() for c in counts], pa.int32())], ["terms", "times", "length"])

    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield terms_of(texts)

    return F.arrow_udf(split, TERMS)(text)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """What is written meanwhile goes through Python in batches of ``TEXTS_AT_ONCE`` rows at most."""
    before = spark.conf.get(BATCH_ROWS)
    # A setting of 0 or less stands for batches without a limit.
    spark.conf.set(BATCH_ROWS, str(min(TEXTS_AT_ONCE, int(before)) if int(before) > 0 else TEXTS_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The numbers of all half-open ranges, one range after another."""
    sizes = stops - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Shard:
    """The inverted index of some documents, and their terms by document."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, times: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, mean: float):
        by_id = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        norms = K1 * (1 - B + B * lengths / mean)
        weights = np.empty(len(terms), np.float32)
        for part in (slice(i, i + POSTINGS_AT_ONCE) for i in range(0, len(terms), POSTINGS_AT_ONCE)):
            weights[part] = times[part] * (K1 + 1) / (times[part] + norms[by_id[part]])
        self.ids, self.places = ids, np.append(0, np.cumsum(sizes))
        self.own_weights = weights
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        begins = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])) if len(terms) else order
        self.vocabulary, self.starts = terms[begins], np.append(begins, len(terms))
        del terms
        self.terms = np.empty(len(order), np.int32)
        self.terms[order] = np.repeat(np.arange(len(begins), dtype=np.int32), np.diff(self.starts))
        self.docs, self.weights = by_id[order], weights[order]
        self.most = np.maximum.reduceat(self.weights, begins) if len(begins) else self.weights
        # Largest weights by block, for terms that most blocks have.
        self.n_blocks = -(-len(ids) // BLOCK)
        self.row, rows, postings = self._rows(self.n_blocks)
        self.block_most = np.zeros((self.row.max(initial=-1) + 1, self.n_blocks), np.float32)
        np.maximum.at(self.block_most, (rows, self.docs[postings] // BLOCK), self.weights[postings])
        # Very frequent terms have a weight for every document: one product of matrices adds them up for many queries.
        self.common_row, rows, postings = self._rows(len(ids) // COMMON)
        self.common = np.zeros((self.common_row.max(initial=-1) + 1, len(ids)), np.float32)
        self.common[rows, self.docs[postings]] = self.weights[postings]
        self.asked = np.zeros(len(self.vocabulary))

    def _rows(self, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A row number for each term with more than ``least`` postings (-1 for others), and those postings with their rows."""
        chosen = np.flatnonzero(np.diff(self.starts) > least)
        row = np.full(len(self.vocabulary), -1)
        row[chosen] = np.arange(len(chosen))
        rows = np.repeat(np.arange(len(chosen)), np.diff(self.starts)[chosen])
        return row, rows, ranges(self.starts[chosen], self.starts[chosen + 1])

    def search_all(
        self, queries: list[tuple[np.ndarray, np.ndarray]], k: int, least: list[float]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query (terms, weights): ids and scores of the best ``k`` documents that share a term and score ``least`` or more."""
        for begin in range(0, len(queries), QUERIES_IN_PRODUCT):
            block = queries[begin : begin + QUERIES_IN_PRODUCT]
            terms, weights = (np.concatenate(column) for column in zip(*block))
            order = np.argsort(terms)  # sorted terms are found faster
            at = np.empty(len(terms), np.int64)
            at[order] = np.searchsorted(self.vocabulary, terms[order])
            query = np.repeat(np.arange(len(block)), [len(own) for own, _ in block])
            known = at < len(self.vocabulary)
            known[known] = self.vocabulary[at[known]] == terms[known]
            at, weights, query = at[known], weights[known], query[known]
            row = self.common_row[at]
            asked = np.zeros((len(block), len(self.common)), np.float32)
            asked[query[row >= 0], row[row >= 0]] = weights[row >= 0]
            partial = asked @ self.common
            edges = np.searchsorted(query, np.arange(len(block) + 1))
            for i, (first, stop) in enumerate(zip(edges, edges[1:])):
                yield self._search(at[first:stop], weights[first:stop], partial[i], k, least[begin + i] * ALMOST)

    def _search(self, at: np.ndarray, weights: np.ndarray, common: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """One query by the numbers of its terms; ``common`` is what each document has from very frequent terms."""
        if not len(at):
            return self.ids[:0], weights[:0]
        listed = self.common_row[at] < 0
        own, own_weights = at[listed], weights[listed]
        bounds, postings = own_weights * self.most[own], self.starts[own + 1] - self.starts[own]
        order = np.argsort(-postings / bounds)
        optional = np.zeros(len(own), bool)
        optional[order] = np.cumsum(bounds[order]) < OPTIONAL_SHARE * least
        needed = ~optional
        chosen = ranges(self.starts[own[needed]], self.starts[own[needed] + 1])
        partial = common + np.bincount(
            self.docs[chosen], self.weights[chosen] * np.repeat(own_weights[needed], postings[needed]), len(self.ids)
        )
        if np.count_nonzero(partial) > k:  # a part of its score is a lower bound of each document's
            least = max(least, np.partition(partial, -k)[-k] * NEARLY)
        rows = self.row[own[optional]]
        by_block = own_weights[optional][rows >= 0] @ self.block_most[rows[rows >= 0]]
        bound = partial + np.repeat(by_block + bounds[optional][rows < 0].sum(), BLOCK)[: len(partial)]
        # Optional terms alone reach no more than a part of the known score.
        best = np.flatnonzero((partial > 0) & (bound >= least * NEARLY))
        # Scores are summed in one way for all shards and waves, so equal texts tie.
        self.asked[at] = weights
        own = ranges(self.places[best], self.places[best + 1])
        scores = self.asked[self.terms[own]] * self.own_weights[own]
        scores = np.add.reduceat(scores, np.cumsum(np.append(0, np.diff(self.places)[best]))[:-1]) if len(best) else scores
        self.asked[at] = 0
        best, scores = best[scores >= least], scores[scores >= least]
        first = np.lexsort((self.ids[best], -scores))[:k]
        return self.ids[best[first]], scores[first]


def read_parts(folder: str, names: list[str]) -> pa.Table | None:
    """The stored rows of some partitions of a table in the shared folder; None when there are none."""
    system, root = open_folder(folder)
    tables = [
        pyarrow.dataset.dataset(part.path, filesystem=system, format="parquet").to_table(use_threads=False)
        for part in system.get_file_info([f"{root}/{name}" for name in names])
        if part.type == FileType.Directory
    ]
    return pa.concat_tables(tables) if tables else None


def read_shard(folder: str, names: list[str], mean: float) -> Shard:
    rows = read_parts(folder, names)
    ids, lengths = rows["doc_id"].to_numpy(), rows["length"].to_numpy()
    sizes = pa.compute.list_value_length(rows["terms"]).to_numpy()
    terms, times = (pa.compute.list_flatten(rows[name]).to_numpy() for name in ("terms", "times"))
    del rows
    return Shard(ids, terms, times, sizes, lengths, mean)


def store_parts(rows: DataFrame, name: str, key: str) -> str:
    """Write ``rows`` with a folder for each value of ``key``, and return the folder of all."""
    folder = new_output_dir(rows.sparkSession, name)
    rows.write.partitionBy(key).parquet(folder)
    return folder


def document_frequencies(indexed: DataFrame) -> DataFrame:
    """(term, df) over all documents; each task sends a term once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, times = np.unique(batch.column("terms").flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(times)], names=["term", "df"])

    return indexed.select("terms").mapInArrow(count, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df"))


def top_matches(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``docs`` and ``queries`` (doc_id, text) -> query_id, rank from 1, doc_id, score."""
    spark = docs.sparkSession
    # Rows stay where they are read: a piece is up to SHARD_DOCUMENTS rows of one task.
    number = F.monotonically_increasing_id()
    piece = number - F.pmod(number % (1 << 33), F.lit(SHARD_DOCUMENTS))
    terms = docs.filter("doc_id IS NOT NULL").select("doc_id", piece.alias("piece"), text_terms(F.col("text")).alias("t"))
    with small_batches(spark):
        index_folder = store_parts(terms.select("doc_id", "piece", "t.*"), "document-terms", "piece")
    indexed = spark.read.schema(f"doc_id bigint, {TERMS}, piece bigint").parquet(index_folder)
    # One row for some thousand documents: small pieces are put together to shards.
    pieces = indexed.groupBy("piece").agg(F.count("*").alias("n"), F.sum("length").alias("length")).orderBy("piece").collect()
    n, length = sum(r["n"] for r in pieces), sum(r["length"] for r in pieces)
    mean = length / n if length else 1.0
    shards: list[list[str]] = []
    held = SHARD_DOCUMENTS
    for row in pieces:
        if held + row["n"] > SHARD_DOCUMENTS:
            shards.append([])
            held = 0
        shards[-1].append(f"piece={row['piece']}")
        held += row["n"]

    asked = queries.filter("doc_id IS NOT NULL").select(F.col("doc_id").alias("query_id"), text_terms(F.col("text")).alias("t"))
    with small_batches(spark):
        asked = materialize(asked.select("query_id", F.explode("t.terms").alias("term")), "query-terms")
    frequency = document_frequencies(indexed).join(asked.select("term").distinct(), "term", "left_semi")
    rarity = F.log(1 + (F.lit(float(n)) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    n_blocks = queries.count() // QUERIES_AT_ONCE + 1
    block = F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)).alias("block")
    weighted = asked.join(frequency, "term").groupBy("query_id").agg(F.collect_set(F.struct("term", rarity.alias("weight"))).alias("query"))
    query_folder = store_parts(weighted.select("*", block).repartition("block"), "queries", "block")

    best, best_folder, searched = spark.createDataFrame([], FOUND), None, 0
    shared = spark.sparkContext.broadcast(shards)  # a name for some thousand documents
    while searched < len(shards):
        wave = max(1, min(len(shards), searched * WAVE_GROWTH) - searched)
        found = search_wave(spark, shared, searched, wave, n_blocks, index_folder, query_folder, best_folder, mean, k)
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
        ranked = best.unionByName(found).withColumn("rank", rank).filter(F.col("rank") <= k)
        best_folder = store_parts(ranked.select("*", block), "best-matches", "block")
        ranked = spark.read.schema(f"{FOUND}, rank int, block int").parquet(best_folder)
        best, searched = ranked.select("query_id", "doc_id", "score"), searched + wave
    if not searched:
        return best.select("query_id", F.lit(1).alias("rank"), "doc_id", "score")
    return ranked.select("query_id", "rank", "doc_id", "score")


def search_wave(spark, shards, first, wave, n_blocks, index_folder, query_folder, best_folder, mean, k) -> DataFrame:
    """What ``wave`` shards from ``first`` on add to the best ``k`` of each query in ``best_folder``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded, index = None, None
        for unit in (u for batch in batches for u in batch.column("id").to_pylist()):
            number, block = first + unit // n_blocks, f"block={unit % n_blocks}"
            asked = read_parts(query_folder, [block])
            if asked is None:
                continue
            if number != loaded:
                index = None  # frees the memory of the shard before
                index = read_shard(index_folder, shards.value[number], mean)
                loaded = number
            known = read_parts(best_folder, [block]) if best_folder else None
            least = {}
            if known is not None:
                last = known.filter(pa.compute.equal(known["rank"], k))
                least = dict(zip(last["query_id"].to_pylist(), last["score"].to_pylist()))
            ids = asked["query_id"].to_pylist()
            queries = [tuple(query.values.field(name).to_numpy() for name in ("term", "weight")) for query in asked["query"]]
            results = index.search_all(queries, k, [least.get(query_id, 0.0) for query_id in ids])
            found = [(np.full(len(docs), query_id), docs, scores) for query_id, (docs, scores) in zip(ids, results)]
            columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
            yield pa.RecordBatch.from_arrays(columns, names=["query_id", "doc_id", "score"])

    units = wave * n_blocks
    return spark.range(0, units, 1, min(units, MOST_TASKS)).mapInArrow(search, FOUND)


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all stored documents for every fiftieth of them."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return top_matches(docs, docs.filter("doc_id % 50 = 0"))
