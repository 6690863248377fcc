"""Byte-level BPE encoding and decoding with the ranks of a public tokenizer.

A text is split into pre-tokens, and each is encoded on its own in two tiers:

1. A minimal perfect hash over the vocabulary finds pre-tokens that are one
   token as a whole: one hash, one displacement and one comparison, with no
   empty slots.
2. Any other pre-token is merged from single bytes.  Its bytes form a linked
   list, and a heap yields the adjacent pair of lowest rank next, so a piece of
   n bytes takes O(n log n) steps however long it is.

Pre-tokens repeat a lot, so each Python worker remembers the ids of a bounded
number of them.  Ids are packed as little-endian unsigned 32-bit integers, which is how
training jobs store them and what built-in functions can hash and measure.
One Python step both encodes and decodes, so a task needs one worker.

A null text counts as empty and gives no ids.  Special tokens are never
produced: their names in a text are ordinary text.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import read_documents

# The split pattern published with the rank files, with white space as Unicode defines it.
PRE_TOKENS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD = 0xFFFFFFFFFFFFFFFF
REMEMBERED_PIECES = 100_000
TEXTS_AT_ONCE = 500
CODED = pa.struct([("ids", pa.binary()), ("n_tokens", pa.int64()), ("decoded", pa.binary())])


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one line per token, its bytes in base64 and its rank, which is its id."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _slot(key_hash: int, displacement: int, size: int) -> int:
    mixed = ((key_hash ^ (displacement * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93) & WORD
    return (mixed >> 32) % size


class PerfectHash:
    """Maps each of n keys to its own slot from 0 to n - 1, and other keys to any slot.

    Keys are dealt into buckets.  From the fullest bucket on, each looks for a
    displacement that sends all its keys to free slots; buckets of one key
    then take the slots that are left, stored as negative numbers.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.displacements = [0] * (self.size // 2 + 1)
        buckets: dict[int, list[int]] = {}
        for key in keys:
            key_hash = xxhash.xxh64_intdigest(key)
            buckets.setdefault(key_hash % len(self.displacements), []).append(key_hash)
        free = bytearray(b"\x01") * self.size
        single = []
        for bucket, hashes in sorted(buckets.items(), key=lambda item: -len(item[1])):
            if len(hashes) == 1:
                single.append(bucket)
                continue
            displacement = 1
            while True:
                slots = {_slot(h, displacement, self.size) for h in hashes}
                if len(slots) == len(hashes) and all(free[s] for s in slots):
                    break
                displacement += 1
            self.displacements[bucket] = displacement
            for slot in slots:
                free[slot] = 0
        left = (slot for slot in range(self.size) if free[slot])
        for bucket, slot in zip(single, left):
            self.displacements[bucket] = -slot - 1

    def __call__(self, key: bytes) -> int:
        key_hash = xxhash.xxh64_intdigest(key)
        displacement = self.displacements[key_hash % len(self.displacements)]
        return -displacement - 1 if displacement < 0 else _slot(key_hash, displacement, self.size)


class BytePairCodec:
    """Encodes single pre-tokens and decodes ids, for one set of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.find = PerfectHash(list(ranks)) if ranks else None
        self.slots: list[tuple[bytes, int]] = [(b"", 0)] * len(ranks)
        for token, rank in ranks.items():
            self.slots[self.find(token)] = (token, rank)

    def encode_piece(self, piece: bytes) -> list[int]:
        if not piece:
            return []
        token, rank = self.slots[self.find(piece)]
        return [rank] if token == piece else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece by merging the adjacent pair of lowest rank, leftmost first, until none is left."""
        ranks, n = self.ranks, len(piece)
        end = list(range(1, n + 1))  # where the part that starts here ends; 0 once merged away
        before = list(range(-1, n - 1))  # start of the part before
        heap = []
        for i in range(n - 1):
            rank = ranks.get(piece[i : i + 2])
            if rank is not None:
                heap.append((rank, i, i + 2))
        heapq.heapify(heap)
        while heap:
            _, left, stop = heapq.heappop(heap)
            right = end[left]
            if not right or right >= n or end[right] != stop:
                continue  # one of the two parts has changed since
            end[left], end[right] = stop, 0
            if stop < n:
                before[stop] = left
                rank = ranks.get(piece[left : end[stop]])
                if rank is not None:
                    heapq.heappush(heap, (rank, left, end[stop]))
            if left:
                start = before[left]
                rank = ranks.get(piece[start:stop])
                if rank is not None:
                    heapq.heappush(heap, (rank, start, stop))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : end[i]]])
            i = end[i]
        return ids


class PieceMemory(dict):
    """Packed ids by pre-token, worked out on first use; forgets everything when full."""

    def __init__(self, codec: BytePairCodec, most: int):
        super().__init__()
        self.codec, self.most = codec, most

    def __reduce__(self):
        return PieceMemory, (self.codec, self.most)

    def __missing__(self, piece: str) -> bytes:
        ids = self.codec.encode_piece(piece.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[piece] = packed
        return packed


def round_trip(
    text: Column, spark: SparkSession, ranks: dict[bytes, int], remembered: int = REMEMBERED_PIECES
) -> Column:
    """A struct for each text: ``ids`` (packed), ``n_tokens``, and ``decoded``, the bytes that the ids stand for."""
    # A worker unpickles a broadcast value once, so the memory serves all its tasks.
    shared = spark.sparkContext.broadcast(PieceMemory(BytePairCodec(ranks), remembered))

    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = regex.compile(PRE_TOKENS).findall
        packed, token = shared.value.__getitem__, shared.value.codec.tokens.__getitem__
        for batch in batches:
            parts = [pa.array([], CODED)]
            for begin in range(0, len(batch), TEXTS_AT_ONCE):
                ids = [b"".join(map(packed, pieces(t.as_py() or ""))) for t in batch[begin : begin + TEXTS_AT_ONCE]]
                decoded = [b"".join(map(token, memoryview(i).cast("I"))) for i in ids]
                columns = [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(decoded, pa.binary())]
                parts.append(pa.StructArray.from_arrays(columns, fields=list(CODED)))
            yield pa.concat_arrays(parts)

    return F.arrow_udf(code, "ids binary, n_tokens bigint, decoded binary")(text)


def tokenizer_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """The ranks of the multilingual vocabulary in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def token_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every stored document, decode the ids again, and return digests of both."""
    coded = round_trip(F.col("text"), spark, tokenizer_ranks())
    return read_documents(spark, data_dir).select("doc_id", coded.alias("coded")).select(
        "doc_id",
        "coded.n_tokens",
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
