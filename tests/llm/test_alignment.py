"""Token alignment against a plain comparison of all byte ranges."""

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import alignment

# Made-up texts, with white space of all kinds, marks that a tokenizer replaces, and special tokens as text.
ODD_TEXTS = [
    "two  spaces \n and\tlines   x", " leading", "trailing ", "   ", "\n\n", "a▁b", "<|endoftext|> <s> <0x41>",
    "\U0001f600中文 café café don't we'll", "\x00 \x1c y", "x" * 3000, "1234 5678,,, ...",
]


@pytest.fixture(scope="module")
def pair():
    return alignment.read_tokenizers()


def plain_alignment(text, pair):
    """(groups as text, links) by comparing every token of one tokenizer with every one of the other."""
    whole = f" {text}".encode()
    a = pair.a.encode(f" {text}", add_special_tokens=False).ids
    b = pair.b.encode(text)
    a_bytes, b_bytes = [pair.a_bytes[i].as_py() for i in a], [pair.b_bytes[i].as_py() for i in b]
    if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
        return "", [], 0, 0
    ranges = []
    for own in (a_bytes, b_bytes):
        ends = [len(b"".join(own[: i + 1])) for i in range(len(own))]
        ranges.append(list(zip([0, *ends], ends)))
    links = [
        (x, y) for x, (s, e) in zip(a, ranges[0]) for y, (t, f) in zip(b, ranges[1]) if max(s, t) < min(e, f)
    ]
    groups, start = [], 0
    for cut in sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]}):
        parts = [[str(i) for i, (s, e) in zip(ids, r) if start <= s and e <= cut] for ids, r in zip((a, b), ranges)]
        groups.append("|".join(",".join(p) for p in parts))
        start = cut
    return ";".join(groups), links, len(a), len(b)


def check_block(texts, pair):
    rows = [column.to_pylist() for column in alignment.align_block(texts, pair)]
    for text, n_a, n_b, n_groups, n_links, groups, links in zip(texts, *rows):
        expected, own, a, b = plain_alignment(text or "", pair)
        assert (groups, n_links, n_a, n_b) == (expected, len(own), a, b), text
        assert n_groups == (expected.count(";") + 1 if expected else 0)
        assert {(link["a"], link["b"]): link["times"] for link in links} == Counter(own)


def test_blocks(pair):
    check_block([*ODD_TEXTS, None, "", *ODD_TEXTS[:3]], pair)
    check_block([None, ""], pair)
    check_block([], pair)


def test_random_texts(pair):
    draw = random.Random(3)
    parts = ["a", "the", "ing", " ", "  ", "\n", "\t", "'s", "é", "中", "　", "9", "--", ".", " ", "Zug", "\x85", "​"]
    check_block(["".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(400)], pair)


def test_units_cover_the_text():
    for text in [" " + t for t in ODD_TEXTS]:
        units = alignment.UNIT.findall(text)
        assert "".join(units) == text
        assert all(not re.search(r"\S .", u) for u in units)


def test_documents(spark, documents, pair, monkeypatch):
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    expected = {i: plain_alignment(t, pair) for i, t in texts.items() if len(t) < 15000}
    for broadcast in (10**9, 0):
        monkeypatch.setattr(alignment, "MOST_BROADCAST_PAIRS", broadcast)
        monkeypatch.setattr(alignment, "TEXT_BYTES_AT_ONCE", 200)
        small = documents.filter("doc_id IS NULL OR doc_id <> 11")
        aligned = alignment.align_tokenizers(small, pair).withColumnRenamed("doc_id", "row")
        pairs = alignment.linked_pairs(aligned).cache()
        counts = Counter(link for _, links, _, _ in expected.values() for link in links)
        assert {(r["a"], r["b"]): r["count"] for r in pairs.collect()} == counts
        best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
        found = {r["row"]: (r["n_best"], r["count_sum"]) for r in alignment.score_links(aligned.filter("row IS NOT NULL"), pairs, "row").collect()}
        for i, (_, links, _, _) in expected.items():
            if links and i is not None:
                assert found[i] == (sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
    assert alignment.align_tokenizers(documents.limit(0), pair).count() == 0
