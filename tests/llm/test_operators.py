"""Each operator against a plain brute-force version, on small rows and on empty tables."""

import hashlib
import math
import os
import re
import struct
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, exact_dedup, language_id, licenses, mixing, search, sharding
from ledgerlens.llm import simhash, token_files
from ledgerlens.session import materialize


def rows_by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def texts_by_id(documents):
    return {r["doc_id"]: r["text"] or "" for r in documents.collect()}


def test_exact_copies(documents):
    found, groups = rows_by_id(exact_dedup.exact_copies(documents)), {}
    for i, text in texts_by_id(documents).items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text), []).append(i)
    for text, ids in groups.items():
        first = min(ids, key=lambda i: (i is None, i))
        for i in ids:
            row = found[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (first, len(ids), i == first)
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    left = exact_dedup.drop_exact_copies(documents.unionAll(documents))
    assert left.columns == documents.columns
    kept = {i for i, row in found.items() if row["kept"]}
    assert left.count() == len(groups) and {r["doc_id"] for r in left.collect()} == kept


def test_saturated_filter_changes_nothing(documents):
    small = exact_dedup.exact_copies(documents, max_filter_bits=2)
    assert sorted(small.collect(), key=str) == sorted(exact_dedup.exact_copies(documents).collect(), key=str)


def test_byte_bpe_equals_tiktoken(spark, documents):
    ranks = byte_bpe.tokenizer_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    clashing = documents.withColumn("ids", F.lit(1))
    found = clashing.select("*", byte_bpe.round_trip(F.col("text"), spark, ranks, remembered=5).alias("coded"))
    assert found.limit(0).count() == 0 and clashing.limit(0).select(byte_bpe.round_trip(F.col("text"), spark, ranks)).count() == 0
    found = {r["doc_id"]: r["coded"] for r in found.collect()}
    for i, text in texts_by_id(documents).items():
        ids = library.encode_ordinary(text)
        assert bytes(found[i]["ids"]) == struct.pack(f"<{len(ids)}I", *ids)
        assert found[i]["n_tokens"] == len(ids) and bytes(found[i]["decoded"]) == text.encode()


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(documents, monkeypatch):
    found = rows_by_id(simhash.near_duplicates(documents))
    for i, text in texts_by_id(documents).items():
        assert found[i]["fingerprint"] == f"{plain_fingerprint(text):016x}"
    text = b"one two three four five six seven"
    whole = np.concatenate(list(simhash.shingle_hashes(text, 3)))
    monkeypatch.setattr(simhash, "WORDS_AT_ONCE", 2)
    assert (np.concatenate(list(simhash.shingle_hashes(text, 3))) == whole).all()


def test_close_fingerprints_form_the_same_groups(spark):
    draw = np.random.default_rng(0)
    centres = draw.integers(0, 2**63, 40)
    values = sorted({int(c) ^ sum(1 << int(b) for b in draw.integers(0, 62, n)) for c in centres for n in range(6)})
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3)
    found = {r["node"]: r["root"] for r in simhash.components(links).collect()}
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= 3:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    assert {v: found.get(v, v) for v in values} == {v: root(v) for v in values}


def test_languages_and_spans(spark, documents):
    model = language_id.learn_languages(documents)
    found = documents.select("doc_id", language_id.identify_language(F.col("text"), spark, model).alias("f"))
    found = {r["doc_id"]: r["f"] for r in found.collect()}
    assert [found[i]["lang"] for i in (0, 2, 3, 4, 5, 6)] == ["en", "de", "und", "und", "und", "und"]
    assert all(0 <= f["score"] <= 1 for f in found.values())
    mixed = "the cat and the dog in the house with the bird der hund und die katze nicht in dem haus"
    labels = language_id.label_texts([mixed], model, language_id.unicode_alphabet(), 2.0)[0].as_py()
    assert [s["lang"] for s in labels["spans"]] == ["en", "de"]
    rare = chr(0x30000) * 3  # a letter of the last plane that has any
    assert language_id.label_texts([rare], model, language_id.unicode_alphabet(), 2.0)[0].as_py()["lang"] != "und"


def test_texts_with_letters_stay_where_no_language_was_learned(documents):
    kept = language_id.keep_identified(documents.withColumn("lang", F.lit(None).cast("string")))
    assert {r["doc_id"] for r in kept.collect()} == {None, 0, 1, 2, 7, 8, 9, 10, 11, 12}


def test_best_path_equals_trying_all_paths():
    import itertools

    draw = np.random.default_rng(1)
    sizes = np.array([3, 0, 5, 1])
    scores = draw.normal(size=(9, 3))
    label, begin = language_id.best_path(scores, sizes, 0.7), 0
    for n in sizes:
        own = scores[begin : begin + n]

        def value(path):
            return sum(own[i, p] for i, p in enumerate(path)) - 0.7 * sum(a != b for a, b in itertools.pairwise(path))

        assert value(label[begin : begin + n]) == pytest.approx(max(map(value, itertools.product(range(3), repeat=int(n)))))
        begin += n


def test_mixture_meets_its_targets(spark, documents):
    cells = spark.createDataFrame(
        [(s, t, k, n) for n, (s, t, k) in enumerate([(s, t, k) for s in "ab" for t in "xy" for k in "pq"], 1)],
        "source string, lang string, topic string, tokens long",
    )
    sources = spark.createDataFrame([("a", 0.7), ("b", 0.3)], "source string, target double")
    rates = mixing.rake(cells, sources, {"x": 0.4, "y": 0.6}, {"p": 0.5, "q": 0.5}).toPandas()
    share = rates["rate"] * rates["tokens"]
    assert share.groupby(rates["source"]).sum().tolist() == pytest.approx([0.7, 0.3], abs=1e-5)
    assert share.groupby(rates["lang"]).sum().tolist() == pytest.approx([0.4, 0.6], abs=1e-5)
    assert share.groupby(rates["topic"]).sum().tolist() == pytest.approx([0.5, 0.5], abs=1e-5)
    assert mixing.sample_mixture(documents).columns == documents.columns


def test_one_small_cell_does_not_set_the_size_of_the_mix(spark):
    # Made-up corpus: source "hot" has nearly all of language "x", and "b" one stray text of it.
    rows = [("hot", "x")] * 400 + [("b", "x")] + [(s, lang) for s in "bcd" for lang in "yz"] * 130
    docs = spark.createDataFrame([(i, "w " * 9, lang, s) for i, (s, lang) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    drawn, names = mixing.draw_documents(docs, mixing.mixture_rates(docs))
    found = drawn.select("source", F.col(names["expected"]).alias("n")).toPandas()
    assert found["n"].sum() == pytest.approx(mixing.MIX_SHARE * len(rows), rel=1e-4)
    assert found["n"].max() <= 1
    assert found["n"][found["source"] == "hot"].max() < found["n"][found["source"] == "c"].min()


def test_full_cells_leave_their_share_to_others(spark):
    cells = spark.createDataFrame(
        [("a", "x", "p", 10), ("a", "y", "p", 90), ("b", "x", "p", 60), ("b", "y", "p", 40)],
        "source string, lang string, topic string, tokens long",
    )
    sources = spark.createDataFrame([("a", 0.4), ("b", 0.6)], "source string, target double")
    rates = mixing.rake(cells, sources, {"x": 0.6, "y": 0.4}, {"p": 1.0}, most_rate=1 / 100).toPandas()
    share = rates["rate"] * rates["tokens"]
    assert rates["rate"].max() <= 1 / 100
    assert share.groupby(rates["source"]).sum().tolist() == pytest.approx([0.4, 0.6], abs=1e-5)
    assert share.groupby(rates["lang"]).sum().tolist() == pytest.approx([0.6, 0.4], abs=1e-5)
    with pytest.warns(UserWarning, match="lang 'x': 0.700000 instead of 0.900000"):
        mixing.rake(cells, sources, {"x": 0.9, "y": 0.1}, {"p": 1.0}, most_rate=1 / 100)


def test_shards(documents):
    found = sharding.deal_into_shards(documents, 3).toPandas()
    assert len(found) == documents.count()
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    assert found.set_index("doc_id")["shard"][[0, 12]].nunique() == 1
    assert found.set_index("doc_id")["shard"][[3, 4]].nunique() == 1  # a null text and an empty one
    texts = texts_by_id(documents)
    for row in found.dropna(subset="doc_id").itertuples():
        assert (row.size, row.text_crc32) == (len(texts[row.doc_id].encode()) + 1, zlib.crc32(texts[row.doc_id].encode()))
    assert sharding.longest_first({"a": 5, "b": 4, "c": 3, "d": 3}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_licenses(documents):
    found = {r["doc_id"]: r["f"] for r in documents.select("doc_id", licenses.license_findings(F.col("text")).alias("f")).collect()}
    assert (found[7]["n_notices"], found[7]["first_word"], found[7]["notice_labels"]) == (3, 3, ["apache", "gpl", "mit"])
    assert (found[8]["n_notices"], found[8]["permissive"]) == (2, True)
    assert (found[3]["n_words"], found[3]["first_word"], found[3]["score"]) == (0, None, 0.0)
    assert not licenses.read_expression(b"mit and (gpl-2.0 with x)").permissive
    assert licenses.read_expression(b"gpl-2.0 and isc or mit").permissive
    assert licenses.read_expression(b"mit and ( gpl") == {"mit"}
    assert licenses.read_expression(b") or") is None
    chain = b" with ".join(b"(a%d or b%d)" % (i, i) for i in range(40))  # brackets around WITH name no exception
    assert len(licenses.read_expression(chain)) == 80


def test_token_files(spark, tmp_path):
    sizes = [0, 3, 700, 1, 0, 5000]
    ids = np.concatenate([np.append(np.arange(n) * 7 % 60000, 50256) for n in sizes] + [[9, 9]]).astype("<u2")
    (tmp_path / "a.bin").write_bytes(ids.tobytes())
    (tmp_path / "b.bin").write_bytes(b"\xef\xbb\xbf\x01\x50\xc4")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    found = token_files.document_token_counts(spark, str(tmp_path), 50256).toPandas().sort_values(["file", "first_token"])
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    own = found[found["file"].str.endswith("a.bin")]
    assert Counter(own["n_tokens"]) == Counter([*sizes, 2]) and (~own["closed"]).sum() == 1
    assert own["first_token"].tolist() == np.cumsum([0, *(n + 1 for n in sizes)]).tolist()  # a document starts after the end before it
    assert found[found["file"].str.endswith("b.bin")]["n_tokens"].tolist() == [2]


def test_block_of_queries_equals_scoring_every_document():
    draw = np.random.default_rng(3)
    dense = (draw.random((200, 40)) < np.linspace(0.02, 0.9, 40)) * draw.integers(1, 5, (200, 40))
    by_doc, terms = np.nonzero(dense)
    lengths, sizes = dense.sum(axis=1), np.bincount(by_doc, minlength=200)
    shard = search.Shard(np.arange(200), terms, dense[by_doc, terms], sizes, lengths, float(lengths.mean()))
    norms = search.K1 * (1 - search.B + search.B * lengths / lengths.mean())
    scores = dense * (search.K1 + 1) / (dense + norms[:, None])
    queries = [(draw.permutation(50)[:12], draw.random(12) + 0.1) for _ in range(300)]
    expected = [scores[:, terms[terms < 40]] @ weights[terms < 40] for terms, weights in queries]
    for place in (3, 150):  # the known score may be high or low
        least = [float(np.sort(all_scores)[-place]) * 0.999999 for all_scores in expected]
        for (ids, found), all_scores in zip(shard.search_all(queries, 5, least), expected):
            best = np.lexsort((np.arange(200), -all_scores))[: min(5, place)]
            assert ids.tolist() == best.tolist() and np.allclose(found, all_scores[best], rtol=1e-5)


@pytest.mark.parametrize("shard_documents, queries_at_once", [(8192, 4096), (5, 7)])
def test_search_equals_scoring_every_document(spark, documents, monkeypatch, shard_documents, queries_at_once):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", shard_documents)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", queries_at_once)
    monkeypatch.setattr(search, "BLOCK", 2)
    draw = np.random.default_rng(4)
    words = np.array([f"w{i}" for i in range(60)])
    more = [(100 + i, " ".join(words[(draw.random(n) ** 3 * 60).astype(int)])) for i, n in enumerate(draw.integers(1, 30, 60))]
    more += [(200 + i, t) for i, (_, t) in enumerate(more[:15])]  # equal texts tie
    docs = documents.select("doc_id", "text").filter("doc_id IS NOT NULL").union(spark.createDataFrame(more, "doc_id long, text string"))
    terms = {i: Counter(t.encode().lower().translate(search.NOT_TERM).split()) for i, t in texts_by_id(docs).items()}
    mean, frequency = sum(c.total() for c in terms.values()) / len(terms), Counter(t for c in terms.values() for t in c)
    found = search.top_matches(docs, docs, k=3).toPandas()
    for query, own in terms.items():
        scores = []
        for i, c in terms.items():
            length = 1.2 * (0.25 + 0.75 * c.total() / mean)
            rarity = {t: math.log(1 + (len(terms) - frequency[t] + 0.5) / (frequency[t] + 0.5)) for t in own if t in c}
            scores.append((-round(sum(w * c[t] * 2.2 / (c[t] + length) for t, w in rarity.items()), 4), i))
        expected = sorted(s for s in scores if s[0])[:3]
        ranked = found[found["query_id"] == query].sort_values("rank")
        assert ranked["score"].tolist() == pytest.approx([-s for s, _ in expected], rel=1e-3)
        # ids agree wherever the next score is clearly apart; equal texts come in order of their ids
        assert len(ranked) == len(expected)
        assert all(dict((i, s) for s, i in scores)[i] == pytest.approx(s, abs=2e-4) for i, (s, _) in zip(ranked["doc_id"], expected))
        same = ranked[ranked["score"].round(9) == round(ranked["score"].iloc[0], 9)] if len(ranked) else ranked
        assert same["doc_id"].is_monotonic_increasing


def test_search_splits_few_texts_at_once(spark, documents, monkeypatch):
    setting, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", {}
    before = spark.conf.get(setting)

    def keep(write):
        def kept(df, name, *key):
            seen[name] = int(spark.conf.get(setting))
            return write(df, name, *key)

        return kept

    for name in ("store_parts", "materialize"):
        monkeypatch.setattr(search, name, keep(getattr(search, name)))
    search.top_matches(documents, documents)
    assert max(seen["document-terms"], seen["query-terms"]) <= 500 < int(before)
    assert spark.conf.get(setting) == before
