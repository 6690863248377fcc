"""Language identification of whole texts, with spans for texts that mix languages.

A word's script narrows the languages it can be in.  For those, a naive Bayes
model over the letter triples of the word gives a score, and a Viterbi pass
over the words of a text finds the most likely sequence of languages, where
each switch costs ``SWITCH_PENALTY``.  Runs of words with one label are the
text's spans; the language with most letters is the text's language, and its
share of the letters the score.

Training counts triples over every labelled row it is given, in one
aggregation; the model has a fixed number of values for each language.

A text that is null or has no letter is ``und`` with score 0, and so is every
text when nothing was learned.  Letters in a script that no learned language
uses can be any of them.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import read_documents, remainder

UNKNOWN = "und"
TRIPLE_BUCKETS = 1 << 15
SWITCH_PENALTY = 12.0
LETTERS_AT_ONCE = 1 << 19
WORDS_AT_ONCE = 1 << 20
SCRIPT_SHARE = 0.01

# First and last code points of scripts in wide use.  Letters elsewhere form one further group.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7A3)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x3FFFF)],
}
OTHER_SCRIPT = len(SCRIPTS) + 1
FEATURES = TRIPLE_BUCKETS + OTHER_SCRIPT + 1


@dataclass
class Alphabet:
    """By code point: the script's number (0: no letter) and the lower-case code point."""

    script: np.ndarray
    lower: np.ndarray


def unicode_alphabet() -> Alphabet:
    script = np.zeros(0x110000, np.uint8)
    lower = np.arange(0x110000, dtype=np.uint32)
    for point in range(sys.maxunicode + 1):
        if unicodedata.category(chr(point))[0] in "LM":
            script[point] = OTHER_SCRIPT
            small = chr(point).lower()
            lower[point] = ord(small) if len(small) == 1 else point
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            part = script[first : last + 1]
            part[part > 0] = number
    return Alphabet(script, lower)


@dataclass
class Words:
    """The words of several texts laid end to end."""

    text: np.ndarray  # number of the text
    first: np.ndarray  # place of the first letter, counted from the start of the text
    letters: np.ndarray  # number of letters
    script: np.ndarray
    triples: np.ndarray  # bucket of the triple around each letter
    starts: np.ndarray  # each word's first place in ``triples``


def split_words(texts: list[str], alphabet: Alphabet) -> Words:
    points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    script = alphabet.script[points]
    is_letter = script > 0
    folded = np.where(is_letter, alphabet.lower[points], 32).astype(np.uint32)
    around = np.concatenate([[np.uint32(32)], folded, [np.uint32(32)]]).astype(np.uint32)
    mixed = around[:-2] * np.uint32(0x9E3779B1) ^ around[1:-1] * np.uint32(0x85EBCA77) ^ around[2:] * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F)
    triples = (mixed >> np.uint32(17)).astype(np.int32)[is_letter]
    first = np.flatnonzero(is_letter & (around[:-2] == 32))
    starts = np.cumsum(is_letter)[first] - 1
    text = np.searchsorted(begins, first, side="right") - 1
    letters = np.diff(np.append(starts, len(triples)))
    return Words(text, first - begins[text], letters, script[first], triples, starts)


def in_blocks(texts: list[str], most: int) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``most`` characters in all, with the number of the first."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield begin, texts[begin:i]
            begin, size = i, 0
        size += len(text)
    if begin < len(texts):
        yield begin, texts[begin:]


@dataclass
class LanguageModel:
    languages: list[str]
    log_odds: np.ndarray  # (language, triple bucket)
    uses_script: np.ndarray  # (script, language)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count letter triples and scripts by language over all rows with a language."""
    shared = docs.sparkSession.sparkContext.broadcast(unicode_alphabet())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            rows = sorted(zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()))
            for lang in {r[0] for r in rows}:
                own = counts.setdefault(lang, np.zeros(FEATURES, np.int64))
                for _, texts in in_blocks([t for name, t in rows if name == lang], LETTERS_AT_ONCE):
                    words = split_words(texts, shared.value)
                    own[:TRIPLE_BUCKETS] += np.bincount(words.triples, minlength=TRIPLE_BUCKETS)
                    own[TRIPLE_BUCKETS:] += np.bincount(words.script, minlength=OTHER_SCRIPT + 1)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            arrays = [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(own[seen])]
            yield pa.RecordBatch.from_arrays(arrays, names=["lang", "feature", "n"])

    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    totals = (
        labelled.mapInArrow(count, "lang string, feature int, n bigint")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(totals["lang"].unique())
    counts = np.zeros((len(languages), FEATURES))
    counts[np.searchsorted(languages, totals["lang"]) if languages else [], totals["feature"]] = totals["n"]
    triples, scripts = counts[:, :TRIPLE_BUCKETS] + 0.5, counts[:, TRIPLE_BUCKETS:]
    uses = (scripts > SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True)).T
    uses[~uses.any(axis=1)] = True
    return LanguageModel(languages, np.log(triples / triples.sum(axis=1, keepdims=True)).astype(np.float32), uses)


def best_path(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The most likely language of every word, for texts of ``sizes`` words laid end to end.

    One step handles the word at the same place in all texts that are long enough.
    """
    order = np.argsort(-sizes, kind="stable")
    begins = (np.cumsum(sizes) - sizes)[order]
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    came_from = np.empty(scores.shape, np.uint16)
    label = np.empty(len(scores), np.uint16)
    stay = np.arange(scores.shape[1], dtype=np.uint16)
    total = np.zeros((len(sizes), scores.shape[1]), np.float64)
    for step, n in enumerate(active):
        at, so_far = begins[:n] + step, total[:n]
        best = so_far.argmax(axis=1)
        switched = so_far[np.arange(n), best][:, None] - penalty
        came_from[at] = np.where(so_far >= switched, stay, best[:, None])
        total[:n] = np.maximum(so_far, switched) + scores[at]
    current = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = begins[:n] + step
        label[at] = current[:n]
        current[:n] = came_from[at, current[:n]]
    return label


SPAN = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("lang", pa.string())])
RESULT = "lang string, score double, spans array<struct<first: int, last: int, lang: string>>"


def label_texts(texts: list[str], model: LanguageModel, alphabet: Alphabet, penalty: float) -> pa.StructArray:
    """For each text its language, that language's share of the letters, and the spans by character."""
    parts, scores = [], []
    for begin, block in in_blocks(texts, LETTERS_AT_ONCE):
        words = split_words(block, alphabet)
        if len(words.starts) and model.languages:
            own = np.stack([np.add.reduceat(odds[words.triples], words.starts) for odds in model.log_odds], axis=1)
            scores.append(np.where(model.uses_script[words.script], own, np.float32(-1e6)))
            parts.append((words.text + begin, words.first, words.letters))
    if not parts:
        empty = pa.ListArray.from_arrays(pa.array([0] * (len(texts) + 1), pa.int32()), pa.array([], SPAN))
        return pa.StructArray.from_arrays(
            [pa.array([UNKNOWN] * len(texts), pa.string()), pa.array([0.0] * len(texts)), empty], ["lang", "score", "spans"]
        )
    text, first, letters = (np.concatenate(p) for p in zip(*parts))
    label = best_path(np.concatenate(scores), np.bincount(text, minlength=len(texts)), penalty).astype(np.int64)

    by_lang = np.bincount(text * len(model.languages) + label, letters, len(texts) * len(model.languages))
    by_lang = by_lang.reshape(len(texts), -1)
    total = by_lang.sum(axis=1)
    names = np.array([*model.languages, UNKNOWN], object)
    lang = names[np.where(total > 0, by_lang.argmax(axis=1), -1)]

    begins = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (label[1:] != label[:-1])))
    ends = np.append(begins[1:], len(text)) - 1
    spans = pa.StructArray.from_arrays(
        [
            pa.array(first[begins].astype(np.int32)),
            pa.array((first[ends] + letters[ends] - 1).astype(np.int32)),
            pa.array(names[label[begins]], pa.string()),
        ],
        fields=list(SPAN),
    )
    offsets = np.searchsorted(text[begins], np.arange(len(texts) + 1)).astype(np.int32)
    share = by_lang.max(axis=1) / np.maximum(total, 1)
    return pa.StructArray.from_arrays(
        [pa.array(lang, pa.string()), pa.array(share), pa.ListArray.from_arrays(pa.array(offsets), spans)],
        ["lang", "score", "spans"],
    )


def identify_language(
    text: Column, spark: SparkSession, model: LanguageModel, penalty: float = SWITCH_PENALTY
) -> Column:
    """A struct for each text: lang, score, and spans (first and last character from 0, lang)."""
    shared = spark.sparkContext.broadcast((model, unicode_alphabet()))

    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, alphabet = shared.value
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            # Characters, not words, bound a block here; a word has two at least with its space.
            blocks = [label_texts(b, known, alphabet, penalty) for _, b in in_blocks(texts, 2 * WORDS_AT_ONCE)]
            yield pa.concat_arrays(blocks)

    return F.arrow_udf(label, RESULT)(text)


def training_rows(docs: DataFrame) -> DataFrame:
    """The two thirds of the labelled documents that the model may learn from."""
    return docs.filter(F.col("lang").isNotNull() & (remainder(F.col("doc_id"), 3) != 1))


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts in which no language can be identified.

    Where no language was learned, every text with a letter stays.
    """
    model = learn_languages(training_rows(docs))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"[\p{L}\p{M}]"))
    found = identify_language(F.col("text"), docs.sparkSession, model)
    return docs.filter(found["lang"] != UNKNOWN)


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every stored document, learned from two thirds of them."""
    docs = read_documents(spark, data_dir)
    found = identify_language(F.col("text"), spark, learn_languages(training_rows(docs)))
    return docs.select("doc_id", (remainder(F.col("doc_id"), 3) == 1).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), "found.spans"
    )
