"""License notices and license expressions in whole texts.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a
single pass over a text's words.  What follows a tag is read as a licence
expression such as ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0)``: a
shunting-yard parser with the precedence WITH, AND, OR lists its licences and
evaluates whether they can be met with permissive licences alone.  The
expression ends where the text stops being one, so prose may follow it.

A word is a run of letters and digits, after A to Z became lower case, in which
any character outside ASCII counts as a letter.  Phrases match whole words that
stand consecutively, whatever stands between them.  A null text counts as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import read_documents

# Notice phrases and their labels.
NOTICES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further phrases, labelled beside the notices above.
MORE_NOTICES = {
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons": "cc",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
TAG_TEXT = re.compile(rb"spdx[^0-9a-z\x80-\xff]+license[^0-9a-z\x80-\xff]+identifier[\x20\t]*:?")
PERMISSIVE = ("mit", "apache-", "bsd-", "isc", "zlib", "0bsd", "unlicense", "cc0-", "cc-by-4", "cc-by-3")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
PIECE = re.compile(rb"[\x20\t]*([()]|[0-9a-z][0-9a-z.+:-]*)")
NOT_WORD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class Licences(frozenset):
    """The licences an expression names, and whether permissive ones can meet it."""

    permissive: bool

    @staticmethod
    def of(names, permissive: bool) -> Licences:
        out = Licences(names)
        out.permissive = permissive
        return out


def _apply(operator: str, operands: list[Licences]) -> None:
    right, left = operands.pop(), operands.pop()
    if operator == "with":  # an exception only adds permissions to the one licence before it
        alone = len(left) == len(right) == 1
        names = {f"{next(iter(left))} with {next(iter(right))}"} if alone else left | right
        operands.append(Licences.of(names, left.permissive))
    elif operator == "and":
        operands.append(Licences.of(left | right, left.permissive and right.permissive))
    else:
        operands.append(Licences.of(left | right, left.permissive or right.permissive))


def read_expression(text: bytes, start: int = 0) -> Licences | None:
    """The longest licence expression at ``start`` of a lower-case text; None if there is none."""
    operands: list[Licences] = []
    operators: list[str] = []
    wants_operand, depth, read, done = True, 0, [], 0
    while piece := PIECE.match(text, start):
        start, word = piece.end(), piece[1].decode()
        if wants_operand == (word in PRECEDENCE or word == ")") or (word == ")" and not depth):
            break
        if not wants_operand and word != ")" and word not in PRECEDENCE:
            break
        depth += (word == "(") - (word == ")")
        wants_operand = word == "(" or word in PRECEDENCE
        read.append(word)
        if not wants_operand and not depth:
            done = len(read)  # a whole expression ends here
    for word in read[:done]:
        if word in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[word]:
                _apply(operators.pop(), operands)
            operators.append(word)
        elif word == "(":
            operators.append(word)
        elif word == ")":
            while operators[-1] != "(":
                _apply(operators.pop(), operands)
            operators.pop()
        else:
            name = word.rstrip(".:")
            operands.append(Licences.of({name}, name.startswith(PERMISSIVE)))
    while operators:
        _apply(operators.pop(), operands)
    return operands[0] if operands else None


def build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in [*NOTICES.items(), *MORE_NOTICES.items(), (TAG, None)]:
        automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


FINDINGS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_notices", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("notice_labels", pa.list_(pa.string())),
        ("labels", pa.list_(pa.string())),
        ("permissive", pa.bool_()),
        ("score", pa.float64()),
    ]
)


def scan_text(text: str, automaton: ahocorasick.Automaton) -> dict:
    small = text.encode().lower()
    words = small.translate(NOT_WORD).split()
    # One character for each byte, with a space around every word.
    spaced = b" ".join([b"", *words, b""])
    at, word, n_notices, first, last = 0, 0, 0, None, None
    base, labels, tagged = set(), set(), False
    places = [(end - len(p[0]) - 1, p) for end, p in automaton.iter(spaced.decode("latin-1"))]
    for begin, (phrase, label) in sorted(places, key=lambda place: place[0]):
        word, at = word + spaced.count(b" ", at, begin), begin
        if phrase in NOTICES:
            n_notices += 1
            first, last = word if first is None else first, word
            base.add(label)
        tagged |= label is None
        labels.add(label)
    labels.discard(None)
    found = [e for tag in TAG_TEXT.finditer(small) if (e := read_expression(small, tag.end()))] if tagged else []
    labels.update(name.replace(",", " ") for e in found for name in e)
    return {
        "n_words": len(words),
        "n_notices": n_notices,
        "first_word": first,
        "last_word": last,
        "notice_labels": sorted(base),
        "labels": sorted(labels | base),
        "permissive": all(e.permissive for e in found) if found else None,
        "score": 1 - 0.5 ** (len(places) + len(found)),
    }


def license_findings(text: Column) -> Column:
    """A struct for each text: counts and places of notices, labels, and whether tagged licences are permissive.

    ``score`` rises from 0 (nothing found) towards 1 with each notice and expression.
    """

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_automaton()
        for texts in batches:
            yield pa.array([scan_text(t.as_py() or "", automaton) for t in texts], FINDINGS)

    result = (
        "n_words bigint, n_notices bigint, first_word bigint, last_word bigint, "
        "notice_labels array<string>, labels array<string>, permissive boolean, score double"
    )
    return F.arrow_udf(scan, result)(text)


def document_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License findings of every stored document."""
    found = read_documents(spark, data_dir).select("doc_id", license_findings(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        F.col("found.n_notices").alias("n_base"),
        "found.first_word",
        "found.last_word",
        F.array_join("found.notice_labels", ",").alias("base_labels"),
        F.array_join("found.labels", ",").alias("labels"),
        "found.score",
        "found.permissive",
    )
