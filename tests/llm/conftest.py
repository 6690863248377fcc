import pytest

# Made-up texts: repeats, odd white space, several scripts, no letters, license notices.
TEXTS = [
    "The cat and the dog are in the house with the bird.",
    "The  cat and\tthe dog are in the house with\nthe bird.",
    "Der Hund und die Katze sind nicht in dem Haus.",
    None,
    "",
    " \t\n",
    "12 34 ... !!",
    "Released under the MIT License. See the Apache License, or the General Public License!",
    "SPDX-License-Identifier: MIT OR GPL-2.0-only WITH Classpath-exception-2.0\nMIT license mit License",
    "中文 рус café ½ \U0001f600 it's  we'll",
    "a " * 3000 + "end",
    "x" * 20000,
    "The cat and the dog are in the house with the bird.",
]


@pytest.fixture(scope="session")
def documents(spark):
    """Small documents with nulls in every column, repeats, and columns named like results."""
    langs = ["en", "en", "de", None, "en", "de", None, "en", "en", None, "en", "de", "en"]
    rows = [(i, t, lang, "a" if i % 3 else None, 7, "x") for i, (t, lang) in enumerate(zip(TEXTS, langs))]
    rows.append((None, "A text without an id.", "en", None, None, None))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int, digest string")
