"""Topics learned from the corpus, each named by the word that marks it.

A word that says what a text is about comes in bursts: a few documents repeat it and
the others do without, while function words are spread evenly.  So every word that
occurs in ``LEAST_SHARE`` of all documents is compared with an even spread at its own
frequency over documents of the same lengths.  Words that reach less than half of the
documents expected can mark a topic, and the ``TOPICS`` that miss the most documents do.
Each language is compared with itself, so that a topic isn't just a language.

A document's topic is the topic word that most exceeds its frequency in the
document's language, twice that frequency at least, or else ``GENERAL``.

Words are runs of letters after lower-casing; scripts that don't part their words give few
topics.  A null text or language counts as empty.  All of it is built-in column functions over
all documents: tasks add up their own words before these are shuffled, and only the topic
words reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

TOPICS = 15
LEAST_SHARE = 0.01
GENERAL = "general"


def words_of(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+")


def topic_words(docs: DataFrame, text_col: str = "text", topics: int = TOPICS) -> dict[str, dict[str, float]]:
    """The words that mark topics, best first, each with its share of the words of every language that uses it."""
    texts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), words_of(F.col(text_col)).alias("words"))
    size = F.size("words")
    lengths = (
        texts.groupBy("lang", F.floor(F.log2(size)).alias("step"))
        .agg(F.count("*").alias("n"), F.avg(size).alias("mean"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("n", "mean")).alias("lengths"), F.sum(F.col("n") * F.col("mean")).alias("all_words"))
    )
    least = LEAST_SHARE * docs.count()
    spread = texts.select("lang", F.explode(F.array_distinct("words")).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("df"))
    candidates = materialize(spread.filter((F.col("df") >= F.lit(least)) & (F.col("word") != "")), "topic-candidates")
    counts = (
        texts.select("lang", F.explode("words").alias("word"))
        .join(candidates, ["lang", "word"])
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n_word"), F.first("df").alias("df"))
    )
    share = F.col("n_word") / F.col("all_words")
    even = F.aggregate("lengths", F.lit(0.0), lambda so_far, step: so_far + step["n"] * (1 - F.exp(-share * step["mean"])))
    missed = F.col("even") - F.col("df")
    best = (
        counts.join(lengths, "lang")
        .select("lang", "word", "df", share.alias("share"), even.alias("even"))
        .groupBy("word")
        .agg(F.sum("df").alias("df"), F.sum("even").alias("even"), F.map_from_entries(F.collect_list(F.struct("lang", "share"))).alias("shares"))
        .filter(missed > F.col("even") / 2)
        .orderBy(missed.desc(), "word")
        .limit(topics)
    )
    return {row["word"]: row["shares"] for row in best.collect()}


def topic_column(marks: dict[str, dict[str, float]], text: Column, lang: Column) -> Column:
    """The topic of each text, given the result of ``topic_words``."""
    if not marks:
        return F.lit(GENERAL)
    shares = F.create_map(*[
        F.lit(part) if isinstance(part, str) else F.create_map(*[F.lit(x) for pair in part.items() for x in pair])
        for mark in marks.items()
        for part in mark
    ])
    words, of_lang = words_of(text), F.coalesce(lang, F.lit(""))

    def best(found: Column) -> Column:
        """The score and name of the word that stands out most among the topic words found in a text."""

        def standing(word: Column) -> Column:
            n = F.size(F.filter(found["marks"], lambda other: other == word))
            expected = found["size"] * F.coalesce(shares[word][of_lang], F.lit(LEAST_SHARE / 100))
            return F.when(n >= 2 * expected, F.struct((n * F.log(n / expected)).alias("score"), word.alias("word")))

        return F.array_max(F.transform(F.array_distinct(found["marks"]), standing))["word"]

    # An array of one element, so that a text is split once for all that is asked of its words.
    found = F.transform(F.array(words), lambda w: F.struct(F.filter(w, lambda x: x.isin(*marks)).alias("marks"), F.size(w).alias("size")))
    return F.coalesce(F.transform(found, best)[0], F.lit(GENERAL))
