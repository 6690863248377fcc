"""Mixing sources, languages and topics to target weights.

Iterative proportional fitting finds a rate for each cell (source, language,
topic) so that the tokens of the mix meet a target share for every source, every
language and every topic at once, staying as close as possible to the corpus.
The rate of a cell is a product of one factor each, so only the factors of
languages and topics travel to the driver between sweeps: a source's own factor
follows from them, and there may be any number of sources.

Each document is then drawn with a probability in proportion to its cell's
rate.  By default the mix has ``MIX_SHARE`` of the corpus's tokens and repeats no
document: a cell that runs out is kept whole, and the others make up for it.
With ``share`` None there is no such limit, and ``total_tokens`` sets the size.
A document's draw depends on its id, text and the seed alone, so a run can be
repeated.

Default targets flatten the corpus, which lifts small sources and languages: a
token weighs as much as the shares of its source and its language, each raised
to ``FLATTEN`` - 1.  Topic shares stay.  The targets are the totals of a mix that
the corpus can fill, so they can be met together.  Targets of the caller's own
may contradict each other or ask for more than there is; what is still missed
after the last sweep is given in a warning.

Topics are learned from the texts, see ``topics``; where no topic column is given, all
documents share one.

A token is a word, and each document has one more for its end.  A null source,
language or text counts as empty.  All of it is built-in column functions.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.corpus import free_name, read_documents
from ledgerlens.llm.topics import GENERAL, topic_column, topic_words
from ledgerlens.session import materialize

FLATTEN = 0.7
MIX_SHARE = 0.8
TOLERANCE = 1e-6
WORTH_A_WARNING = 1e-4
MOST_SWEEPS = 50
CELL = ["source", "lang", "topic"]


def token_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long") + 1


def _lookup(column: str, values: dict[str, float]) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col(column)]


def flattened_targets(
    cells: DataFrame, exponent: float, most_rate: float = float("inf")
) -> tuple[DataFrame, dict[str, float], dict[str, float]]:
    """Targets of sources (source, target), languages and topics that rates up to ``most_rate`` meet together."""
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return cells.select("source", F.lit(0.0).alias("target")), {}, {}

    def shares(column: str) -> DataFrame:
        return cells.groupBy(column).agg((F.sum("tokens") / F.lit(float(total))).alias("share"))

    langs, topics = ({r[0]: r["share"] for r in shares(c).collect()} for c in ("lang", "topic"))
    weight = F.pow(F.col("share") * _lookup("lang", langs), F.lit(exponent - 1))
    weighed = materialize(cells.join(shares("source"), "source").select(*CELL, "tokens", weight.alias("weight")), "flattened-cells")
    # Cells that reach the limit leave more for the others of their topic, so its factor only grows.
    factors = dict.fromkeys(topics, 0.0)
    while True:
        rate = _lookup("topic", factors) * F.col("weight")
        held, free = F.when(rate >= most_rate, F.col("tokens") * most_rate), F.when(rate < most_rate, F.col("tokens") * F.col("weight"))
        sums = weighed.groupBy("topic").agg(F.sum(held).alias("held"), F.sum(free).alias("free")).collect()
        grown = {r["topic"]: (topics[r["topic"]] - (r["held"] or 0.0)) / r["free"] for r in sums if r["free"]}
        if all(f <= factors[t] * (1 + 1e-9) for t, f in grown.items()):
            break
        factors |= grown
    aim = weighed.withColumn("aim", F.col("tokens") * F.least(F.lit(most_rate), rate))
    targets = [aim.groupBy(c).agg(F.sum("aim").alias("target")) for c in CELL]
    return targets[0], *({r[0]: r["target"] for r in t.collect()} for t in targets[1:])


def rake(
    cells: DataFrame,
    source_targets: DataFrame,
    lang_targets: dict[str, float],
    topic_targets: dict[str, float],
    most_rate: float = float("inf"),
) -> DataFrame:
    """``cells`` (source, lang, topic, tokens) with ``rate``: the share of the mix that one token stands for.

    ``source_targets`` has (source, target).  Each set of targets adds up to 1.  No rate exceeds ``most_rate``.
    """
    if not lang_targets:
        return cells.withColumn("rate", F.lit(0.0))
    aimed = materialize(cells.join(source_targets, "source"), "mixture-cells")
    lang_factor, topic_factor = dict.fromkeys(lang_targets, 1.0), dict.fromkeys(topic_targets, 1.0)
    limit, tokens, factor = F.lit(most_rate), F.col("tokens"), F.col("factor")
    source = Window.partitionBy("source")
    larger = source.orderBy(F.desc("factor"), "lang", "topic").rowsBetween(Window.unboundedPreceding, -1)
    up_to_own = source.orderBy("factor", F.desc("lang"), F.desc("topic")).rowsBetween(Window.unboundedPreceding, 0)

    def rated() -> DataFrame:
        """Rates under the current factors, with every source on its target or kept whole."""
        # The source's factor if the cells with larger factors are at the limit and no other is.
        left = F.col("target") - F.coalesce(F.sum(tokens * limit).over(larger), F.lit(0.0))
        cells = aimed.withColumn("factor", _lookup("lang", lang_factor) * _lookup("topic", topic_factor))
        cells = cells.withColumn("own", left / F.sum(tokens * factor).over(up_to_own))
        of_source = F.max(F.when(F.col("own") * factor <= limit, F.col("own"))).over(source)
        return cells.withColumn("rate", F.least(limit, of_source * factor)).drop("factor", "own")

    for sweep in range(MOST_SWEEPS + 1):
        part, full = F.col("rate") * tokens, F.col("rate") >= limit
        sums = rated().groupBy("lang", "topic").agg(
            F.sum(F.when(full, part).otherwise(0.0)).alias("held"), F.sum(F.when(full, 0.0).otherwise(part)).alias("free")
        )
        share = {(r["lang"], r["topic"]): (r["held"], r["free"]) for r in sums.collect()}
        off, missed = 0.0, []
        for place, targets in ((0, lang_targets), (1, topic_targets)):
            for name, target in targets.items():
                now = sum(sum(v) for cell, v in share.items() if cell[place] == name)
                off = max(off, abs(now - target))
                if abs(now - target) > WORTH_A_WARNING:
                    missed.append(f"{CELL[1 + place]} {name!r}: {now:.6f} instead of {target:.6f}")
        if off < TOLERANCE or sweep == MOST_SWEEPS:
            break
        for place, factors in ((0, lang_factor), (1, topic_factor)):
            for name, target in (lang_targets, topic_targets)[place].items():
                held, free = (sum(v[i] for cell, v in share.items() if cell[place] == name) for i in (0, 1))
                if free and target > held:
                    change = (target - held) / free
                else:
                    change = min(1.0, target / (held + free)) if held + free else 1.0
                factors[name] *= change
                share = {cell: (v[0], v[1] * change) if cell[place] == name else v for cell, v in share.items()}
    rates = rated()
    short = rates.groupBy("source").agg((F.first("target") - F.sum(F.col("rate") * tokens)).alias("gap")).filter(F.col("gap") > WORTH_A_WARNING)
    n_short, gap = short.agg(F.count("*"), F.sum("gap")).first()
    if n_short:
        missed.append(f"{n_short} sources have too few tokens, {gap:.6f} of the mix in all")
    if missed:
        warnings.warn("The mix misses targets: " + "; ".join(missed), stacklevel=2)
    return rates.drop("target")


def _described(docs: DataFrame, text_col: str, topic: Column) -> list[Column]:
    """The three columns of a document's cell."""
    return [F.coalesce(docs["source"], F.lit("")), F.coalesce(docs["lang"], F.lit("")), topic]


def mixture_rates(
    docs: DataFrame,
    text_col: str = "text",
    topic: Column | None = None,
    flatten: float = FLATTEN,
    share: float | None = MIX_SHARE,
) -> DataFrame:
    """(source, lang, topic, tokens, rate) of the corpus raked to flattened sources and languages.

    A mix of ``share`` of the corpus's tokens repeats no document; with None any rate is allowed.
    """
    parts = _described(docs, text_col, F.lit(GENERAL) if topic is None else topic)
    cells = materialize(
        docs.select(*[c.alias(n) for c, n in zip(parts, CELL)], token_count(docs[text_col]).alias("tokens"))
        .groupBy(*CELL)
        .agg(F.sum("tokens").alias("tokens")),
        "token-cells",
    )
    total = cells.agg(F.sum("tokens")).first()[0]
    most_rate = 1 / (share * total) if share and total else float("inf")
    return rake(cells, *flattened_targets(cells, flatten, most_rate), most_rate)


def draw_documents(
    docs: DataFrame,
    rates: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    topic: Column | None = None,
    total_tokens: int | None = None,
    seed: int = 0,
) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with helper columns, and their names: source, lang, topic, expected (number of copies) and copies.

    The mix has about ``total_tokens`` tokens, or else ``MIX_SHARE`` of the corpus's.
    """
    stored = materialize(rates, "mixture-rates")
    scale = float(total_tokens) if total_tokens is not None else MIX_SHARE * (stored.agg(F.sum("tokens")).first()[0] or 0)
    names = {n: free_name(docs, f"mix_{n}") for n in [*CELL, "expected", "copies"]}
    parts = _described(docs, text_col, F.lit(GENERAL) if topic is None else topic)
    out = docs.select("*", *[c.alias(names[n]) for c, n in zip(parts, CELL)])
    expected = F.col("rate") * scale
    expected = F.when(F.abs(expected - 1) < 1e-9, 1.0).otherwise(expected)  # a cell kept whole loses nothing to rounding
    side = stored.select(*[F.col(n).alias(f"cell_{names[n]}") for n in CELL], expected.alias(names["expected"]))
    same_cell = [F.col(names[n]) == F.col(f"cell_{names[n]}") for n in CELL]
    out = out.join(side, same_cell).drop(*[f"cell_{names[n]}" for n in CELL])
    uniform = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed)), 11) / F.lit(float(1 << 53))
    copies = F.floor(names["expected"]) + (uniform < F.col(names["expected"]) % 1).cast("long")
    return out.withColumn(names["copies"], copies), names


def draw_by_topic(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``draw_documents`` for topics learned from the texts of ``docs``."""
    topic = topic_column(topic_words(docs), docs["text"], docs["lang"])
    return draw_documents(docs, mixture_rates(docs, topic=topic), topic=topic)


def sample_mixture(docs: DataFrame) -> DataFrame:
    """The documents of a mix on target that has ``MIX_SHARE`` of the tokens and repeats none."""
    drawn, names = draw_by_topic(docs)
    return drawn.filter(F.col(names["copies"]) > 0).select(*docs.columns)


def document_mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with its cell, its expected and its drawn number of copies in the mix."""
    drawn, names = draw_by_topic(read_documents(spark, data_dir))
    return drawn.select("doc_id", *[F.col(names[n]).alias(n) for n in [*CELL, "expected", "copies"]])
