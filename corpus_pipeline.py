"""Cleaning a document corpus for language-model training, stage by stage.

``STAGES`` lists (name, function).  Each function takes the session, the
documents its predecessor kept and the folder of the stored tables, and returns
documents.  ``run`` writes every stage's output as Parquet to the shared folder
and continues from the stored copy, so a lost executor or a stopped run costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.byte_bpe import round_trip, tokenizer_ranks
from ledgerlens.llm.corpus import read_documents
from ledgerlens.llm.exact_dedup import drop_exact_copies
from ledgerlens.llm.language_id import keep_identified
from ledgerlens.llm.mixing import sample_mixture
from ledgerlens.llm.simhash import drop_near_duplicates
from ledgerlens.session import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language can be identified."""
    return keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with fingerprints at most three bits apart."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample that meets the target weights of sources, languages and topics."""
    return sample_mixture(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, whose decoding gives its text back."""
    text = F.col("text")
    coded = docs.select("doc_id", "source", "lang", "text", round_trip(text, spark, tokenizer_ranks()).alias("coded"))
    restored = F.col("coded.decoded") == F.coalesce(text.cast("binary"), F.lit(b""))
    return coded.select("doc_id", "source", "lang", "coded.n_tokens", "coded.ids", restored.alias("restored"))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's rows."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
