"""From raw documents to tokens: the stages that prepare a training corpus.

Each stage takes what the one before it kept, decides on every document, and
returns documents; the last returns tokens. ``run`` writes each stage's result
to the shared work folder, so that a lost executor or a stopped run repeats one
stage at most, and no stage's plan holds another's.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jotbook.llm import bpe, decontaminate, disclosure, language, simhash
from jotbook.llm.queries import RANKS
from jotbook.llm.shared import prepare, read
from jotbook.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labels of the corpus name."""
    prepare(spark)
    return language.known_languages(docs, language.fit(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    prepare(spark)
    return simhash.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.clean(docs, read(spark, folder, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data taken out of their texts."""
    prepare(spark)
    return disclosure.sanitise(docs).drop("spans").withColumn("n_chars", F.length("text").cast("bigint"))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    prepare(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    tokens = bpe.decode(bpe.encode(docs, ranks), ranks)
    return tokens.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the tokens."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
