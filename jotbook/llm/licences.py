"""Licence notices in documents, sentence by sentence.

Lines between blank lines are one paragraph, so a notice may be wrapped. A
logistic regression over word n-grams tells how likely each sentence names a licence
family. It is trained on known notices, whole and with words missing, on the usual
short references, and on ordinary sentences of the corpus, which form the class
``unknown``. How sure it must be is set so that ordinary sentences set aside stay
unknown. A likely family counts if the sentence holds most of one of its notices,
or says that something is under the licence, by its name.

Only n-grams of the notices are features, so a sentence without the words that
every useful n-gram needs is unknown at once; one pattern over the text finds
the others. Everything is a DataFrame expression or a Spark ML stage; no Python
runs on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jotbook.session import materialize

UNKNOWN = "unknown"
# Public licence notices that do not refer to a licence by name: their opening sentences.
NOTICES = {
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction'],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
# How licences are called, as examples to learn from.
TITLES = {
    "AGPL": ["GNU Affero General Public License version 3", "GNU AGPL v3", "AGPL 3.0"],
    "Apache": ["Apache License, Version 2.0", "Apache 2.0 license", "Apache Software License"],
    "BSD": ["BSD License", "3-Clause BSD License", "BSD 2-Clause License", "new BSD license"],
    "Creative Commons": ["CC BY 4.0", "CC BY-SA 3.0", "CC BY-NC 4.0", "Creative Commons Attribution 4.0 International License", "CC0 1.0"],
    "EPL": ["Eclipse Public License 2.0", "Eclipse Public License v1.0", "EPL 2.0"],
    "GPL": ["GNU General Public License, version 3", "GNU General Public License v2", "GNU GPL", "GPL v3"],
    "ISC": ["ISC License"],
    "LGPL": ["GNU Lesser General Public License v2.1", "GNU Library General Public License", "GNU LGPL", "LGPL 3.0"],
    "MIT": ["MIT License", "MIT/X11 License", "Expat License"],
    "MPL": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 1.1", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
}
REFERENCES = ["Licensed under {}.", "Released under the {}.", "This work is licensed under the {}.", "Distributed under the terms of the {}.",
              "This file is available under the {}.", "This Source Code Form is subject to the terms of the {}.",
              "You can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation."]
# The same names as patterns over lower-case words with single spaces.
_LICENCE = "licen[cs]e"
NAMES = {
    "AGPL": f"gnu affero general public {_LICENCE}|(gnu )?agpl",
    "Apache": f"apache (software |public )?{_LICENCE}|apache (version |v ?)?[12] [01]",
    "BSD": f"((2|3|4|two|three|four) clause |new |simplified |modified |revised )?bsd( [0234] clause)? (style )?{_LICENCE}",
    "Creative Commons": "creative commons|cc (by|0)|cc0",
    "EPL": f"eclipse public {_LICENCE}|epl",
    "GPL": f"gnu general public {_LICENCE}|(gnu )?gpl ?(v ?)?[123]?",
    "ISC": f"isc {_LICENCE}",
    "LGPL": f"gnu (lesser|library) general public {_LICENCE}|(gnu )?lgpl",
    "MIT": f"(mit|mit x11|expat) {_LICENCE}",
    "MPL": f"mozilla public {_LICENCE}|mpl",
    "Unlicense": "unlicense",
}
FAMILIES = sorted(TITLES)
# What is said of something under a licence, and what may stand before the licence's name.
_SAID = (r"\b(licen[cs]ed|released|distributed|redistributed|published|available|provided|offered|covered|shared|modify|use|used|subject)"
         r"( \w+){0,3} (under|to) ((the|a|an|terms|conditions|and|of|either|both|version|v|or|later|same|[0-9]+) )*")
# Blank lines, also those within comment marks, and ends of sentences.
SENTENCE_END = r"\R[^\p{L}\p{N}\r\n]*\R|(?<=[.!?])\s+"
SHINGLE_WORDS, MIN_OVERLAP = 5, 0.8
SAMPLE_DOCUMENTS = 2000
LEAST_CHANCE = 0.05  # of a family, in a sentence that names some licence
# Share of ordinary sentences set aside that may reach the needed probability.
FALSE_ALARMS = 0.001


@dataclass
class LicenceModel:
    stages: PipelineModel
    families: list[str]
    needed: float  # probability of any licence from which a sentence counts
    trigger: str  # pattern that every sentence with a chance matches


def with_grams(df: DataFrame) -> DataFrame:
    """Add the ``tokens`` of ``text``, their ``shingles`` and the model's ``grams``
    (runs of two and of three words)."""
    df = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+").transform(df)
    return _grams(NGram(n=SHINGLE_WORDS, inputCol="tokens", outputCol="shingles").transform(df))


def _grams(df: DataFrame) -> DataFrame:
    for size, name in ((2, "_pairs"), (3, "_triples")):
        df = NGram(n=size, inputCol="tokens", outputCol=name).transform(df)
    return df.withColumn("grams", F.concat("_pairs", "_triples")).drop("_pairs", "_triples")


def _notices(spark: SparkSession) -> DataFrame:
    """The examples: notices and references, by ``family``."""
    texts = [(family, text) for family, notices in NOTICES.items() for text in notices]
    texts += [(family, said.format(title)) for family, titles in TITLES.items() for title in titles for said in REFERENCES]
    return spark.createDataFrame(texts, "family string, text string")


def sentences(docs: DataFrame) -> DataFrame:
    """``doc`` and ``text`` of each sentence that is not blank, with its place ``number``.
    Lines between blank lines run on."""
    return (docs.select("doc", F.posexplode(F.split("text", SENTENCE_END)).alias("number", "text"))
            .where(F.length(F.trim("text")) > 0))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          sample_documents: int = SAMPLE_DOCUMENTS) -> LicenceModel:
    """Fit the classifier on the notices and the sentences of about
    ``sample_documents`` documents, of which a third is set aside to learn the
    probability needed."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    share = sample_documents / max(1, rows.count())
    draw = F.pmod(F.xxhash64("doc"), F.lit(1_000_000))
    notices = with_grams(_notices(spark))
    # Sentences that hold a notice are no ordinary ones.
    known = notices.agg(F.array_distinct(F.flatten(F.collect_list("shingles")))).first()[0]
    ordinary = materialize(with_grams(sentences(rows.where(draw < share * 1_000_000)))
                           .where(~F.arrays_overlap("shingles", F.lit(known)))
                           .select("grams", (F.pmod(F.xxhash64("doc"), F.lit(3)) == 0).alias("aside")),
                           "ordinary-sentences")
    # A notice counts whole, and with every fourth, fifth, ... word missing.
    worn = notices.select("family", "tokens", F.explode(F.sequence(F.lit(3), F.lit(12))).alias("gap"))
    worn = _grams(worn.select("family", F.filter("tokens", lambda x, k: (F.col("gap") == 3) | (
        F.pmod(k, F.col("gap")) != F.col("gap") - 1)).alias("tokens")))

    families = [UNKNOWN, *FAMILIES]
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    vocabulary = CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(worn.select("grams"))
    examples = materialize(worn.select(number.alias("label"), "grams").union(
        ordinary.where("not aside").select(F.lit(0.0), "grams")), "licence-examples")
    fitted = LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=1.0,
                                maxIter=50).fit(vocabulary.transform(examples))
    stages = PipelineModel([vocabulary, fitted])
    usual = stages.transform(ordinary.where("aside")).select(
        F.percentile(1 - vector_to_array("probability")[0], F.lit(1 - FALSE_ALARMS))).first()[0]
    needed = min(max(0.5, usual or 0.0), 1 - 1e-6)
    return LicenceModel(stages, families, needed, _trigger(vocabulary.vocabulary, fitted, needed))


def _trigger(vocabulary: list[str], fitted, needed: float) -> str:
    """A pattern for words without which all families together cannot reach the probability
    ``needed``, whatever other n-grams a sentence holds. Long words are rare, so
    they are taken first."""
    weights, start = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    gains = np.maximum(weights[1:] - weights[0], 0)
    room = np.log(needed / (1 - needed) / len(gains)) - (start[1:] - start[0])
    parts = [gram.split() for gram in vocabulary]
    chosen: list[str] = []
    for word in sorted({w for gram in parts for w in gram}, key=lambda w: (-len(w), w)):
        if (gains.sum(axis=1) < room).all():
            break
        chosen.append(word)
        gains[:, [word in gram for gram in parts]] = 0
    return r"(?iu)(?<![\p{L}\p{N}])(?:" + "|".join(map(re.escape, chosen)) + r")(?![\p{L}\p{N}])"


def find_licences(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``licences`` (its families, sorted), and
    ``notices``, an array of (``sentence``, ``family``, ``probability``).

    Null and empty texts have none. Rows that repeat an id are one document, and
    rows without an id are one.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    likely = with_grams(sentences(rows.where(F.regexp_like("text", F.lit(model.trigger))))
                        .where(F.regexp_like("text", F.lit(model.trigger))))
    chances = vector_to_array("probability")
    words = F.array_join("tokens", " ")
    known = [(family, with_notice) for family, texts in NOTICES.items() for with_notice in texts]
    shingled = with_grams(docs.sparkSession.createDataFrame(known, "family string, text string")).collect()

    others = "|".join(NAMES.values())  # something may be under several licences

    def confirmed_chance(number: int, family: str) -> Column:
        """The family's chance, if the sentence confirms it; else null."""
        says = F.regexp_like(words, F.lit(rf"{_SAID}(({others})( v?[0-9]+| version)* (or|and) (the )?)*({NAMES[family]})\b"))
        for notice in shingled:
            if notice["family"] == family:
                shingles = sorted({*notice["shingles"]})
                says |= F.size(F.array_intersect("shingles", F.lit(shingles))) >= MIN_OVERLAP * len(shingles)
        chance = F.col("chances")[number + 1]
        return F.when((chance >= LEAST_CHANCE) & says, F.struct(F.lit(family).alias("family"), chance.alias("probability")))

    named = (model.stages.transform(likely).withColumn("chances", chances).where(1 - F.col("chances")[0] >= model.needed)
             .select("doc", "number", F.explode(F.array_compact(F.array(
                 *(confirmed_chance(k, family) for k, family in enumerate(FAMILIES))))).alias("found")))
    confirmed = named.groupBy("doc").agg(F.array_sort(F.collect_set(F.struct(
        F.col("number").alias("sentence"), "found.family", "found.probability"))).alias("notices"))
    none = F.array().cast(confirmed.schema["notices"].dataType)
    return (rows.select("doc").distinct().join(confirmed.withColumnRenamed("doc", "_doc"),
                                               F.col("doc").eqNullSafe(F.col("_doc")), "left")
            .select(F.col("doc").alias("doc_id"), F.coalesce("notices", none).alias("notices"))
            .select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("licences"), "notices"))
