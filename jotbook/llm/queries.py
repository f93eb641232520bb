"""The operators applied to whole tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jotbook.llm import (bpe, decontaminate, disclosure, language, licences, quality, secret_ledger, simhash,
                         token_alignment, url_rules, vectors, web_archive)
from jotbook.llm.shared import read
from jotbook.session import scratch_path

RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Hosts and paths that a site list blocks or allows.
SITE_RULES = [url_rules.Rule("block", "net", "/"), url_rules.Rule("allow", "example.net", "/en/"),
              url_rules.Rule("block", "example.com", "/de/"), url_rules.Rule("allow", "org", "/fr/")]


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def _span_columns(found: DataFrame, base: list[str]) -> DataFrame:
    """Counts of each base kind, a digest of the base spans, and all spans as text."""
    def of(kinds: list[str]) -> Column:
        return F.filter("spans", lambda x: x["kind"].isin(kinds))

    return found.select("doc_id", *(F.size(of([kind])).cast("bigint").alias(f"n_{kind}") for kind in base),
                        F.sha2(_joined(of(base)), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return decontaminate.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data or terms that give it away."""
    return _span_columns(disclosure.sanitise(read(spark, folder, "documents")), ["email", "ip", "card", "phone"])


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence families that every document's paragraphs name."""
    docs = read(spark, folder, "documents")
    return licences.find_licences(docs, licences.train(docs))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to block or allow every page, by the site list and what is mined from it."""
    return url_rules.judge(read(spark, folder, "pages"), SITE_RULES)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, by a first scan with an empty ledger."""
    rules = [*secret_ledger.BASE_RULES, *secret_ledger.MORE_RULES]
    found = secret_ledger.scan(read(spark, folder, "documents"), rules, scratch_path(spark, "secret-ledger"), "doc_id")
    kind = F.array(*(F.lit(rule.name) for rule in rules))
    spans = F.transform("findings", lambda x: F.struct(kind[x["rule"]].alias("kind"), x["start"], x["stop"]))
    return _span_columns(found.select(F.col("path").alias("doc_id"), spans.alias("spans")), ["assign", "access", "hex"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters
    of them; ``held_out`` marks the others."""
    docs = read(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = language.fit(docs.where(~held_out))
    return (language.identify(docs, model).withColumn("held_out", held_out)
            .select("doc_id", "held_out", "lang_pred", "score", "entropy", "rejected"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal embeddings of every vector."""
    return vectors.near_vectors(read(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What is read back of every page after all are written to web archives."""
    archives = web_archive.write_archives(read(spark, folder, "pages"), scratch_path(spark, "web-archives"))
    return (web_archive.read_archives(archives, with_payload=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to.

    ``tokenizers`` is the folder of the rank file (default: $TOKENIZER_DIR).
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)
    tokens = bpe.decode(bpe.encode(read(spark, folder, "documents"), ranks), ranks)
    return tokens.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                         F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer meet in every document.

    ``tokenizers`` is the folder of their files (default: $TOKENIZER_DIR).
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return (token_alignment.align_tokens(read(spark, folder, "documents"), os.path.join(tokenizers, BYTE_LEVEL),
                                         os.path.join(tokenizers, PIECES))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What was measured of every document, and whether it passes the quality rules:
    the first two of them (``base_failed``), and all of them (``kept``)."""
    judged = quality.ledger(read(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality.passes(quality.BASE)).alias("base_failed"), quality.passes(quality.FULL).alias("kept"),
                         "failed")
