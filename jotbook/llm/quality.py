"""Quality rules for texts, kept in a ledger of bits.

Every rule is judged once: the ledger holds what was measured of each text and one
bit per failed rule. Policies are applied to the ledger afterwards, so a new
version of a policy, or the question what a single rule removes, costs no second
look at the texts. All of it is built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jotbook.session import materialize

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
MARKS = r"[!-@\[-`{-~]"  # digits and marks of ASCII
MEASURES = ["n_words", "word_chars", "n_symbols", "n_marks", "n_lines", "n_dup_lines", "n_repeat_words"]
WINDOW = 8  # words that count as repeated when found again in the same text


class Rule(NamedTuple):
    """A rule with its own bit of the ledger, for ever. ``fails`` is SQL over the measurements."""
    bit: int
    name: str
    fails: str


class Policy(NamedTuple):
    """Texts stay that fail at most ``allowed`` of the named rules."""
    version: str
    rules: tuple[str, ...]
    allowed: int = 0


RULES = [
    Rule(0, "few_words", "n_words < 20"),
    Rule(1, "repeated_words", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "many_symbols", "10 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines"),
    Rule(4, "short_words", "word_chars < 2 * n_words"),
    Rule(5, "long_words", "word_chars > 20 * n_words"),
    Rule(6, "few_letters", "2 * n_marks > word_chars"),
]
BASE = Policy("1", ("few_words", "repeated_words"))
FULL = Policy("2", tuple(rule.name for rule in RULES))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of each text's words, characters, lines and repetitions.

    ``n_repeat_words`` counts the words inside windows of ``WINDOW`` words that the
    text holds twice or more. Windows are compared by hashes of 64 bits. Each step is
    a column of its own, which later steps look up by position.
    """
    text, spaces = F.coalesce("text", F.lit("")), F.lit(SPACES)
    trimmed = F.btrim(text, spaces)
    steps = docs.withColumn("_words", F.when(trimmed != "", F.split(trimmed, f"[{SPACES}]+")).otherwise(F.array()))
    steps = steps.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint"),
        "n_marks": F.regexp_count(text, F.lit(MARKS)).cast("bigint"),
        "_lines": F.filter(F.split(text, "\n"), lambda line: F.btrim(line, spaces) != ""),
        "_hashes": F.transform("_words", lambda word: F.xxhash64(word))})
    steps = steps.withColumns({
        "n_lines": F.size("_lines").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "_windows": F.when(F.col("n_words") >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("_hashes") - WINDOW),
            lambda at: F.xxhash64(*(F.get("_hashes", at + k) for k in range(WINDOW)))))})
    # Most texts repeat nothing, which a count of distinct windows shows without sorting.
    steps = steps.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))))

    def repeated(one: Column, place: Column) -> Column:
        return (one["window"].eqNullSafe(F.get("_sorted", place - 1)["window"]) |
                one["window"].eqNullSafe(F.get("_sorted", place + 1)["window"]))

    steps = steps.withColumn("_starts", F.sort_array(F.transform(F.filter("_sorted", repeated), lambda one: one["at"])))
    covered = F.transform("_starts", lambda at, place: F.least(
        F.lit(WINDOW), F.coalesce(F.get("_starts", place + 1) - at, F.lit(WINDOW))))
    return steps.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0).cast("bigint"), lambda total, words: total + words), F.lit(0)))


def ledger(docs: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id") -> DataFrame:
    """What every rule found in every text: ``key``, the measurements, and ``failed``,
    the bits of the failed rules.

    A null text counts as empty. Each row is judged by itself, so repeated rows and null
    keys stay, an empty table gives an empty ledger, and other columns do not matter.
    """
    if len({rule.bit for rule in rules}) < len(rules):
        raise ValueError("each rule needs a bit of its own")
    measured = measure(docs.select(key, "text")).select(key, *MEASURES)
    bits = [F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("bigint") for rule in rules]
    # Written once: a policy's filter on ``failed`` would otherwise repeat the measurements for every rule.
    return materialize(measured.withColumn("failed", reduce(Column.bitwiseOR, bits, F.lit(0).cast("bigint"))), "quality")


def mask(policy: Policy, rules: Sequence[Rule] = RULES) -> int:
    """The bits of a policy's rules."""
    bits = {rule.name: 1 << rule.bit for rule in rules}
    return sum(bits[name] for name in set(policy.rules))


def passes(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a row of the ledger stays under a policy."""
    return F.bit_count(F.col("failed").bitwiseAND(F.lit(mask(policy, rules)))) <= policy.allowed


def ablations(judged: DataFrame, policies: Sequence[Policy], rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule of each policy does: ``version``, ``rule``, the numbers of texts that
    fail it (``n_failed``) and that would stay without it (``n_alone``).

    Texts are counted by their bits first, so what is compared with the policies has one
    row per combination of bits that occurs, however many texts there are. An empty ledger
    gives no rows.
    """
    combined = judged.groupBy("failed").count()
    asked = [F.struct(F.lit(policy.version).alias("version"), F.lit(rule.name).alias("rule"),
                      F.lit(1 << rule.bit).cast("bigint").alias("bit"), F.lit(mask(policy, rules)).alias("mask"),
                      F.lit(policy.allowed).alias("allowed"))
             for policy in policies for rule in rules if rule.name in policy.rules]
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    alone = fails & (F.bit_count(F.col("failed").bitwiseAND(F.col("mask"))) == F.col("allowed") + 1)

    def texts(which: Column) -> Column:
        return F.sum(F.when(which, F.col("count")).otherwise(0)).cast("bigint")

    return (combined.select("failed", "count", F.inline(F.array(*asked))).groupBy("version", "rule")
            .agg(texts(fails).alias("n_failed"), texts(alone).alias("n_alone")))
