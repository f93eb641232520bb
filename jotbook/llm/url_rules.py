"""URL filtering by curated rules and by association rules mined from them.

Curated rules name a host and a path; the longest that fits a URL decides. The
URLs that they decide are labelled examples: FP-growth finds the combinations
of a host, a path segment and a query field that go with a label, and those with enough support and
confidence decide the URLs that no curated rule fits. An inverted index finds
the mined rules of a URL: each rule is filed under its rarest token and checked
in full when a URL has that token.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jotbook.session import materialize

MIN_SUPPORT, MIN_CONFIDENCE = 0.01, 0.8
# A mined rule holds at most one token of each kind: the end of a host, a path segment with
# its place, the name of a query field. So a URL of many tokens has few combinations.
KINDS = ("host", "path", "field")
_VERDICT = "verdict="
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""
    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = [F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2)]
    return F.translate(part[0], _UPPER, _LOWER), part[1]


def curated_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct (``rule``, ``verdict``), or null.

    The rules become part of the expression, so there should be hundreds at most.
    """
    def ranked(rule: Rule) -> Column:
        name = rule.host + rule.path
        fits = (F.concat(F.lit("."), host).endswith(f".{rule.host}")) & path.startswith(rule.path)
        return F.when(fits, F.struct(F.lit(len(name)).alias("length"), F.lit(name).alias("rule"),
                                     F.lit(rule.verdict).alias("verdict")))

    best = F.array_max(F.array(*map(ranked, rules)))
    return F.when(best.isNotNull(), F.struct(best["rule"].alias("rule"), best["verdict"].alias("verdict")))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """What mining combines: the host's endings, path segments with their place and
    names of query fields; digits are all alike."""
    plain = F.regexp_replace(F.lower(path), r"[0-9]+", "0")
    endings = F.transform(F.sequence(F.lit(1), F.size(F.split(host, r"\."))),
                          lambda k: F.concat(F.lit("host="), F.call_function("substring_index", host, F.lit("."), -k)))
    segments = F.transform(F.filter(F.split(plain, "/"), lambda x: x != ""),
                           lambda x, k: F.concat(F.lit("path"), k.cast("string"), F.lit("="), x))
    fields = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#?]+)"), 1),
                         lambda x: F.concat(F.lit("field="), x))
    return F.array_sort(F.array_distinct(F.concat(endings, segments, F.coalesce(fields, F.array()))))


def mine(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Mined rules of labelled ``tokens`` and ``verdict``: ``antecedent``,
    ``verdict``, ``confidence`` and ``support``. A rule stays only if no more
    general rule for the same verdict is as confident.

    Every choice of one common token or none (``host=*``) of each kind is a basket of its own.
    A combination with its blanks then occurs once for each URL that has it, and
    baskets stay short, however many tokens a URL has.
    """
    n_urls = labelled.count()
    # No rule holds a token with less support, and few tokens have that much.
    common = [row.token for row in labelled.select(F.explode(F.array_distinct("tokens")).alias("token"))
              .groupBy("token").count().where(F.col("count") >= min_support * n_urls).collect()]

    def choices(kind: str) -> Column:
        known = F.array(*(F.lit(token) for token in common if token.startswith(kind))).cast("array<string>")
        return F.explode(F.concat(F.array_intersect("tokens", known), F.array(F.lit(f"{kind}=*"))))

    baskets = labelled
    for kind in KINDS:
        baskets = baskets.withColumn(kind, choices(kind))
    baskets = materialize(baskets.select(F.array(*KINDS, F.concat(F.lit(_VERDICT), "verdict")).alias("items")), "baskets")
    n_baskets = max(1, baskets.count())
    model = FPGrowth(minSupport=min_support * n_urls / n_baskets, minConfidence=min_confidence).fit(baskets)
    blanks = F.array(*(F.lit(f"{kind}=*") for kind in KINDS))
    rules = (model.associationRules
             .where((F.size("antecedent") == len(KINDS)) & F.col("consequent")[0].startswith(_VERDICT))
             .select(F.array_sort(F.array_except("antecedent", blanks)).alias("antecedent"),
                     F.substring(F.col("consequent")[0], len(_VERDICT) + 1, 1 << 20).alias("verdict"), "confidence",
                     (F.col("support") * n_baskets / max(1, n_urls)).alias("support")).where(F.size("antecedent") > 0))
    found = materialize(rules, "mined-rules")
    wider = found.select(F.col("antecedent").alias("_fewer"), F.col("verdict").alias("_verdict"),
                         F.col("confidence").alias("_confidence"), F.explode("antecedent").alias("_token"))
    narrow = found.withColumn("_token", F.explode("antecedent"))
    idle = (narrow.join(wider, (narrow["_token"] == wider["_token"]) & (F.col("verdict") == F.col("_verdict"))
                        & (F.size("_fewer") < F.size("antecedent")) & (F.col("_confidence") >= F.col("confidence"))
                        & (F.size(F.array_except("_fewer", "antecedent")) == 0))
            .select("antecedent", "verdict").distinct())
    return found.join(idle, ["antecedent", "verdict"], "left_anti")


def match(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the most confident mined rule for each distinct set of
    ``tokens`` that some rule fits; ties go to more support, then longer rules."""
    common = rules.select(F.explode("antecedent").alias("token")).groupBy("token").count()
    filed = (rules.withColumn("token", F.explode("antecedent")).join(common, "token")
             .groupBy("antecedent", "verdict", "confidence", "support")
             .agg(F.min_by("token", F.struct("count", "token")).alias("token")))
    filed = materialize(filed, "rule-index")
    rank = F.struct("confidence", "support", F.size("antecedent"), "antecedent", "verdict")
    return (token_sets.withColumn("token", F.explode("tokens")).join(filed, "token")
            .where(F.size(F.array_except("antecedent", "tokens")) == 0)
            .groupBy("tokens").agg(F.max_by("verdict", rank).alias("mined")))


def judge(urls: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
          otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every URL.

    ``rule`` is the curated rule that decides, else null; then a mined rule
    decides, and ``otherwise`` where none fits. Null URLs and those without
    ``://`` have an empty host and path. Repeated rows give repeated results.
    """
    host, path = url_parts(F.col("url"))
    told = (urls.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))
            .withColumns({"host": host, "path": path})
            .withColumn("best", curated_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"),
                    url_tokens(F.coalesce("url", F.lit("")), F.col("host"), F.col("path")).alias("tokens")))
    told = materialize(told, "urls")
    # Written, so that a very common set of tokens can be split in the join below.
    mined = materialize(match(told.where("rule is null").select("tokens").distinct(), mine(told.where("rule is not null"))),
                        "mined-verdicts")
    return (told.join(mined, "tokens", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "mined", F.lit(otherwise)).alias("verdict")))
