"""Secret scans of versioned files with a ledger of what was scanned.

Contents are addressed by their digest, so a text that many paths or versions
share is scanned once. The ledger keeps, for every content and rule version,
the places where the rule matched; a later scan looks only at contents and
rule versions that it lacks. Findings are joined back to all paths.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jotbook.session import materialize

LEDGER = "blob string, rule string, version int, spans array<struct<start:bigint,stop:bigint>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a match of ``pattern`` whose ``group`` has ``least``
    characters or more. A changed rule needs a new version."""
    name: str
    pattern: str
    version: int = 1
    group: int = 0
    least: int = 0


# Assigned credentials, cloud access keys and long hexadecimal strings.
BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
]
# Formats that name themselves: key blocks, web tokens, and tokens of code hosts and chat services.
MORE_RULES = [
    Rule("key_block", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("host_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
]


def spans(text: Column, rule: Rule) -> Column:
    """Where the rule matches, leftmost and non-overlapping, in code points.

    The text between the matches and the matches themselves, laid end to end,
    give the positions.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    sizes = F.zip_with(F.zip_with(F.split(text, rule.pattern, -1), matches,
                                  lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"))),
                       F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)),
                       lambda place, group: F.struct(place["gap"].alias("gap"), place["size"].alias("size"),
                                                     (F.length(group) >= rule.least).alias("holds")))
    none = F.array().cast("array<struct<start:bigint,stop:bigint>>")

    def step(so_far: Column, place: Column) -> Column:
        start = so_far["at"] + place["gap"]
        stop = start + F.coalesce(place["size"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct(stop.alias("at"), F.when(place["holds"], F.concat(so_far["found"], span))
                        .otherwise(so_far["found"]).alias("found"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("found"))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), F.aggregate(sizes, start, step, lambda end: end["found"])) \
        .otherwise(none)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows; none if nothing was written yet."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan(versions: DataFrame, rules: list[Rule], ledger: str, path_col: str = "path",
         text_col: str = "text") -> DataFrame:
    """Scan contents that the ledger lacks, add them to it, and return all findings.

    ``versions`` has a row for each version of a file. Returns a row for each of
    them: ``path``, ``blob`` (digest of the content) and ``findings``, an array
    of (``start``, ``rule``'s place in ``rules``, ``stop``) in that order. Null
    texts count as empty. Repeated rows give repeated results. Only the given
    versions of the rules count.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    files = versions.select(F.col(path_col).alias("path"), text.alias("text"), F.sha2(text, 256).alias("blob"))
    blobs = materialize(files.select("path", "blob"), "file-versions")
    wanted = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version")) for r in rules))
    done = read_ledger(spark, ledger).groupBy("blob").agg(
        F.collect_set(F.struct("rule", "version")).alias("done"))
    # One path stands for each content that some rule has not seen.
    unseen = (blobs.groupBy("blob").agg(F.min(F.struct("path")).alias("first")).join(done, "blob", "left")
              .withColumn("due", F.array_except(wanted, F.coalesce("done", F.array().cast(
                  "array<struct<rule:string,version:int>>"))))
              .where(F.size("due") > 0).select("blob", F.col("first.path").alias("path"), "due"))
    here = files.join(materialize(unseen, "unseen").withColumnRenamed("path", "_path").withColumnRenamed("blob", "_blob"),
                      F.col("path").eqNullSafe(F.col("_path")) & (F.col("blob") == F.col("_blob")))
    results = [F.when(F.array_contains("due", F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"))),
                      F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"),
                               spans(F.col("text"), r).alias("spans"))) for r in rules]
    (here.select("blob", F.explode(F.array_compact(F.array(*results))).alias("result")).select("blob", "result.*")
     .write.mode("append").parquet(ledger))

    place = F.array_position(F.array(*(F.lit(r.name) for r in rules)), F.col("rule")).cast("int") - 1
    found = (read_ledger(spark, ledger).where(F.size("spans") > 0)
             .where(F.array_contains(wanted, F.struct("rule", "version")))
             .select("blob", F.explode("spans").alias("span"), place.alias("rule"))
             .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct(
                 F.col("span.start").alias("start"), "rule", F.col("span.stop").alias("stop")))).alias("findings")))
    # Written, so that a content that very many paths share can be split in the join below.
    found = materialize(found, "findings")
    none = F.array().cast(found.schema["findings"].dataType)
    return blobs.join(found, "blob", "left").select("path", "blob", F.coalesce("findings", none).alias("findings"))
