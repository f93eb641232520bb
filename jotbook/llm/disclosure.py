"""Personal data: patterns, and terms that give them away.

E-mail and IP addresses, card and phone numbers are found by pattern. Each
value found is an entity to protect. A word that keeps turning up in documents
with one entity tells who is meant even when the entity itself is gone, so the
corpus is asked how much it tells: with p the share of documents,

    disclosure(term, entity) = log(p(entity | term) / p(entity)) / -log p(entity)

is the share of the entity's information that the term carries; 1 means that
the entity is always where the term is. Terms over a threshold are hidden in the
documents that hold the entity: numbers are rounded to their order of
magnitude, other words removed. Pairs count only if enough documents hold them
that are no near copies of each other, since in copies of one text every word
would tell.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from jotbook.llm.simhash import near_duplicates
from jotbook.session import materialize

KINDS = ("email", "ip", "card", "phone", "term")
MIN_DISCLOSURE, MIN_SURROUNDINGS = 0.9, 3
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The looks behind keep a long row of digits from being tried at each of them.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"\w+")
_COUNTED_AT_ONCE = 100_000


def luhn(digits: str) -> bool:
    """Whether the check digit at the end fits."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from each ``@``: the longest run of
    allowed characters before it that no earlier address has taken."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind (its place in ``KINDS``), start and end of personal data, by kind and start."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(_octet(part) for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def _octet(part: str) -> bool:
    return len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255


def _entity(kind: int, value: str) -> str:
    return f"{KINDS[kind]}:{value.lower() if kind == 0 else re.sub('[^0-9.]' if kind == 1 else '[^0-9]', '', value)}"


def _free_words(text: str, spans: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """The words that no span touches."""
    taken, k = sorted((start, end) for _, start, end in spans), 0
    for m in _TERM.finditer(text):
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        if not (k < len(taken) and taken[k][0] < m.end()):
            yield m


def _mentions(batches):
    """For each document with entities: these, and its other words in order."""
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            if spans := personal_spans(text or ""):
                rows.append({"doc_id": doc, "entities": sorted({_entity(k, text[a:b]) for k, a, b in spans}),
                             "words": " ".join(m[0].lower() for m in _free_words(text, spans))})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("doc_id", pa.int64()), ("entities", pa.list_(pa.string())), ("words", pa.string())]))


def _document_counts(batches):
    """In how many documents each word occurs, summed up before anything is sent."""
    def rows():
        return pa.RecordBatch.from_pydict({"term": list(counts), "n": list(counts.values())},
                                          schema=pa.schema([("term", pa.string()), ("n", pa.int64())]))

    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"].to_pylist():
            counts.update({word.lower() for word in set(_TERM.findall(text or ""))})
            if len(counts) >= _COUNTED_AT_ONCE:
                yield rows()
                counts.clear()
    yield rows()


def telling_terms(docs: DataFrame, mentions: DataFrame, least: float = MIN_DISCLOSURE,
                  surroundings: int = MIN_SURROUNDINGS) -> DataFrame:
    """Pairs ``entity``, ``term`` whose disclosure is ``least`` or more, over all documents.

    With n documents of which k hold the entity, that takes a term in at most
    k ** least * n ** (1 - least) of them, so more frequent terms are left out
    before terms and entities are paired.
    """
    total = docs.count()
    held = mentions.select("row", F.explode("entities").alias("entity"))
    entities = held.groupBy("entity").agg(F.count(F.lit(1)).alias("k")).where(
        (F.col("k") >= surroundings) & (F.col("k") < total))
    held = materialize(held.join(entities, "entity"), "frequent-entities")
    holders = materialize(mentions.select("row", "words").join(held, "row", "left_semi"), "holders")
    groups = near_duplicates(holders, "row", "words").select(F.col("doc_id").alias("row"),
                                                             F.col("component_id").alias("copy_of"))
    held = materialize(held.join(groups, "row"), "entities-of-groups")
    apart = held.groupBy("entity").agg(F.count_distinct("copy_of").alias("kinds")).where(F.col("kinds") >= surroundings)
    most = F.pow("k", F.lit(least)) * F.pow(F.lit(float(total)), F.lit(1 - least)) * (1 + 1e-9)
    held = materialize(held.join(apart, "entity", "left_semi").withColumn("most", most), "entities-apart")

    # An empty text has one empty word, which no document counts.
    terms = (holders.join(held.groupBy("row").agg(F.max("most").alias("limit")), "row")
             .select("row", "limit", F.explode(F.array_distinct(F.split("words", " "))).alias("term")))
    # What too few or too many of the holders have is no candidate, however many other documents have it.
    wanted = materialize(terms.groupBy("term").agg(F.count(F.lit(1)).alias("held"), F.max("limit").alias("limit"))
                         .where((F.col("held") >= surroundings) & (F.col("held") <= F.col("limit"))).select("term"),
                         "candidate-terms")
    counts = (docs.select("text").mapInArrow(_document_counts, "term string, n bigint")
              .groupBy("term").agg(F.sum("n").alias("n")).join(wanted, "term"))
    rare = materialize(terms.join(counts, "term").where("n <= limit").select("row", "term", "n"), "rare-terms")
    pairs = (rare.join(held, "row").where("n <= most").groupBy("entity", "term", "n", "k", "most")
             .agg(F.count(F.lit(1)).alias("together"), F.count_distinct("copy_of").alias("kinds")))
    # The disclosure is high enough if together / n >= (k / total) ** (1 - least), which is k / most.
    return pairs.where((F.col("kinds") >= surroundings) & (F.col("together") * F.col("most") >= F.col("k") * F.col("n"))
                       ).select("entity", "term")


def _hidden(term: str) -> str:
    """A number's order of magnitude; nothing is left of other words."""
    return term[0] + "0" * (len(term) - 1) if term.isdecimal() and len(term) > 1 else "[removed]"


def _clean(text: str, terms: list[str]) -> tuple[list[tuple[int, int, int]], str]:
    """All spans by kind and start, and the text without what they hold."""
    spans = personal_spans(text)
    if terms:
        hide = set(terms)
        spans = spans + [(4, *m.span()) for m in _free_words(text, spans) if m[0].lower() in hide]
    parts, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if end > at:  # spans of different kinds may overlap
            parts += [text[at:start], _hidden(text[start:end]) if kind == 4 else f"[{KINDS[kind]}]"]
            at = end
    return spans, "".join([*parts, text[at:]])


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = MIN_DISCLOSURE,
             surroundings: int = MIN_SURROUNDINGS) -> DataFrame:
    """``docs`` with personal data taken out of the text, and with ``spans``, an
    array of (``kind``, ``start``, ``stop``) in code points of the given text, by
    kind as in ``KINDS`` and start. A column called ``spans`` is replaced.

    A null text has no spans and stays null. Repeated rows give repeated results;
    rows without an id are cleaned of patterns only.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "spans"))).alias("rest"))
    mentions = materialize(rows.select("doc_id", "text").mapInArrow(
        _mentions, "doc_id bigint, entities array<string>, words string")
        .withColumn("row", F.monotonically_increasing_id()), "mentions")
    telling = materialize(telling_terms(rows, mentions, least, surroundings), "telling-terms")
    to_hide = materialize(mentions.select("doc_id", F.explode("entities").alias("entity")).distinct()
                          .join(telling, "entity").groupBy("doc_id").agg(F.collect_set("term").alias("terms")), "terms-to-hide")

    def clean(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = [_clean(text or "", terms or []) for text, terms in zip(texts, batch["terms"].to_pylist())]
            spans = pa.array([[{"kind": KINDS[k], "start": a, "stop": b} for k, a, b in spans] for spans, _ in found],
                             pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])))
            cleaned = pa.array([None if known is None else text for known, (_, text) in zip(texts, found)], pa.string())
            yield pa.RecordBatch.from_arrays([batch["rest"], cleaned, spans], ["rest", "text", "spans"])

    spans = ArrayType(StructType().add("kind", "string").add("start", "integer").add("stop", "integer"))
    cleaned = rows.join(to_hide, "doc_id", "left").select("rest", "text", "terms").mapInArrow(
        clean, StructType([rows.schema["rest"]]).add("text", "string").add("spans", spans))
    return cleaned.select(*(F.col("text").alias(c) if c == text_col else F.col("rest")[c].alias(c)
                            for c in docs.columns if c != "spans"), "spans")
