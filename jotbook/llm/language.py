"""Language identification with interpolated Kneser-Ney character models.

For each language, a model gives the probability of a character after the
``order - 1`` before it, interpolated with shorter histories by Kneser-Ney
smoothing: lower orders count in how many different contexts a sequence
occurs, not how often. The models of all languages share one vocabulary, kept
as sorted arrays of 64-bit hashes with one row of log probabilities each, so a
text is scored in all languages by one binary search per character. The
language with the lowest cross-entropy per character wins; a text whose
cross-entropy is far above what its language shows on labelled texts is
rejected.

Texts are reduced to lower-case letters with single blanks between words.

Fitting uses a sample of about ``per_language`` labelled texts of each
language, so the model's size does not grow with the corpus. Sequences are
counted on the executors; only the distinct ones of the sample reach the
driver. Labels must name languages, thousands at most.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jotbook.session import materialize

ORDER = 4
PER_LANGUAGE = 5000
UNDETERMINED = "und"
# Share of clean labelled texts that may look foreign to their own language, and
# how much farther out than those a text must lie to be rejected.
TAIL, SLACK = 0.999, 2.0
EVIDENCE_CHARS = 1000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLANK = 32
_WINDOWS_AT_ONCE = 1 << 17
_LETTER = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def letters(text: str) -> np.ndarray:
    """Code points of the text in lower case, each run of non-letters as one
    blank, with one blank at either end; empty if the text has no letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _LETTER[codes]
    if not letter.any():
        return np.empty(0, np.uint32)
    codes = np.concatenate([[_BLANK], np.where(letter, codes, _BLANK), [_BLANK]]).astype(np.uint32)
    blank = codes == _BLANK
    return codes[~(blank & np.r_[False, blank[:-1]])]


def _window_hashes(codes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` code points from each position on."""
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = (total + codes[at + k].astype(np.uint64) + np.uint64(1)) * _MULTIPLIER
    return total


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    """The same hash for rows of code points."""
    n, size = rows.shape
    return _window_hashes(np.ascontiguousarray(rows).ravel(), np.arange(n) * size, size)


def _ragged(texts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The letters of many texts in a row, and where each text begins. A text of
    n letters and blanks is preceded by blanks, so that it has n - 1 windows."""
    pad = np.full(order - 2, _BLANK, np.uint32)
    parts = [letters(x or "") for x in texts]
    parts = [np.concatenate([pad, x]) if len(x) else x for x in parts]
    return np.concatenate([*parts, np.empty(0, np.uint32)]), np.cumsum([0, *map(len, parts)])


def _count(batches, order: int):
    """Distinct character sequences of each language with their counts, per batch."""
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        texts = np.array(batch["text"].to_pylist(), object)
        for lang in set(langs):
            codes, starts = _ragged(texts[langs == lang], order)
            # Where a window does not reach into the next text.
            where = np.flatnonzero(np.repeat(starts[1:], np.diff(starts)) - np.arange(len(codes)) >= order)
            _, first, counts = np.unique(_window_hashes(codes, where, order), return_index=True, return_counts=True)
            grams = codes[where[first][:, None] + np.arange(order)]
            text = grams.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * len(counts), "gram": [text[i:i + order] for i in range(0, len(text), order)],
                "n": counts.astype(np.int64)})


@dataclass
class Order:
    """Sequences of one length: sorted hashes and, for each language, the log
    probability of the last character after the others."""
    grams: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_rest: np.ndarray  # of a context: what it leaves to the shorter history


@dataclass
class LanguageModel:
    languages: list[str]
    orders: list[Order]  # of length 1, 2, ...
    log_unseen: float  # of a character that no text had, before smoothing
    usual: np.ndarray | None = None  # by language: mean cross-entropy, spread for one character
    limit: float = np.inf

    def score(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """Characters scored of each text, and its log probability in each language."""
        order = len(self.orders) or ORDER
        codes, starts = _ragged(texts, order)
        chars = np.maximum(np.diff(starts) - order + 1, 0)
        total = np.zeros((len(chars), len(self.languages)))
        of_text = np.repeat(np.arange(len(chars)), chars)
        at = np.repeat(starts[:-1] - np.cumsum(chars) + chars, chars) + np.arange(len(of_text))
        for part in range(0, len(at), _WINDOWS_AT_ONCE):
            chosen = slice(part, part + _WINDOWS_AT_ONCE)
            log_p = self._log_p(codes, at[chosen])
            low, high = of_text[chosen][[0, -1]]
            for lang in range(len(self.languages)):
                total[low:high + 1, lang] += np.bincount(of_text[chosen] - low, log_p[:, lang], high - low + 1)
        return chars, total

    def _log_p(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log probability, in each language, of the last character of the windows at ``at``."""
        order = len(self.orders)
        log_p = np.zeros((len(at), len(self.languages)))
        open_ = np.arange(len(at))
        for size in range(order, 0, -1):
            known, start = self.orders[size - 1], at[open_] + order - size
            found, hit = _find(known.grams, _window_hashes(codes, start, size))
            log_p[open_[hit]] += known.log_p[found[hit]]
            open_, start = open_[~hit], start[~hit]
            if not len(open_):
                break
            found, hit = _find(known.contexts, _window_hashes(codes, start, size - 1))
            log_p[open_[hit]] += known.log_rest[found[hit]]
            if size == 1:  # a character that no text had
                log_p[open_] += self.log_unseen
        return log_p

    def predict(self, texts) -> dict[str, np.ndarray]:
        """Language, probability among the languages, cross-entropy, and whether
        the text is unlike its language, for each text."""
        texts = list(texts)
        chars, log_p = self.score(texts)
        some = (chars > 0) & bool(self.languages)
        if not self.languages:
            log_p = np.zeros((len(texts), 1))
        best = log_p.argmax(axis=1)
        entropy = -log_p[np.arange(len(best)), best] / np.maximum(chars, 1)
        odds = np.exp(log_p - log_p.max(axis=1, keepdims=True)).sum(axis=1)
        lang = np.array([*self.languages, UNDETERMINED], object)[np.where(some, best, len(self.languages))]
        far = np.zeros(len(best))
        if self.usual is not None and self.languages:
            mean, spread = self.usual[best].T
            far = (entropy - mean) * _certainty(chars) / spread
        return {"lang": lang, "score": np.where(some, 1 / odds, 0.0), "entropy": entropy,
                "rejected": ~some | (far > self.limit)}


def _certainty(chars):
    """How steady the cross-entropy of a text is. Texts differ in themselves, so
    beyond a length more characters do not make it steadier."""
    return np.sqrt(np.clip(chars, 1, EVIDENCE_CHARS))


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(known):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    found = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return found, known[found] == wanted


def smooth(grams: np.ndarray, lang: np.ndarray, counts: np.ndarray, languages: list[str]) -> LanguageModel:
    """Kneser-Ney models from sequences (rows of code points), their language's
    number and their counts."""
    order, n_lang = grams.shape[1], len(languages)
    _, first, row = np.unique(_row_hashes(grams), return_index=True, return_inverse=True)
    table = np.zeros((len(first), n_lang))
    np.add.at(table, (row, lang), counts)
    levels = [(grams[first], table)]
    while levels[0][0].shape[1] > 1:
        longer, seen = levels[0]
        _, first, row = np.unique(_row_hashes(longer[:, 1:]), return_index=True, return_inverse=True)
        table = np.zeros((len(first), n_lang))
        np.add.at(table, row, seen > 0)  # in how many contexts, not how often
        levels.insert(0, (longer[first][:, 1:], table))
    log_unseen = -np.log(len(levels[0][0]) + 1)
    below, orders = None, []
    for codes, table in levels:
        keys = _row_hashes(codes)
        contexts, context = np.unique(_row_hashes(codes[:, :-1]), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), n_lang))
        np.add.at(total, context, table)
        np.add.at(kinds, context, table > 0)
        once, twice = (table == 1).sum(axis=0), (table == 2).sum(axis=0)
        discount = np.where(once * twice > 0, once / np.maximum(once + 2 * twice, 1), 0.5)
        rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        if below is None:
            shorter = np.full(table.shape, np.exp(log_unseen))
        else:
            shorter = below[1][np.searchsorted(below[0], _row_hashes(codes[:, 1:]))]
        p = np.maximum(table - discount, 0) / np.maximum(total[context], 1) + rest[context] * shorter
        by_hash = np.argsort(keys)
        below = keys[by_hash], p[by_hash]
        orders.append(Order(keys[by_hash], np.log(p[by_hash]), contexts, np.log(rest)))
    return LanguageModel(languages, orders, log_unseen)


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        order: int = ORDER, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit the models on labelled texts; rows without a label or text are passed over.

    A hash of the id chooses the sample (all rows of a language with fewer than
    ``per_language``); every tenth chosen text is set aside to learn how far
    clean texts stray from the usual cross-entropy of their language.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string")
                           .alias("lang")).where("lang is not null and text is not null")
    share = materialize(rows.groupBy("lang").agg((F.lit(per_language) / F.count(F.lit(1))).alias("share")), "languages")
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    sample = materialize(rows.join(share, "lang").where(draw < F.col("share"))
                         .select("lang", "text", (F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(10)) == 0).alias("aside")),
                         "language-sample")
    counts = (sample.where("not aside").select("lang", "text")
              .mapInArrow(lambda batches: _count(batches, order), "lang string, gram string, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    if not languages:
        return LanguageModel([], [], 0.0)
    codes = np.frombuffer("".join(counts["gram"]).encode("utf-32-le", "surrogatepass"), np.uint32)
    model = smooth(codes.reshape(-1, order), np.searchsorted(languages, counts["lang"]), counts["n"].to_numpy(),
                   languages)
    return _calibrate(model, sample.where("aside"))


def _calibrate(model: LanguageModel, aside: DataFrame) -> LanguageModel:
    """Learn from texts set aside what cross-entropy is usual in each language."""
    shared = aside.sparkSession.sparkContext.broadcast(model)

    def measure(batches):
        for batch in batches:
            model = shared.value
            chars, log_p = model.score(batch["text"].to_pylist())
            number = {lang: k for k, lang in enumerate(model.languages)}
            own = np.array([number.get(lang, -1) for lang in batch["lang"].to_pylist()], int)
            known = (chars > 0) & (own >= 0)
            yield pa.RecordBatch.from_pydict({
                "own": own[known], "chars": chars[known],
                "entropy": -log_p[np.arange(len(own))[known], own[known]] / chars[known]})

    seen = aside.select("lang", "text").mapInArrow(measure, "own bigint, chars bigint, entropy double").toPandas()
    usual = np.tile([seen["entropy"].mean(), 1.0] if len(seen) else [0.0, np.inf], (len(model.languages), 1))
    far = []
    for own, texts in seen.groupby("own"):
        mean = np.average(texts["entropy"], weights=texts["chars"])
        off = (texts["entropy"] - mean) * _certainty(texts["chars"])
        usual[own] = mean, max(np.sqrt((off ** 2).mean()), 0.1)
        far.extend(off / usual[own][1])
    model.usual = usual
    model.limit = SLACK * max(np.quantile(far, TAIL), 3.0) if far else np.inf
    return model


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text, from the text alone.

    Returns one row per row of ``docs``: ``doc_id``, ``lang_pred``, ``score``
    (the probability of that language among the learned ones), ``entropy`` (nats
    per character) and ``rejected``. A text that is null or has no letter is
    ``und`` with score 0 and rejected; so is every text if nothing was learned.
    Of equally likely languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            found = shared.value.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(found[c]) for c in ("lang", "score", "entropy", "rejected"))],
                ["doc_id", "lang_pred", "score", "entropy", "rejected"])

    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, entropy double, rejected boolean")


def known_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that ``identify`` rejects; rows without an id stay."""
    foreign = materialize(identify(docs, model, id_col, text_col).where("rejected")
                          .select(F.col("doc_id").alias(id_col)).distinct(), "unknown-languages")
    return docs.join(foreign, id_col, "left_anti")
