"""Benchmark decontamination: find test items inside training documents.

The test items form an inverted index with BM25 weights. Every document is cut
into overlapping passages, and each passage is a query: block-max WAND returns
all items whose score reaches a threshold, skipping items that cannot. Weights
are divided by the score that an item gets from its own text, so one threshold
(a share of the full score) suits items of all lengths. Candidates are then
verified: the document must hold both the item's question and its answer, each
with its words in order, though a few of them may be changed, added or missing.

The index is sent to every task, so it is built in shards of limited size and
the documents are scanned once per shard.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jotbook.session import materialize

PASSAGE_WORDS, STEP_WORDS = 96, 32
LONGEST_UNIT = PASSAGE_WORDS - STEP_WORDS  # lies whole in some passage
MIN_SCORE = 0.6
MIN_OVERLAP = 0.8
SHARD_WORDS = 200_000
K1, B = 1.2, 0.75
BLOCK, RANGE = 32, 8
_PASSAGES_AT_ONCE = 256
_WORD = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The words of an item's last sentence are its answer, those before it the
    question; an item of one sentence is both."""
    sentences = [w for w in map(words_of, _SENTENCE_END.split(text or "")) if w]
    if len(sentences) < 2:
        return (sentences or [[]])[0], (sentences or [[]])[0]
    return [w for sentence in sentences[:-1] for w in sentence], sentences[-1]


def edits(part: list[str], words: list[str]) -> int:
    """The fewest words to change, add or leave out so that ``part`` stands in ``words`` in a row."""
    places = np.arange(len(words) + 1)
    number = {word: k for k, word in enumerate(part)}
    text = np.fromiter((number.get(word, -1) for word in words), np.int64, len(words))
    fewest = np.zeros(len(words) + 1, np.int64)  # for the part so far, ending at each place
    for word in part:
        fewest[1:] = np.minimum(fewest[:-1] + (text != number[word]), fewest[1:] + 1)
        fewest[0] += 1
        fewest = np.minimum.accumulate(fewest - places) + places
    return int(fewest.min())


def overlaps(question: list[str], answer: list[str], words: list[str]) -> tuple[float, float] | None:
    """Shares of question and answer that stand in ``words`` in order, or None if too little does.

    A fifth of the words of each part and of both together may differ. One word always may, but
    an answer or question of a single word has to be there.
    """
    parts = [question, answer]
    changed = [edits(part, words) for part in parts]
    if any(n > max((1 - MIN_OVERLAP) * len(part), len(part) > 1) for n, part in zip(changed, parts)):
        return None
    if sum(changed) > max((1 - MIN_OVERLAP) * (len(question) + len(answer)), 1 + (question is answer)):
        return None
    return 1 - changed[0] / len(question), 1 - changed[1] / len(answer)


class ItemIndex:
    """BM25 postings of test items, in blocks with their largest weight.

    Items longer than ``LONGEST_UNIT`` words are indexed as several units, so
    that each unit fits into a passage.
    """

    def __init__(self, items: list[tuple[int, str]]):
        self.parts = {item: question_and_answer(text) for item, text in items}
        self.unit_item: list[int] = []
        units = []
        for item, text in items:
            words = words_of(text)
            for start in range(0, len(words), LONGEST_UNIT):
                units.append(Counter(words[start:start + LONGEST_UNIT]))
                self.unit_item.append(item)
        mean = sum(u.total() for u in units) / max(1, len(units))
        df = Counter(word for unit in units for word in unit)
        idf = {w: math.log(1 + (len(units) - n + 0.5) / (n + 0.5)) for w, n in df.items()}
        postings = defaultdict(list)
        for number, unit in enumerate(units):
            damp = K1 * (1 - B + B * unit.total() / mean)
            weights = {w: idf[w] * n * (K1 + 1) / (n + damp) for w, n in unit.items()}
            own = sum(weights.values())
            for word, weight in weights.items():
                postings[word].append((number, weight / own))
        self.term = {word: k for k, word in enumerate(postings)}
        self.units = [[unit for unit, _ in found] for found in postings.values()]
        self.weights = [[weight for _, weight in found] for found in postings.values()]
        self.blocks = [[max(w[i:i + BLOCK]) for i in range(0, len(w), BLOCK)] for w in self.weights]
        self.largest = [max(found) for found in self.blocks]
        # Each term's largest weight in every range of units; the last row is of words that no item has.
        self.ranges = np.zeros((len(postings) + 1, -(-len(units) // RANGE)), np.float32)
        for term, found in enumerate(postings.values()):
            for unit, weight in found:
                self.ranges[term, unit // RANGE] = max(self.ranges[term, unit // RANGE], weight)

    def search(self, terms: Iterable[int], least: float) -> Iterator[tuple[int, float]]:
        """Every unit whose score for the distinct ``terms`` is at least ``least``,
        by block-max WAND."""
        open_ = sorted([self.units[t][0], t, 0] for t in terms)  # next unit, term, position
        end = len(self.unit_item)
        while open_:
            bound = 0.0
            for pivot, (unit, term, _) in enumerate(open_):
                bound += self.largest[term]
                if bound >= least:
                    break
            else:
                return
            while pivot + 1 < len(open_) and open_[pivot + 1][0] == unit:
                pivot += 1
            # How much the blocks that may hold the unit allow, and where they end.
            bound, after = 0.0, open_[pivot + 1][0] if pivot + 1 < len(open_) else end
            for cursor in open_[:pivot + 1]:
                units, at = self.units[cursor[1]], cursor[2]
                block = at // BLOCK
                while (block + 1) * BLOCK < len(units) and units[(block + 1) * BLOCK - 1] < unit:
                    block += 1
                bound += self.blocks[cursor[1]][block]
                after = min(after, units[min((block + 1) * BLOCK, len(units)) - 1] + 1
                            if units[-1] >= unit else end)
            if bound >= least:
                score = 0.0
                for cursor in open_[:pivot + 1]:
                    self._advance(cursor, unit)
                    if cursor[0] == unit:
                        score += self.weights[cursor[1]][cursor[2]]
                        self._advance(cursor, unit + 1)
                if score >= least:
                    yield unit, score
            else:
                for cursor in open_[:pivot + 1]:
                    self._advance(cursor, max(after, unit + 1))
            open_ = sorted(cursor for cursor in open_ if cursor[0] < end)

    def _advance(self, cursor: list[int], unit: int) -> None:
        units, at = self.units[cursor[1]], cursor[2]
        while at < len(units) and units[at] < unit:
            at += BLOCK if at + BLOCK < len(units) and units[at + BLOCK] < unit else 1
        cursor[0], cursor[2] = units[at] if at < len(units) else len(self.unit_item), at

    def find(self, text: str | None, least: float = MIN_SCORE) -> dict[int, tuple[float, float, float]]:
        """Items that the text holds: score, and overlap of question and answer."""
        words = words_of(text) if self.unit_item else []
        terms = np.fromiter(map(self.term.get, words, repeat(-1)), np.int32, len(words))
        found: dict[int, tuple[float, float, float]] = {}
        for start in self._promising(terms, least):
            passage = terms[start:start + PASSAGE_WORDS]
            for unit, score in self.search(np.unique(passage[passage >= 0]).tolist(), least):
                item = self.unit_item[unit]
                if item not in found or found[item][0] < score:
                    question, answer = self.parts[item]
                    reach = PASSAGE_WORDS + len(question) + len(answer)
                    near = words[max(0, start - reach):start + PASSAGE_WORDS + reach]
                    shares = overlaps(question, answer, near)
                    if shares:
                        found[item] = score, *shares
        return found

    def _promising(self, terms: np.ndarray, least: float) -> Iterator[int]:
        """Starts of the passages that some range of units can give ``least``: the
        range's largest weights of the passage's distinct terms, added up for all
        passages at once."""
        if not len(terms):
            return
        steps = PASSAGE_WORDS // STEP_WORDS
        last = max(0, -(-len(terms) // STEP_WORDS) - steps)  # the first step of the last passage
        for first in range(0, last + 1, _PASSAGES_AT_ONCE):
            count = min(_PASSAGES_AT_ONCE, last + 1 - first)
            part = terms[first * STEP_WORDS:(first + count - 1) * STEP_WORDS + PASSAGE_WORDS]
            part = np.r_[part, np.full(-len(part) % STEP_WORDS, -1, np.int32)]
            order = np.argsort(part, kind="stable")
            again = np.flatnonzero(part[order][1:] == part[order][:-1])
            before = np.full(len(part), -1)  # the step in which the same term came last
            before[order[again + 1]] = order[again] // STEP_WORDS
            same_step = before == np.arange(len(part)) // STEP_WORDS
            weights = self.ranges[part]
            weights[same_step] = 0
            weights = weights.reshape(-1, STEP_WORDS, weights.shape[1])
            since = np.arange(len(weights))[:, None] - before.reshape(-1, STEP_WORDS)
            bound = np.zeros((count, weights.shape[2]), np.float32)
            for k in range(min(steps, len(weights))):
                # As the passage's step k, a term counts unless it came in the k steps before.
                new = (since > k) | (before.reshape(-1, STEP_WORDS) < 0)
                bound += np.einsum("swr,sw->sr", weights, new.astype(np.float32))[k:k + count]
            for start in np.flatnonzero(bound.max(axis=1) >= least - 1e-4):
                yield int(first + start) * STEP_WORDS


def _shards(items: DataFrame, words: int) -> Iterator[list[tuple[int, str]]]:
    """The items in lists of limited length, one at a time on the driver."""
    shard, held = [], 0
    for item, text in items.toLocalIterator():
        shard.append((item, text))
        held += len(text) // 4 + 1
        if held >= words:
            yield shard
            shard, held = [], 0
    if shard:
        yield shard


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", least: float = MIN_SCORE,
                 shard_words: int = SHARD_WORDS) -> DataFrame:
    """One row for each document and test item that it holds: ``doc_id``,
    ``item_id``, ``score`` (share of the item's full BM25 score) and
    ``question_overlap``, ``answer_overlap`` (shares of their words found in order).

    Null or wordless documents hold nothing, and null or wordless items are held
    by nothing. Items with equal texts are all reported. Repeated rows of either
    table give repeated results only for documents.
    """
    chosen = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    tests = (items.select(F.col(item_col).cast("bigint").alias("item_id"), F.col(item_text_col).alias("text"))
             .where("item_id is not null and text is not null").dropDuplicates(["item_id"]))
    schema = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"
    result = None
    for shard in _shards(tests, shard_words):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(shard))

        def scan(batches, index=index):
            for batch in batches:
                rows = [(doc, item, *values)
                        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                        for item, values in index.value.find(text, least).items()]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("doc_id", "item_id", "score", "question_overlap", "answer_overlap"), row))
                     for row in rows],
                    schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()),
                                      ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))

        found = chosen.mapInArrow(scan, schema)
        result = found if result is None else result.union(found)
    return result if result is not None else docs.sparkSession.createDataFrame([], schema)


def clean(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a test item; rows without an id stay."""
    held = materialize(contaminated(docs, items, id_col, text_col).select(F.col("doc_id").alias(id_col)).distinct(),
                       "contaminated")
    return docs.join(held, id_col, "left_anti")
