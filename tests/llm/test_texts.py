"""Tokens, languages and benchmark search."""

import os
import random

import numpy as np
import pytest

from jotbook.llm import bpe, decontaminate, language
from jotbook.llm.queries import RANKS

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), RANKS)


@pytest.fixture(scope="module")
def encoder():
    return bpe.encoding(bpe.read_ranks(PATH))


def test_pieces_encode_like_the_whole(encoder):
    rng = random.Random(2)
    parts = ["don't", " we'll", "'S", "naïve", "12", "½", "٣", "  ", "\n\n", "\t", "　", "\x1c", "!?", "é", "é",
             "日本", "🙂", " ", "a", "1a", "<|endoftext|>", " ", "x_y", "'"]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=60))
        for size in (1, 7, 40):
            cut = bpe.pieces(text, size)
            assert "".join(cut) == text
            assert [i for piece in cut for i in encoder.encode_ordinary(piece)] == encoder.encode_ordinary(text)


def test_round_trip_of_odd_texts(spark, encoder):
    texts = [None, "", "a", "🙂 é", "x" * 120_000, " " * 120_000 + "y", "ab 12\n" * 30_000, "\x00"]
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id bigint, text string, ids array<int>")
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, PATH), PATH).collect()}
    for i, text in enumerate(texts):
        assert bytes(got[i].decoded).decode() == (text or "")
        assert got[i].ids == encoder.encode_ordinary(text or "")
    assert bpe.encode(docs.where("false"), PATH).count() == 0


SENTENCES = {  # made up for the test
    "en": "the rain fell on the old town while they were walking home and nobody said a word about the thing that had "
          "happened with the other children in the morning",
    "de": "der regen fiel auf die alte stadt während sie nach hause gingen und niemand sagte ein wort über die sache die "
          "am morgen mit den anderen kindern geschehen war",
    "fr": "la pluie tombait sur la vieille ville pendant qu'ils rentraient chez eux et personne ne disait un mot de la "
          "chose qui était arrivée le matin avec les autres enfants"}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        lang = rng.choice(list(SENTENCES))
        rows.append((i, " ".join(rng.choices(SENTENCES[lang].split(), k=rng.randrange(5, 40))), lang))
    return spark.createDataFrame([*rows, (None, None, "en"), (900, "12", "fr"), (901, "the", None)],
                                 "doc_id bigint, text string, lang string")


def test_languages_of_held_out_texts(spark, labelled):
    model = language.fit(labelled.where("doc_id is null or doc_id % 4 != 2"), per_language=10_000)
    assert model.languages == ["de", "en", "fr"]
    odd = spark.createDataFrame([(1000, None, None), (1001, "", None), (1002, "12 !?", None), (1003, "日本語" * 50, None),
                                 (1004, "The RAIN fell", None), (None, "the rain", None)], labelled.schema)
    rows = language.identify(labelled.where("doc_id % 4 = 2 and doc_id < 600").union(odd), model).collect()
    got = {r.doc_id: r for r in rows}
    truth = {r.doc_id: r.lang for r in labelled.collect()}
    held_out = [i for i in got if i is not None and i < 600]
    assert np.mean([got[i].lang_pred == truth[i] for i in held_out]) > 0.97
    assert not any(got[i].rejected for i in held_out)
    assert all(0 <= r.score <= 1 for r in rows)
    assert all((got[i].lang_pred, got[i].score, got[i].rejected) == ("und", 0.0, True) for i in (1000, 1001, 1002))
    assert got[1003].rejected and got[1003].lang_pred != "und"
    assert got[1004].lang_pred == got[None].lang_pred == "en"
    kept = language.known_languages(odd, model)
    assert {r.doc_id for r in kept.collect()} == {None, 1004} and kept.columns == odd.columns


def test_nothing_learned(spark, labelled):
    model = language.fit(labelled.where("false"))
    assert {r.lang_pred for r in language.identify(labelled, model).collect()} == {"und"}


def test_probabilities_of_the_next_character_add_up():
    texts = ["abab ab ba", "abba", "bab"]
    codes, starts = language._ragged(texts, 3)
    where = [k for a, b in zip(starts, starts[1:]) for k in range(a, b - 2)]
    grams = np.array([codes[k:k + 3] for k in where])
    rows, counts = np.unique(grams, axis=0, return_counts=True)
    model = language.smooth(rows, np.zeros(len(rows), int), counts, ["x"])
    for context in ("ab", "ba", " a", "zz"):
        windows = np.array([ord(c) for last in "ab " for c in context + last], np.uint32)
        seen = np.exp(model._log_p(windows, np.arange(3) * 3)).sum()
        unseen = np.exp(model._log_p(np.array([*map(ord, context + "q")], np.uint32), np.arange(1))).sum()
        assert seen + unseen == pytest.approx(1)


def test_search_finds_what_scoring_every_item_finds():
    rng = random.Random(8)
    vocabulary = [f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(3000)]
    index = decontaminate.ItemIndex([(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 90)))) for i in range(300)])
    some = 0
    for least in (0.2, 0.4, 0.6):
        for _ in range(60):
            text = rng.choices(vocabulary, k=rng.randrange(0, 300))
            terms = np.array([index.term.get(w, -1) for w in text], np.int32)
            promising = set(index._promising(terms, least))
            for start in range(0, max(1, len(text) - 64), 32):
                passage = np.unique(terms[start:start + 96])
                passage = passage[passage >= 0].tolist()
                scores = np.zeros(len(index.unit_item))
                for term in passage:
                    scores[index.units[term]] += index.weights[term]
                wanted = set(np.flatnonzero(scores >= least).tolist())
                assert {unit for unit, _ in index.search(passage, least)} == wanted
                assert not wanted or start in promising
                some += len(wanted)
    assert some > 100


@pytest.mark.parametrize("shard_words", [decontaminate.SHARD_WORDS, 30])
def test_documents_that_hold_items(spark, shard_words):
    rng = random.Random(6)
    vocabulary = [f"term{i}" for i in range(2000)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    items = [(i, f"{prose(30)}. {prose(6)}.") for i in range(5)] + [(5, prose(200)), (6, None), (7, "...")]
    texts = {1: f"{prose(500)} {items[0][1].upper()} {prose(300)}", 2: items[1][1], 3: prose(900),
             4: f"{prose(70)} {items[2][1].rpartition('. ')[0]} {prose(70)}",  # the question without its answer
             5: f"{prose(40)}\n{items[5][1]}", 6: None, 7: "", 8: f"{items[3][1]} {prose(99)} {items[4][1]}"}
    docs = spark.createDataFrame([(k, v, 0.5) for k, v in texts.items()], "doc_id bigint, text string, score double")
    tests = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.contaminated(docs, tests, shard_words=shard_words).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1), (5, 5), (8, 3), (8, 4)}
    assert {r.doc_id for r in decontaminate.clean(docs, tests).collect()} == {3, 4, 6, 7}
    assert decontaminate.contaminated(docs, tests.where("false")).count() == 0


def test_fewest_edits_equal_a_plain_version():
    rng = random.Random(4)

    def plain(part, words):
        rows = [[0] * (len(words) + 1)]
        for word in part:
            row = [rows[-1][0] + 1]
            for j, other in enumerate(words):
                row.append(min(rows[-1][j] + (word != other), rows[-1][j + 1] + 1, row[-1] + 1))
            rows.append(row)
        return min(rows[-1])

    for _ in range(300):
        part, words = (rng.choices("abcde", k=rng.randrange(n)) for n in (9, 20))
        assert decontaminate.edits(part, words) == plain(part, words)


def test_items_with_a_changed_word_are_found_and_halves_are_not():
    rng = random.Random(12)
    vocabulary = [f"term{i}" for i in range(3000)]
    items = [[rng.choices(vocabulary, k=n) for n in (rng.randrange(6, 40), rng.randrange(1, 12))] for _ in range(60)]
    index = decontaminate.ItemIndex([(i, ". ".join(map(" ".join, item))) for i, item in enumerate(items)])
    around = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(2)]
    for i, (question, answer) in enumerate(items):
        words = question + answer
        for at in range(len(words)):
            changed = " ".join([*words[:at], "another", *words[at + 1:]])
            # An answer of one word has to be there.
            assert (i in index.find(f"{around[0]} {changed} {around[1]}")) == (len(answer) > 1 or at < len(question))
        assert i not in index.find(f"{around[0]} {' '.join(question)} {around[1]}")
        assert i not in index.find(" ".join(rng.sample(words, len(words)))) or len(words) < 9
