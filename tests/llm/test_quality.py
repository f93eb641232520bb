"""Quality measurements, policies and ablations against plain versions."""

import random
import re
from collections import Counter

from jotbook.llm import quality
from jotbook.llm.queries import text_quality

BLANK = " \t\n\x0b\f\r"


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    times, repeated = Counter(windows), set()
    for k, window in enumerate(windows):
        if times[window] > 1:
            repeated.update(range(k, k + 8))
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated))


def odd_texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t", "word", "a\x0bb\x0cc\rd", "é\U0001f98a 　x #1|<>", "same line\nsame line\n \nsame line ",
             "one two three four five six seven eight " * 2, "a " * 30, "x " * 7, " lead\ttail ", "###*** $$ %" * 9,
             "long " * 60_000, " ".join(str(k) for k in range(40_000))]
    for _ in range(60):
        texts.append("".join(f"{rng.choice('ab')}{rng.choice([' ', ' ', chr(10), '  '])}" for _ in range(rng.randrange(90))))
    return texts


def test_text_quality_of_odd_texts(spark, tmp_path):
    rows = [(k, text, 7, "x") for k, text in enumerate(odd_texts())] + [(None, "a b", 1, None), (3, "word", 7, "x")]
    spark.createDataFrame(rows, "doc_id bigint, text string, n_words int, failed string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = text_quality(spark, str(tmp_path))
    assert got.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                               "base_failed", "kept"]
    want = []
    for key, text, *_ in rows:
        found = plain(text)
        want.append((key, *found, found[0] < 20 or 100 * found[4] > 30 * found[0]))
    found = got.collect()
    assert sorted((tuple(row)[:7] for row in found), key=str) == sorted(want, key=str)
    assert not any(row.kept and row.base_failed for row in found)


# Made up for the test: ordinary prose, and the same with marks after most words.
PROSE = ("The ferry left the harbour late because of fog, and those who had waited since morning went back to the "
         "small cafe by the pier. Nobody complained; there was soup, and the radio played old songs until noon.")


def test_verdicts(spark):
    texts = [PROSE, f"{PROSE}\n{PROSE[:40]}\n{PROSE[:40]}", PROSE.replace(" ", "### "), "cell | " * 3 + PROSE.replace(" ", " | "),
             "\n".join([PROSE[:30]] * 4 + PROSE.split(" ")[:20] + ["- 1 -"] * 9), " ".join("1 2 3 4 5 6 7 8 9".split() * 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kept = {row.doc_id for row in quality.ledger(docs).where(quality.passes(quality.FULL)).collect()}
    assert kept == {0, 1}


def test_policies_and_ablations(spark):
    rules = [quality.Rule(0, "a", "n_words < 2"), quality.Rule(4, "b", "n_symbols > 0"), quality.Rule(40, "c", "n_lines > 1")]
    policies = [quality.Policy("1", ("a", "b")), quality.Policy("2", ("a", "b", "c"), allowed=1)]
    texts = ["x", "#", "x y", "# y", "x\ny", "#\ny", "#\n", ""]
    judged = quality.ledger(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), rules, "id").cache()
    bits = {row.id: row.failed for row in judged.collect()}
    assert bits == {0: 1, 1: 17, 2: 0, 3: 16, 4: 1 << 40, 5: 16 | 1 << 40, 6: 17, 7: 1}
    for policy in policies:
        asked = quality.mask(policy, rules)
        stays = {k for k, failed in bits.items() if (failed & asked).bit_count() <= policy.allowed}
        assert {row.id for row in judged.where(quality.passes(policy, rules)).collect()} == stays
        got = {row.rule: (row.n_failed, row.n_alone) for row in quality.ablations(judged, [policy], rules).collect()}
        for rule in rules:
            if rule.name in policy.rules:
                bit = 1 << rule.bit
                without = {k for k, failed in bits.items() if (failed & asked & ~bit).bit_count() <= policy.allowed}
                assert got.pop(rule.name) == (sum(bool(failed & bit) for failed in bits.values()), len(without - stays))
        assert not got
    assert quality.ablations(judged.where("false"), policies, rules).count() == 0
