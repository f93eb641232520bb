"""The corpus pipeline from documents to tokens, over a small made-up corpus."""

import random

import corpus_pipeline
from jotbook.llm import bpe


def test_stages_decide_on_every_document(spark, tmp_path):
    rng = random.Random(11)
    words = {"en": "the rain fell on old town while they were walking home and nobody said".split(),
             "de": "der regen fiel auf die alte stadt während sie nach hause gingen".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=80)), lang) for i in range(120) for lang in [rng.choice(["en", "de"])]]
    item = "Which river runs through the oldest of all known towns. It is the grey one."
    rows += [(500, rows[3][1], "en"), (501, f"{rows[4][1]} {item} {rows[5][1]}", "en"), (502, "12 34", "en"), (503, None, None),
             (504, f"{rows[7][1]} write to ann@example.org {rows[8][1]}", "en")]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(120), 504}
    assert "write to [email]" in got[504].text
    assert all(r.n_tokens == len(r.ids) > 0 for r in got.values())
    assert got[3].text == rows[3][1]


def test_stages_take_an_empty_table(spark, tmp_path):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    empty = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
    assert bpe.PATTERN
