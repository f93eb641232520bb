"""Token alignment against a plain comparison of all tokens of each text."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import sentencepiece
import tokenizers

from jotbook.llm import token_alignment
from jotbook.llm.queries import BYTE_LEVEL, PIECES, aligned_tokens
from jotbook.llm.token_alignment import byte_characters

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL, PIECES)]
# Made up for the test: odd spaces, marks that look like special tokens, characters
# that the piece tokenizer does not keep, and letters of several bytes.
TEXTS = ["The quick brown fox's den, 1234 times.", " leads with a space", "two  spaces\n and a tab\tand one more ", " ", "\n",
         "<|endoftext|> and <s>, </s> as text", "a▁b is not kept", "naïve café \U0001f98a\U0001f98a 你好", "", None,
         "The quick brown fox's den, 1234 times.", "x" * 3000 + " long words " * 2000, "\x1c odd \x1f \x00 controls \xa0 　 "]


def joined(ids_a, ids_b):
    return "|".join(",".join(map(str, ids)) for ids in (ids_a, ids_b))


def plain(texts):
    """Each text's token counts, groups and links, from tokens of the whole text; None without tokens."""
    a, b = tokenizers.Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    to_byte, found = byte_characters(), []
    for text in texts:
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(map(to_byte.get, a.id_to_token(k))) for k in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else
                   b.id_to_piece(k).replace("▁", " ").encode() for k in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            found.append(None)
            continue
        ends_a, ends_b = list(accumulate(map(len, bytes_a))), list(accumulate(map(len, bytes_b)))
        links, groups, i, j, left = [], [], 0, 0, (0, 0)
        while i < len(ids_a):
            links.append((ids_a[i], ids_b[j]))
            end_a, end_b = ends_a[i], ends_b[j]
            i, j = i + (end_a <= end_b), j + (end_b <= end_a)
            if end_a == end_b:
                groups.append(joined(ids_a[left[0]:i], ids_b[left[1]:j]))
                left = i, j
        found.append((len(ids_a), len(ids_b), groups, links))
    return found


def test_aligned_tokens_of_odd_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 20_000)
    rows = [(k, text, 1, "x") for k, text in enumerate(TEXTS)] + [(None, TEXTS[0], 2, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, pairs int, block string").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet")
    found = plain([row[1] for row in rows])
    assert [k for k, one in enumerate(found) if one is None] == [6, 8, 9]
    counts = Counter(link for one in found if one for link in one[3])
    most = Counter()
    for (_, second), count in counts.items():
        most[second] = max(most[second], count)
    want = []
    for row, one in zip(rows, found):
        if one is None:
            want.append((row[0], 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = one
        want.append((row[0], n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links),
                     sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    got = aligned_tokens(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_alignment.align_tokens(docs, *FILES).count() == 0
