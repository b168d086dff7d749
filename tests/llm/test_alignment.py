"""Token alignments against a comparison of all pairs of tokens by their bytes."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabwise.llm import alignment
from tabwise.llm.tokens import Vocabulary

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def spans(ids, bytes_of):
    ends, at = [], 0
    for i in ids:
        ends.append((at, at := at + len(bytes_of(i))))
    return ends


def expected_rows(rows, folder):
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    first_bytes = Vocabulary(os.path.join(folder, "byte_bpe_50k.json")).bytes_of
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def second_bytes(i):
        return bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    found, holders = [], Counter()
    for _, text in rows:
        text = text or ""
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        if not text or any(b"".join(map(f, ids)) != (" " + text).encode() for f, ids in ((first_bytes.__getitem__, a), (second_bytes, b))):
            a, b = [], []
        sa, sb = spans(a, first_bytes.__getitem__), spans(b, second_bytes)
        links = [(x, y) for x, (i, j) in zip(a, sa) for y, (k, m) in zip(b, sb) if i < m and k < j]
        ends = sorted({e for _, e in sa} & {e for _, e in sb})
        groups = [f"{','.join(str(x) for x, s in zip(a, sa) if low < s[1] <= e)}|{','.join(str(y) for y, s in zip(b, sb) if low < s[1] <= e)}"
                  for low, e in zip([0, *ends], ends)]
        found.append((len(a), len(b), groups, links))
        holders.update(set(links))
    most = defaultdict(int)
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    return [(i, a, b, len(g), len(links), sum(holders[p] == most[p[0]] for p in links), sum(holders[p] for p in links),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
            for (i, _), (a, b, g, links) in zip(rows, found)]


@pytest.mark.parametrize("to_send", [3_000_000, 0])
def test_documents_equal_a_comparison_of_all_tokens(spark, tmp_path, monkeypatch, to_send):
    rnd = random.Random(6)
    words = ["The", "the", "tionen", "ciónes", "größe", "漢字かな", "😀", "\n", "\t", "  ", "x1.5", "<s>", "</s>", "<|endoftext|>", "<0x0A>", "it's", "\x00", "﻿", "é"]
    texts = [rnd.choice(["", " "]).join(rnd.choice(words) for _ in range(rnd.randrange(1, 30))) for _ in range(120)]
    texts += [None, "", " ", "   ", "\n", "a▁b", "a" * 3000, "漢" * 400, "the the", "the the"]
    rows = [*enumerate(texts), (3, texts[3]), (None, "the")]
    spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, links int, a string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(alignment, "PAIRS_TO_SEND", to_send)
    found = alignment.document_alignments(spark, str(tmp_path))
    assert found.columns == COLUMNS
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected_rows(rows, os.environ["TOKENIZER_DIR"])))


def test_forgotten_windows_are_aligned_again(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    aligner = alignment.Aligner(os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    text = "some words that return, some words that return"
    before = aligner.align([text])[0].groups
    monkeypatch.setattr(alignment, "REMEMBERED", 2)
    assert aligner.align(["other words", text, ""])[1].groups == before
    assert len(aligner.align([""])) == 1 and not aligner.known


def test_no_documents(spark):
    folder = os.environ["TOKENIZER_DIR"]
    table = spark.createDataFrame([(1, "a")], "doc_id int, text string").where(F.lit(False))
    found = alignment.alignments(table, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    assert alignment.with_support(found).count() == 0


def test_words_seen_before_are_not_encoded_again(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    aligner = alignment.Aligner(os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    texts = ["known words", "words  known\n and ", "größe known words\x1c x", "  ", "a▁b known"]
    assert aligner.anchored
    found = aligner.align(texts)
    encoded = []
    monkeypatch.setattr(aligner, "_learn", encoded.extend)
    assert aligner.align(["words known known"])[0].n_groups == 3 and not encoded
    whole = alignment.Aligner(os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    whole.anchored = False  # as for a model with pieces of several words
    assert [x[:5] for x in whole.align(texts)] == [x[:5] for x in found]
