"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabwise.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_forms(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) if near[w] else None for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def found_forms(df) -> dict[str, tuple]:
    rows = df.collect()
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_forms_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(2)
    words = {"".join(rnd.choice("abé") for _ in range(rnd.choice([4, 5, 5, 6, 6, 7, 8]))) for _ in range(300)}
    words |= {"aaaaa", "aaaaaa", "aaaaaaa", "z" * 3000, "z" * 3001}
    counts = {w: rnd.choice([1, 2, 3, 4, 7, 15, 40, 90]) for w in sorted(words)}
    rows = [(w, "x", 1) for w, n in counts.items() for _ in range(n)] + [(None, "x", 1), ("", "x", 1)]
    table = spark.createDataFrame(rows, "word string, form string, rank int").repartition(5)
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    expected = expected_forms(kept)
    assert sum(f[0] is not None and f[0] != f[1] for f in expected.values()) > 5  # forms that lead further
    assert found_forms(spelling.word_forms(table)) == expected


def test_forms_of_texts(spark):
    texts = ["The letter, LETTER letter-letter; leter", "letter×letter leter\tleter", None, "", "Éclair Éclair éclair éclair éclair"] + ["letter"] * 3
    runs = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert found_forms(spelling.text_forms(table)) == expected_forms({w: n for w, n in runs.items() if len(w) >= 5 and n >= 3})


def test_no_words_and_wrong_ratio(spark):
    table = spark.createDataFrame([("ab",), (None,)], "word string")
    assert spelling.word_forms(table).count() == 0
    assert spelling.word_forms(table.where(F.lit(False))).count() == 0
    with pytest.raises(ValueError):
        spelling.word_forms(table, ratio=1)
