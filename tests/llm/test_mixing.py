"""Mixes of sources against shares worked out round by round, and what a mix promises."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabwise.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, target int"


def shares(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Shares by weight; what is above a source's limit is dealt out again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        above = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def documents(rnd, sources=("a", "b", "", None, "é", "Z", "hot"), n=900):
    """Made-up texts of very different lengths, a third of them from one source."""
    rows = []
    for i in range(n):
        source = "hot" if i % 3 == 0 else rnd.choice(sources)
        text = rnd.choice([None, "", " \t", "one", "w " * rnd.randrange(1, 60), "w\n" * rnd.randrange(1, 60)])
        rows.append((i, text, source, "x", 1))
    return rows + [(n, "w " * 5000, "long", "x", 1), (n + 1, None, "none", "x", 1), (None, "a b", "a", "x", 1), (n + 2, "a b", "a", "x", 1), (n + 2, "a b", "a", "x", 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_mix_comes_near_its_targets(spark, seed):
    rows = documents(random.Random(seed))
    size = {s: 0 for _, _, s, *_ in rows}
    longest = dict(size)
    for _, text, s, *_ in rows:
        words = len((text or "").split())
        size[s], longest[s] = size[s] + words, max(longest[s], words)
    expected = shares(size)
    found = mixing.mixed(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(found) == len(rows)
    source_of = {i: s for i, _, s, *_ in rows}
    text_of = {i: t for i, t, *_ in rows}
    taken = defaultdict(int)
    for r in found:
        s = source_of[r["doc_id"]]
        assert r["size"] == len((text_of[r["doc_id"]] or "").split()) and r["source_size"] == size[s]
        assert r["target"] == pytest.approx(expected[s]) and 0 <= r["copies"] <= 3
        taken[s] += r["size"] * r["copies"]
    # The two repeated rows of source "a" share a place.
    assert all(abs(taken[s] - expected[s]) <= longest[s] / 2 + 2 for s in size)
    again = mixing.mixed(spark.createDataFrame(rows[::-1], SCHEMA).repartition(7)).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, again))


def test_larger_mix_contains_the_smaller(spark):
    table = spark.createDataFrame(documents(random.Random(3)), SCHEMA)
    before = None
    for total in (500.0, 3000.0, 12_000.0):
        copies = {(r["doc_id"], r["size"]): r["copies"] for r in mixing.mixed(table, total=total).collect()}
        assert before is None or all(copies[k] >= n for k, n in before.items())
        before = copies


def test_empty_mixes(spark):
    table = spark.createDataFrame([(1, None, "a", "", 1), (2, "", None, "", 1)], SCHEMA)
    assert [(r["target"], r["copies"]) for r in mixing.mixed(table).collect()] == [(0, 0), (0, 0)]
    assert mixing.mixed(table.where(F.lit(False))).count() == 0
