"""Duplicates, near duplicates, benchmark passages and shards against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tabwise.llm import decontamination, exact_dedup, sharding, simhash
from tabwise.llm.simhash import best_thresholds

SCHEMA = "doc_id long, text string, _row string, key string, words string"


def table(spark, rows, parts=3):
    """Rows of (doc_id, text) with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA).repartition(parts)


def copies(seed=3):
    """Made-up texts with many copies, NULLs, empty texts and repeated rows."""
    rnd = random.Random(seed)
    texts = ["a b c", "a  b\nc ", "abc", " ", "", None, "x" * 5000, "É é", "e"] + [f"text {i}" for i in range(20)]
    rows = [(i, rnd.choice(texts[:9])) for i in range(150)] + [(1000 + i, rnd.choice(texts)) for i in range(60)]
    return rows + [(None, "abc"), (None, "abc"), (None, None), (5, "twice"), (5, "twice")]


def test_exact_groups(spark):
    rows = copies()
    found = exact_dedup.duplicate_groups(table(spark, rows)).collect()
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i))
    expected = sorted((repr(i), repr(min(g)[2]), len(g), hashlib.sha256(n.encode()).hexdigest()) for n, g in groups.items() for _, _, i in g)
    assert sorted((repr(r["doc_id"]), repr(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in found) == expected
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len(groups) and all(r["doc_id"] == r["keep_id"] for r in kept)


def test_exact_duplicates_are_dropped_with_all_columns(spark):
    rows = table(spark, copies())
    left = exact_dedup.drop_duplicates(rows)
    assert left.columns == rows.columns
    kept = exact_dedup.duplicate_groups(rows).where("kept").select("doc_id").collect()
    assert sorted(map(repr, left.select("doc_id").collect())) == sorted(map(repr, kept))


def test_near_duplicates(spark):
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, "É x y z"), (None, "one")]
    for g in range(12):
        base = [rnd.choice(words) for _ in range(200)]
        for k in range(12):
            changed = list(base)
            for _ in range(k % 4):
                changed[rnd.randrange(200)] = rnd.choice(words)
            rows.append((g * 12 + k, " ".join(changed)))

    def fingerprint(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in set(group)}
    expected = sorted((repr(i), p, least[g]) for (i, _), p, g in zip(rows, prints, group))
    assert len(set(group)) < len(set(prints))
    for crowded in (50, 1):  # in pairs, and through common neighbours
        simhash.CROWDED, before = crowded, simhash.CROWDED
        try:
            found = simhash.near_duplicates(table(spark, rows)).collect()
        finally:
            simhash.CROWDED = before
        assert sorted((repr(r["doc_id"]), r["fingerprint"] % (1 << 64), r["component_id"]) for r in found) == expected
    left = simhash.drop_near_duplicates(table(spark, rows))
    assert left.count() == len(set(group)) and left.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_connect_all_close_fingerprints(spark, max_bits):
    rnd = random.Random(max_bits)
    prints = {rnd.getrandbits(63) for _ in range(8)}
    for _ in range(120):
        prints.add(rnd.choice(sorted(prints)) ^ sum(1 << b for b in rnd.sample(range(63), rnd.randint(1, 4))))
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    simhash.CROWDED, before = 3, simhash.CROWDED
    try:
        found = simhash.connected(simhash.links(frame, max_bits)).collect()
    finally:
        simhash.CROWDED = before
    root = {p: p for p in prints}
    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= max_bits:
            x, y = sorted((root[a], root[b]))
            root = {p: x if r == y else r for p, r in root.items()}
    assert {r["node"]: r["root"] for r in found} == {p: r for p, r in root.items() if list(root.values()).count(r) > 1}


def test_thresholds_cost_least():
    costs = [[5, 50, 90], [9, 20, 30], [1, 3, 80]]
    options = {(a, b, c): sum(x[t] for x, t in zip(costs, (a, b, c)) if t >= 0)
               for a in range(-1, 3) for b in range(-1, 3) for c in range(-1, 3) if a + b + c == 0}
    assert options[tuple(best_thresholds(costs, 0))] == min(options.values())


def test_benchmark_passages(spark):
    rnd = random.Random(5)
    vocabulary = ["the", "of", "a", "É", "x1", "b-c"]
    items = [(i, " ".join(rnd.choice(vocabulary) for _ in range(n))) for i, n in enumerate([25, 12, 10, 9, 4, 0, 30, 12])]
    items += [(8, None), (9, items[0][1]), (1, items[1][1])]
    docs = [(i, " ".join(rnd.choice(vocabulary) for _ in range(rnd.choice([0, 3, 40, 200])))) for i in range(60)]
    docs += [(100 + i, f"Start, {t.upper()}! End") for i, t in items if t] + [(None, items[0][1]), (7, None), (7, None)]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = []
    for i, t in docs:
        w, hit, names = words(t), set(), set()
        for item, text in items:
            v = words(text)
            n = min(10, len(v))
            for q in range(len(v) - n + 1 if v else 0):
                for p in range(len(w) - n + 1):
                    if w[p:p + n] == v[q:q + n]:
                        hit |= set(range(p, p + n))
                        names.add(str(item))
        expected.append((repr(i), len(w), len(hit), sorted(names)))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for block in (500_000, 7):  # all windows at once, and in blocks
        found = decontamination.find_contamination(table(spark, docs), benchmark, block_windows=block).collect()
        assert sorted((repr(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in found) == sorted(expected)
        assert all(r["n_hit"] == sum(s["end"] - s["begin"] + 1 for s in r["spans"]) for r in found)
    left = decontamination.drop_contaminated(table(spark, docs), benchmark)
    assert left.count() == sum(e[2] == 0 for e in expected)
    none = decontamination.find_contamination(table(spark, docs), benchmark.limit(0))
    assert none.agg(F.sum("n_hit")).first()[0] == 0


def test_shards(spark):
    rows = spark.range(0, 1000, 1, 7).select(F.col("id"), (F.col("id") % 97 + 1).alias("size"))
    found = sharding.assign_shards(rows, "size", 16).orderBy("id").collect()
    assert [r["id"] for r in found] == list(range(1000))
    assert [(r["shard"], r["slot"]) for r in found] == sorted((r["shard"], r["slot"]) for r in found)
    sizes = defaultdict(int)
    slots = defaultdict(list)
    for r in found:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 2 * 97
    assert all(s == list(range(len(s))) for s in slots.values())
    names = ["part", "begin", "at", "row", "offset", "bytes", "_at"]  # the operator's own columns are no others' concern
    clashing = rows.select("*", *[F.lit(f"own {c}").alias(c) for c in names], F.lit("old").alias("Shard"))
    again = sharding.assign_shards(clashing, "size", 16)
    assert again.columns == ["id", "size", *names, "shard", "slot"]
    assert [tuple(r) for r in again.select("id", "shard", "slot").orderBy("id").collect()] == [(r["id"], r["shard"], r["slot"]) for r in found]
    assert again.select(*names).distinct().collect() == [tuple(f"own {c}" for c in names)]


def test_empty_tables(spark):
    none = table(spark, [(1, "x")]).limit(0)
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id int, text string")
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert exact_dedup.drop_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert decontamination.find_contamination(none, benchmark).count() == 0
    assert sharding.assign_shards(none.select("doc_id", F.lit(1).alias("size")), "size", 4).count() == 0
