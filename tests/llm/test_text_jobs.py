"""The jobs over the tables ``documents`` and ``pages``, against brute force on small tables made up here."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import defaultdict
from zlib import crc32

import pytest
import xxhash

from tabwise.llm import decontamination, exact_dedup, sharding, simhash, warc

PASSAGE = "one two three four five six seven eight nine ten eleven"
TEXTS = [(1, "a b"), (2, " ab\n"), (3, "a  b"), (4, None), (5, ""), (6, " \t"), (7, f"So: {PASSAGE.upper()}! End"), (8, PASSAGE),
         (9, "short item"), (10, "This is a short item."), (11, "É è " * 300), (12, "É è " * 300), (12, "É è " * 300)]
ITEMS = [("q2", PASSAGE), ("q10", PASSAGE), ("q3", "short item"), (None, "a b"), ("q4", None), ("q5", "not in any text")]
PAGES = [(5, "<p>x</p>"), (3, "<p>x</p>"), (9, "<p>x</p>"), (4, None), (2, ""), (7, "é")]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    for name, rows, schema in (("documents", TEXTS, "doc_id long, text string"), ("benchmark", ITEMS, "item_id string, text string"),
                               ("pages", [(i, f"http://x.org/{i}", h) for i, h in PAGES], "page_id long, url string, html string")):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def test_contamination(spark, folder):
    found = {r["doc_id"]: r for r in decontamination.benchmark_contamination(spark, folder).collect()}
    expected = {1: (2, 2, []), 3: (2, 2, []), 7: (13, 11, ["q10", "q2"]), 8: (11, 11, ["q10", "q2"]), 9: (2, 2, ["q3"]), 10: (5, 2, ["q3"])}
    for doc, row in found.items():
        n_words, n_hit, items = expected.get(doc, (row["n_words"], 0, []))
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"]) == (n_words, n_hit, len(items), sha(",".join(items)))
        assert row["contaminated"] == (n_hit > 0)


def test_exact_duplicates(spark, folder):
    groups = defaultdict(list)
    for doc, text in TEXTS:
        groups[re.sub("[\\x20\\x09-\\x0D]", "", text or "")].append((-len(text or ""), doc))
    expected = [(doc, min(g)[1], len(g), sha(t)) for t, g in groups.items() for _, doc in g]
    found = exact_dedup.exact_duplicates(spark, folder).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == sorted(expected)
    assert sum(r["kept"] for r in found) == len(groups)


def test_shards(spark, folder):
    found = sharding.document_shards(spark, folder).collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == sorted(
        (doc, len((t or "").encode()) + 1, crc32((t or "").encode())) for doc, t in TEXTS)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_near_duplicates(spark, folder):
    def fingerprint(text):
        w = re.findall("[^\\x20\\x09-\\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, 1))] if w else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(doc, fingerprint(text)) for doc, text in TEXTS]
    component = {doc: doc for doc, _ in prints}
    for _ in prints:
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 2:
                    component[a] = min(component[a], component[b])
    found = simhash.document_near_duplicates(spark, folder).collect()
    assert sorted((r["doc_id"], r["fingerprint"], r["component_id"]) for r in found) == sorted(
        (doc, f"{x:016x}", component[doc]) for doc, x in prints)


def test_archive(spark, folder):
    first = {}
    for page, html in sorted(PAGES):
        first.setdefault(html or "", page)
    expected = []
    for page, html in PAGES:
        data = (html or "").encode()
        seen = first[html or ""]
        expected.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "response" if seen == page else "revisit", None if seen == page else seen))
    assert sorted(map(tuple, warc.page_archive(spark, folder).collect())) == sorted(expected)
