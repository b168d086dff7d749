"""Tokens, probabilities, quality, licences, archives and page texts."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import textwrap
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabwise.llm import dom, lattice_lm, licenses, main_text, quality, tokens, warc
from tabwise.llm.lexicon import Lexicon, compiled

DOCS = "doc_id long, text string, token_ids string"


def folder():
    return os.environ["TOKENIZER_DIR"]


def test_tokens_equal_the_library(spark):
    rnd = random.Random(1)
    signs = "ab 's'll12٣  \n\t\x1c\x85\xa0 éß漢😀.,!\x00​"
    texts = ["".join(rnd.choice(signs) for _ in range(rnd.randrange(40))) for _ in range(400)]
    texts += [None, "", "x <|endoftext|> y", "ab" * 5000, "word " * 60_000]
    path = tokens.vocabulary_path(folder())
    library = Tokenizer.from_file(path)
    rows = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], DOCS)
    for r in tokens.round_trip(rows, path).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["token_ids"] == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False) == (texts[r["doc_id"]] or "")
    assert tokens.round_trip(rows.limit(0), path).count() == 0
    encoded = tokens.tokenized(rows.where("doc_id < 20"), path)  # the rows have a column of that name already
    assert encoded.columns == ["doc_id", "token_ids", "intact"] and encoded.where("intact").count() == 20


def test_lexicon_finds_its_words_alone():
    words = {w.encode(): [n, n + 1] for n, w in enumerate(["a", "ab", "abc", "xbc", "bc", "é"])}
    lexicon = Lexicon(compiled(words))
    assert [lexicon.outputs(n).tolist() for n in lexicon.numbers(list(words))] == list(words.values())
    assert lexicon.numbers([b"", b"b", b"abcd", b"xb", b"a\x00"]).tolist() == [-1] * 5


def test_lattice_sums_over_all_cuts():
    pieces = {b" ": .2, b"a": .1, b"b": .15, b" a": .2, b"ab": .05, b"aba": .1, b"ba": .2}
    order = sorted(pieces)
    lattice = lattice_lm.Lattice(compiled({p: [] for p in pieces}), np.log([pieces[p] for p in order]))
    words = [b"a", b"abab", b"b", b"aabba", b""]
    for word, found in zip(words, lattice.logarithms(words)):
        text = b" " + word
        total = sum(np.prod([pieces.get(text[i:j], 0) for i, j in zip((0, *c), (*c, len(text)))])
                    for n in range(len(text)) for c in combinations(range(1, len(text)), n))
        assert found == pytest.approx(np.log(total))
    seen = lattice.seen([b"abab"])
    assert sum(seen * [len(p) for p in order]) == pytest.approx(5)  # the pieces make up the word


def test_long_words_lose_no_cuts(monkeypatch):
    pieces = {b" ": .1, b"a": .1, b"b": .1, b"ab": .3, b"bab": .2, b"abba": .2}
    order = sorted(pieces)
    lattice = lattice_lm.Lattice(compiled({p: [] for p in pieces}), np.log([pieces[p] for p in order]))
    words = [b"ab" * 40, b"abba" * 30 + b"b", b"a" * 47, b"a" * 48, b"abx" * 30]
    expected = []
    for word in words:
        text, sums = b" " + word, [1.0]
        for end in range(1, len(text) + 1):
            sums.append(sum(sums[end - len(p)] * weight for p, weight in pieces.items() if text[:end].endswith(p)))
        expected.append(np.log(sums[-1]) if sums[-1] else -np.inf)
    assert lattice.logarithms(words) == pytest.approx(expected)
    seen = lattice.seen(words[:1])
    monkeypatch.setattr(lattice_lm, "STRETCH", 7)
    assert lattice.logarithms(words) == pytest.approx(expected)
    assert lattice.seen(words[:1]) == pytest.approx(seen)
    monkeypatch.setattr(lattice_lm, "SHORT", 1000)
    assert lattice.seen(words[:1]) == pytest.approx(seen)
    assert sum(seen * [len(p) for p in order]) == pytest.approx(81)  # the pieces make up the word


def test_text_probabilities(spark):
    rows = [(i, "The cat\tsat " * (i % 3 + 1)) for i in range(30)] + [(40, None), (41, ""), (None, "the CAT"), (3, "dog " * 200), (3, "dog " * 200), (50, "z" * 3000)]
    frame = spark.createDataFrame([(i, t, "z") for i, t in rows], DOCS)
    found = lattice_lm.score_texts(frame, "doc_id < 30", f"{folder()}/piece_bpe_32k.model").collect()
    assert len(found) == len(rows)
    training = [t.lower().split() for i, t in rows if i is None or i < 30]
    counts = {w: sum(d.count(w) for d in training) for d in training for w in d}
    total, rest = sum(counts.values()) + len(training), None
    rest = total + .5 * (len(counts) + 2)
    by_id = {r["doc_id"]: r for r in found}
    one = by_id[None]
    assert (one["n_tokens"], one["n_known"], one["train_tokens"]) == (3, 3, total)
    assert one["base_score"] == pytest.approx(sum(np.log10((c + .5) / rest) for c in (counts["the"], counts["cat"], len(training))))
    assert by_id[40]["score"] == by_id[41]["score"] < 0 and by_id[40]["n_tokens"] == 1
    assert by_id[50]["n_known"] == 1 and np.isfinite(by_id[50]["score"]) and by_id[50]["score"] < -100


def test_quality_on_texts_not_learned_from(spark):
    rnd = random.Random(2)
    def text(good):
        words = ["".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 9))) for _ in range(rnd.randint(20, 90))]
        return " ".join(words).capitalize() + "." if good else " ".join(w.upper() + "!!" for w in words)
    rows = spark.createDataFrame([(i, text(i % 3 > 0), "z") for i in range(300)] + [(900, None, "z"), (None, "x", "z")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(7, None), (None, 1)], "doc_id long, quality int")
    model = quality.train(rows, labels)
    scores = rows.select("doc_id", quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in scores)
    assert np.mean([(r["s"] >= .5) == (r["doc_id"] % 3 > 0) for r in scores if 150 <= (r["doc_id"] or 0) < 300]) > .97
    assert quality.train(rows, labels.limit(0)).probabilities(np.zeros((1, 1)))[0] == .5


def test_licenses(spark):
    s = licenses.SENTENCES
    bsd = "\n".join([s["bsd-grant"], "* " + s["bsd-source"], s["bsd-binary"].replace("this list", "this\n   list"), s["bsd-names"]])
    texts = [bsd, None, "", f"{s['mit-grant']}\n\n{s['mit-notice']} Released under CC0 1.0.", "no end\nLicensed under the MIT License\nmore", "under the hood"]
    rows = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], DOCS)
    found = {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(rows).collect()}
    assert found == {0: ["BSD-3-Clause"], 1: [], 2: [], 3: ["CC0-1.0", "MIT"], 4: ["MIT"], 5: []}
    assert all(any(m in t.lower() for m in ("under", "permission", "copyright", "terms of", "redistribut", "public domain", "use this file"))
               for t in s.values())


def test_each_license_rule_finds_its_own_text(spark):
    notices = {f"notice-{name}": f"Licensed under the {forms[0]}." for name, forms in licenses.NAMES.items()}
    notices |= {f"tag-{name}": f"SPDX-License-Identifier: {name}" for name in licenses.TAGGED}
    texts = [("\n".join((licenses.SENTENCES | notices)[i] for i in ids), name) for ids, name in licenses.RULES]
    texts += [("""# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.""", "GPL-2.0-or-later"), ("""This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""", "GPL-3.0-or-later"), ("""/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""", "MPL-2.0")]
    texts += [("\n# ".join(t.split()), name) for t, name in texts]  # a line may end after any word
    rows = spark.createDataFrame([(i, t, "z") for i, (t, _) in enumerate(texts)], DOCS)
    found = {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(rows).collect()}
    assert found == {i: [name] for i, (_, name) in enumerate(texts)}


def test_licenses_in_source_headers(spark):
    """Each full text as headers of source files have it: in comments, below a copyright line, wrapped or not."""
    s = licenses.SENTENCES
    university = s["bsd-names"].replace("the copyright holder", "the University of Somewhere, Inc.")
    full = {
        "MIT": [s["mit-grant"], s["mit-notice"]],
        "ISC": [s["isc-grant"]],
        "BSD-2-Clause": [s["bsd-grant"], "1. " + s["bsd-source"], "2. " + s["bsd-binary"]],
        "BSD-3-Clause": [s["bsd-grant"], "* " + s["bsd-source"], "* " + s["bsd-binary"], "* " + university],
        "Apache-2.0": [s["apache-grant"] + " " + s["apache-use"]],
        "LGPL-2.1-or-later": ["This library is free software; " + s["lgpl-grant-2.1"]],
        "AGPL-3.0-or-later": ["This program is free software: " + s["agpl-grant-3"]],
    }
    texts = []
    for name, sentences in full.items():
        for width in (60, 10_000):
            for gap in ([], [""]):  # without and with an empty line after the copyright and between sentences
                lines = ["Copyright (c) 2024 A. Nobody", *gap]
                for sentence in sentences:
                    lines += [*textwrap.wrap(sentence, width), *gap]
                for form in ("{}", "// {}", "# {}", " * {}", ";; {}", "-- {}"):
                    code = "\n".join(form.format(x).rstrip() for x in lines)
                    texts.append((f"/*\n{code}\n */\nint x;" if form == " * {}" else code + "\n\nx = 1", name))
    texts += [(f"{sign} SPDX-License-Identifier: {name}\nimport x", name) for sign in ("#", "//", "/*") for name in ("MIT", "GPL-2.0-or-later", "BSD-3-Clause")]
    texts += [("copyright notice, this list", None), ("SPDX-License-Identifier: Unheard-Of", None)]
    rows = spark.createDataFrame([(i, t, "z") for i, (t, _) in enumerate(texts)], DOCS)
    found = {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(rows).collect()}
    wrong = [(texts[i][0][:200], name, found[i]) for i, (_, name) in enumerate(texts) if found[i] != ([name] if name else [])]
    assert not wrong, (len(wrong), wrong[:3])
    assert licenses.find_licenses(rows.limit(0)).count() == 0


def test_archive_round_trip(spark):
    pages = [(i, f"http://www.b{i % 5}.org/{i}?q=é", ["<p>same</p>", None, f"<p>{i}</p>\r\n\r\n"][i % 3]) for i in range(60)]
    pages += [(None, None, "<p>same</p>"), (0, "http://[bad", "<p>same</p>"), (61, "http://x.org/a%20b?q=1%2B1&r= s ", "x")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)
    captures = warc.write_archive(rows)
    order = [tuple(r) for r in captures.select(*warc.ORDER).collect()]
    assert order == sorted(order) and len(order) == len(pages)
    found = warc.read_archive(captures).collect()
    firsts = {r["record"]: r for r in found if r["type"] == "response"}
    digests = {base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(): len((h or "").encode()) for _, _, h in pages}
    assert {r["payload_digest"]: r["payload_bytes"] for r in firsts.values()} == digests and len(firsts) == len(digests)
    assert all(firsts[r["refers_to"]]["payload_digest"] == r["payload_digest"] for r in found if r["type"] == "revisit")
    assert sorted(r["url"] for r in found) == sorted(u or "" for _, u, _ in pages)
    assert warc.write_archive(rows.limit(0)).count() == 0


def test_loser_tree_merges():
    rnd = random.Random(3)
    for n in range(9):
        runs = [sorted((rnd.randrange(20),) for _ in range(rnd.randrange(9))) for _ in range(n)]
        assert list(warc.LoserTree(runs)) == sorted(x for r in runs for x in r)


def test_small_samples_of_many_rows_are_not_empty(spark, monkeypatch):
    lent = []

    class Practice(main_text.Practice):
        def __init__(self, texts, seed):
            lent.extend(texts)
            super().__init__(texts, seed)

    monkeypatch.setattr(main_text, "Practice", Practice)
    monkeypatch.setattr(main_text, "LENDING_PAGES", 1)
    main_text.train(spark.range(2_100_000).select(F.concat(F.lit("<p>page "), "id").alias("html")), practice_pages=20)
    assert len(lent) == 1 and lent[0].startswith("page ")
    monkeypatch.setattr(quality, "fitted", lambda features, labels: len(labels))
    labels = spark.range(20_000_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"))
    assert 0 < quality.train(labels.withColumn("text", F.lit("a")), labels, max_rows=15) < 50


@pytest.mark.parametrize("html", [
    "<html><head><title>t</title><meta charset=utf-8><style>p {}</style><p>one</p><div>two</div>",
    "<head><template><div>no</div></template><noscript><p>no</p></noscript><h1>one</h1><p>two",
    "<head><title>t</title>\n one<p>two", "<head><script>no</script></head><p>one<p>two", "<head><title>t</title><body><p>one<p>two"])
def test_heads_end_without_their_end_tag(html):
    assert ["".join(pieces).strip() for _, pieces, _ in dom.Page(html).blocks] == ["one", "two"]


def test_page_texts(spark):
    words = "some longer words that make up a paragraph of an article, as they do. "
    page = ('<html><head><title>t</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/b">B</a></li></ul></nav>'
            '<div class="cookie-notice"><p>We use cookies</p></div><article><h1>A &amp; B</h1><p><b>Lead {w}<br><p>{w}</p><p>{w}</p></article>'
            '<div id="comments"><p>{w}</p></div><footer>About</footer>').replace("{w}", words)
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<"), (5, "<p>" * 3000)], "page_id int, html string")
    trees = main_text.train(rows)
    found = {r[0]: r[1] for r in rows.select("page_id", main_text.main_text(F.col("html"), trees)).collect()}
    assert found[1].split("\n") == ["A & B", "Lead " + words.strip(), words.strip(), words.strip()]
    assert found[2] == found[3] == found[5] == ""


@pytest.mark.parametrize("seed", [5, 8])
def test_page_names_do_not_hide_the_article(seed):
    """Made-up pages whose names mislead or tell nothing; all hold the same article."""
    words = "some longer words that make up a paragraph of an article, as they do in most of the pages. " * 2
    article = "<h1>The title of it</h1>" + f"<p>{words}</p>" * 5
    comments = "".join('<div class="x7q"><b>Ann</b><p>I like this one, thank you.</p></div>' for _ in range(6))
    menu = '<nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>'
    pages = [
        f"<body><article>{article}</article></body>",
        f'<body class="has-sidebar"><article>{article}</article></body>',
        f'<body class="comments-open">{menu}<article>{article}</article><footer>About us</footer></body>',
        f'<body><article class="post tag-search">{article}</article></body>',
        f'<body id="login-theme"><div class="promo-free"><main>{article}</main></div></body>',
        f'<body class="ad-free"><div class="with-sidebar menu-left"><div class="content">{menu}<article>{article}</article></div></div></body>',
        f'<body><div class="css-1a2b"><div class="css-9zk">{article}</div><div class="css-77x">{comments}</div></div></body>',
    ]
    practice = main_text.Practice([words, "a few other words, for menus. " * 9], seed)
    trees = main_text.fitted([dom.Page(practice.page()) for _ in range(main_text.PRACTICE_PAGES)])
    expected = "\n".join(["The title of it", *[words.strip()] * 5])
    for html in pages:
        page = dom.Page(html)
        assert page.decoded(trees.log_odds(page.features())) == expected, html[:80]


def test_no_pages(spark):
    none = spark.createDataFrame([(1, "<p>x</p>")], "page_id int, html string").limit(0)
    assert none.select(main_text.main_text(F.col("html"), main_text.train(none))).count() == 0
