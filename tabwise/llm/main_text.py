"""The article text of web pages, by boosted trees over the page's elements.

Every block element gets features of its tag and attribute words, of its depth
and siblings, and of the text and links below it (see ``dom``). The trees tell how
likely it belongs to the article if the element around it does. So the choice
goes from the page inwards: an element is kept only within kept ones.

Pages come without labels, so the trees learn from practice pages: texts of the
given pages in layouts as they are common on the web, where each element's part
is known.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from html import escape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm.dom import ARTICLE, SURROUNDINGS, Page
from tabwise.llm.trees import BoostedTrees
from tabwise.sources.tables import read_table

#: Practice pages, and the pages of at most so many bytes that lend them their texts.
PRACTICE_PAGES, LENDING_PAGES, LENDING_BYTES = 700, 200, 100_000

#: Elements whose name alone tells what they hold.
OWN_TAGS = {"menu": ["nav"], "edge": ["footer"], "aside": ["aside"], "notice": ["dialog"], "form": ["form"]}


#: Names of whole pages and of topics, which say nothing about the element that has them.
MISLEADING = ["has-{}", "{}-open", "no-{}", "with-{}", "{}-enabled", "tag-{}", "category-{}", "post tag-{}"]


class Practice:
    """Writes pages whose containers say in ``data-kept`` whether they belong to the article.

    Names often tell nothing: some pages have generated ones only, and those of
    whole pages and articles may name surroundings. So the trees must also
    learn from where an element stands and what is in it.
    """

    def __init__(self, texts: list[str], seed: int):
        self.texts, self.random = texts or ["text"], random.Random(seed)
        self.generated = False

    def misled(self, share: float) -> str:
        """A name attribute that misleads, or none."""
        if self.random.random() >= share:
            return ""
        word = self.random.choice([w for words in SURROUNDINGS.values() for w in words])
        return f' class="{self.random.choice(MISLEADING).format(word)}"'

    def words(self, most: int) -> str:
        return escape(" ".join(self.random.choice(self.texts).split()[:self.random.randint(1, most)]))

    def paragraph(self, sizes: Sequence[int] = (8, 30, 150)) -> str:
        text = self.words(self.random.choice(sizes))
        if self.random.random() < 0.25:
            text += f' <a href="/x">{self.words(5)}</a> {self.words(20)}'
        return f"<p>{text}</p>"

    def container(self, tag: str, names: list[str], inner: str, kept: bool | None) -> str:
        name = self.random.choice(["{}", "site-{}", "{}-wrap", "{} block", "{}_12", "main-{}" if kept else "page-{}"])
        if self.generated and names:
            name = f"{self.random.choice(['css', 'sc', 'x'])}-{self.random.getrandbits(30):x}"
        named = self.misled(0.25) if kept is not False else ""
        named = named or f' {self.random.choice(["class", "id"])}="{name.format(self.random.choice(names))}"' if names else named
        return f'<{tag}{named}{"" if kept is None else f" data-kept={int(kept)}"}>{inner}</{tag}>'

    def comments(self) -> str:
        tag, name = self.random.choice(["div", "div", "li", "article"]), self.random.choice(["b", "span", "div", "h4"])
        one = [f"<{tag}><{name}>{self.words(2)}</{name}>{self.paragraph((4, 10, 30, 100))}</{tag}>" for _ in range(self.random.randint(1, 12))]
        return (f"<h3>{self.words(4)}</h3>" if self.random.random() < 0.4 else "") + "".join(one)

    def surroundings(self, kind: str) -> str:
        links = "".join(f'<li><a href="/x">{self.words(4)}</a></li>' for _ in range(self.random.randint(2, 12)))
        inner = {
            "menu": f"<ul>{links}</ul>",
            "comments": self.comments(),
            "form": f"<label>{self.words(4)}</label><input><p>{self.words(12)}</p>",
            "aside": self.random.choice([f"<h3>{self.words(4)}</h3><ul>{links}</ul>", self.paragraph() + self.paragraph()]),
        }.get(kind, self.random.choice([self.words(25), self.paragraph(), f"<p>{self.words(10)}</p><ul>{links}</ul>"]))
        if kind in OWN_TAGS and self.random.random() < 0.5:
            return self.container(self.random.choice(OWN_TAGS[kind]), [], inner, False)
        unnamed = kind == "menu" and self.random.random() < 0.2  # told by its links alone
        return self.container(self.random.choice(["div", "div", "section"]), [] if unnamed else SURROUNDINGS[kind], inner, False)

    def some(self, kinds: list[str], share: float) -> str:
        return "".join(self.surroundings(k) for k in kinds if self.random.random() < share)

    def article(self) -> str:
        title = "h1" if self.random.random() < 0.85 else "h2"
        parts = [f"<{title}>{self.words(12)}</{title}>"]
        if self.random.random() < 0.3:
            parts = [f"<header>{parts[0]}<p>{self.words(10)}</p></header>"]
        for _ in range(self.random.choice([0, 1, 2, 4, 8, 15, 30])):
            parts.append(self.paragraph())
            if self.random.random() < 0.15:
                items = "".join(f"<li>{self.words(15)}</li>" for _ in range(self.random.randint(2, 6)))
                parts.append(self.random.choice([f"<h2>{self.words(8)}</h2>", f"<ul>{items}</ul>", f"<blockquote>{self.paragraph()}</blockquote>",
                                                 f"<table><tr><td>{self.words(5)}</td><td>{self.words(5)}</td></tr></table>",
                                                 f"<pre>{self.words(20)}</pre>", f"<div>{self.paragraph()}</div>"]))
            if self.random.random() < 0.06 and not self.generated:  # else nothing would tell it from the article
                parts.append(self.surroundings(self.random.choice(["advert", "aside", "notice", "form"])))
        tag = self.random.choice(["article", "article", "main", "div", "div", "section"])
        names = ARTICLE if tag in ("div", "section") or self.random.random() < 0.3 else []
        return self.container(tag, names, "".join(parts), True)

    def page(self) -> str:
        self.generated = self.random.random() < 0.4
        site = self.words(6) if self.random.random() < 0.7 else f"<h1>{self.words(3)}</h1>"
        head = f"<header data-kept=0>{site}{self.some(['menu'], 0.5)}</header>" if self.random.random() < 0.4 else ""
        before = self.some(["notice", "menu", "form", "advert", "menu", "aside"], 0.4)
        after = self.some(["comments", "aside", "advert", "form", "notice", "edge"], 0.45)
        body = before + self.article() + after
        for _ in range(self.random.choice([0, 0, 1, 2])):
            body = self.container("div", self.random.choice([[], ["page", "wrapper", "container", "row", "main", "content"]]), body, None)
        return f"<html><body{self.misled(0.4)}>{head}{body}{self.some(['edge'], 0.7)}</body></html>"


def _labels(page: Page) -> np.ndarray:
    """Whether each element is part of the article or holds some of it."""
    kept = list(page.kept)
    for i in range(1, len(kept)):
        above = kept[page.parents[i]]
        kept[i] = above if kept[i] is None else kept[i] and above is not False
    for i in range(len(kept) - 1, 0, -1):
        if kept[i] and kept[page.parents[i]] is None:
            kept[page.parents[i]] = True
    return np.array([bool(k) for k in kept], float)


def fitted(pages: list[Page]) -> BoostedTrees:
    """Trees that learn from the elements whose surrounding element is kept: only about those they are asked."""
    rows, labels = [], []
    for page in pages:
        kept = _labels(page)
        asked = np.array([True, *(kept[p] > 0 for p in page.parents[1:])])
        rows.append(page.features()[asked])
        labels.append(kept[asked])
    return BoostedTrees(np.concatenate(rows), np.concatenate(labels))


def train(pages: DataFrame, html_col: str = "html", practice_pages: int = PRACTICE_PAGES, seed: int = 5) -> BoostedTrees:
    """Trees that tell articles from their surroundings, learned from practice pages.

    The LENDING_PAGES different pages with the smallest hashes lend their texts; only those reach the driver.
    """
    small = pages.select(F.col(html_col).alias("html"), F.xxhash64(html_col).alias("hash")).where(F.octet_length("html") <= LENDING_BYTES)
    lowest = [r["hash"] for r in small.select("hash").distinct().orderBy("hash").limit(LENDING_PAGES).collect()]
    lent = small.where(F.col("hash") <= lowest[-1]).dropDuplicates(["hash"]).collect() if lowest else []
    texts = sorted({"".join(pieces).strip() for r in lent for _, pieces, _ in Page(r["html"]).blocks} - {""})
    practice = Practice(texts, seed)
    return fitted([Page(practice.page()) for _ in range(practice_pages)])


def main_text(html: Column, trees: BoostedTrees) -> Column:
    """The article text of an HTML column, a line per block; empty if there is none or for NULL."""
    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            found = []
            for i in range(0, len(pages), 50):  # a few pages at once: enough for the trees, little in memory
                parsed = [Page(html) for html in pages.iloc[i:i + 50]]
                rows = [p.features() for p in parsed]
                odds = np.split(trees.log_odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
                found += [p.decoded(o) for p, o in zip(parsed, odds)]
            yield pd.Series(found, dtype="object")

    return extracted(F.coalesce(html, F.lit("")))


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The article text of all ``pages``; repeated rows each get theirs."""
    pages = read_table(spark, table_dir, "pages")
    text = main_text(F.col("html"), train(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
