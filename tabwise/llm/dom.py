"""The block elements of a web page, with what tells an article from its surroundings."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

#: Elements that never hold an article's text.
SILENT = {"head", "title", "script", "style", "noscript", "template", "svg", "iframe", "object", "button", "select",
          "textarea", "audio", "video", "canvas", "map", "datalist", "dialog"}

#: Elements that can stand in a head: those that hold something, and the others.
HEAD_HOLDERS = {"title", "script", "style", "noscript", "noframes", "template"}
HEAD_MARKS = {"html", "head", "meta", "link", "base", "basefont", "bgsound"}

#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

#: Elements inside a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var"}

#: What a start tag ends if it is open: the elements, and those that the search for them stops at.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
}

#: Words in tags, classes, ids and roles that name surroundings, by kind, and those that name an article.
SURROUNDINGS = {
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager tabs toc".split(),
    "edge": "footer foot masthead banner topbar copyright legal colophon".split(),
    "aside": "sidebar aside widget related recommended popular trending share sharing social tags complementary promoted".split(),
    "notice": "cookie cookies consent notice alert popup modal overlay gdpr newsletter subscribe signup paywall warning".split(),
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion".split(),
    "form": "form login search register feedback".split(),
    "comments": "comment comments reply replies discussion disqus respond responses reviews".split(),
}
ARTICLE = "article content main post entry story text articlebody".split()
_NAMES = {w: 1 for words in SURROUNDINGS.values() for w in words} | {w: 2 for w in ARTICLE} | {"header": 3}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

FEATURES = ["surroundings", "article", "header", "surroundings_above", "article_above", "depth", "text", "text_share",
            "link_share", "stops", "children", "siblings", "place", "sibling_share", "paragraphs", "text_per_child",
            "paragraph", "heading", "list", "parent_links", "titles", "after_title", "alike"]


class Page(HTMLParser):
    """Parses a page, broken markup included.

    ``blocks`` has the pieces of text in page order, each with the number of
    its block element; an element comes after its parent.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.kept = ["html"], [-1], [(0, 0, 0)], [None]
        self.blocks: list[list] = []
        self._open: list[tuple[str, int]] = [("html", 0)]
        self._silent: list[str] = []
        self._links, self._new = 0, True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        # The tags </head> and <body> may be left out: what can't stand in a head ends it.
        if tag == "body" and self._silent[:1] == ["head"] or self._silent == ["head"] and tag not in HEAD_HOLDERS | HEAD_MARKS:
            self._silent.clear()
        if self._silent:
            if tag in HEAD_HOLDERS if self._silent == ["head"] else tag == self._silent[-1]:
                self._silent.append(tag)
            return
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID or tag == "html":
            self._new |= tag == "hr"
            return
        if tag in SILENT:
            self._silent.append(tag)
            self._new |= tag not in ("script", "style", "svg")
            return
        if tag in INLINE:
            self._links += tag == "a"
            self._open.append((tag, self._open[-1][1]))
            return
        self._end({"p"}, {"td", "th", "table", "html", "body"} if tag != "table" else {"html"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        named = [_NAMES.get(tag, 0)]
        for name, value in attrs:
            if value and name in ("class", "id", "role", "itemprop") and tag != "body":  # a body's names tell of the page
                named += [_NAMES.get(w.lower(), 0) for w in _WORD.findall(value)]
            elif name == "data-kept":
                self.kept.append(value == "1")
        self._open.append((tag, len(self.tags)))
        self.tags.append(tag)
        self.parents.append(self._open[-2][1])
        self.names.append((named.count(1), named.count(2), named.count(3)))
        if len(self.kept) < len(self.tags):
            self.kept.append(None)
        self._new = True

    def _end(self, tags, stops):
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in tags:
                self._links -= sum(t == "a" for t, _ in self._open[i:])
                del self._open[i:]
                self._new = True
                return
            if self._open[i][0] in stops:
                return

    def handle_endtag(self, tag):
        if self._silent:
            if tag == self._silent[-1]:
                self._silent.pop()
            elif tag == self._silent[0] == "head":
                self._silent.clear()
            return
        if tag in INLINE:
            for i in range(len(self._open) - 1, 0, -1):
                if self._open[i][0] == tag:
                    self._links -= tag == "a"
                    del self._open[i]
                    return
                if self._open[i][0] not in INLINE:
                    return
        else:
            self._end({tag}, set())

    def handle_data(self, data):
        if self._silent == ["head"] and data.strip(" \t\n\f\r"):
            self._silent.clear()
        if self._silent:
            return
        node = self._open[-1][1]
        if self._new or not self.blocks or self.blocks[-1][0] != node:
            self.blocks.append([node, [], 0])
            self._new = False
        self.blocks[-1][1].append(data)
        if self._links:
            self.blocks[-1][2] += len(data)

    def features(self) -> np.ndarray:
        """A row per block element; see FEATURES.

        Names that an element has pass to what is in it, but not from elements
        around the title or around nearly all text: they tell of the page
        (``<body class="has-sidebar">``) or of a topic, not of a part.
        """
        n = len(self.tags)
        text, links, stops, paragraphs, children = ([0] * n for _ in range(5))
        titles = [int(tag == "h1") for tag in self.tags]
        first_title = titles.index(1) if 1 in titles else n
        same: list[dict[str, int]] = [{} for _ in range(n)]
        for node, pieces, linked in self.blocks:
            joined = "".join(pieces)
            if not joined.isspace():
                text[node] += len(joined)
                links[node] += linked
                stops[node] += joined.count(".") + joined.count(",") + joined.count("。")
        place, depth, above, within = [0] * n, [0] * n, [0] * n, [0] * n
        for i in range(1, n):
            parent, tag = self.parents[i], self.tags[i]
            place[i], children[parent] = children[parent], children[parent] + 1
            depth[i] = depth[parent] + 1
            paragraphs[i] += tag == "p"
            if tag != "p":
                same[parent][tag] = same[parent].get(tag, 0) + 1
        for i in range(n - 1, 0, -1):
            for sums in (text, links, stops, paragraphs, titles):
                sums[self.parents[i]] += sums[i]
        for i in range(1, n):
            parent = self.parents[i]
            page_wide = titles[parent] or text[parent] > 0.95 * text[0]
            above[i] = above[parent] + (0 if page_wide else self.names[parent][0])
            within[i] = within[parent] + self.names[parent][1]
        rows = []
        for i, tag in enumerate(self.tags):
            parent = max(self.parents[i], 0)
            size = max(text[i], 1)
            rows.append((*self.names[i], above[i], within[i], min(depth[i], 12), size, text[i] / max(text[0], 1), links[i] / size,
                         stops[i] / size, children[i], children[parent], place[i] / max(children[parent], 1),
                         text[i] / max(text[parent], 1), paragraphs[i], text[i] / (children[i] + 1), tag == "p",
                         tag[0] == "h" and tag[1:].isdigit(), tag in ("ul", "ol", "li", "menu"), links[parent] / max(text[parent], 1),
                         min(titles[i], 2), i > first_title, max(same[i].values(), default=0)))
        return np.array(rows, float)

    def decoded(self, odds: np.ndarray) -> str:
        """The text of the elements that are likelier kept than not, given that all around them are kept."""
        chosen = (odds > 0).tolist()
        chosen[0] = True
        for i in range(1, len(chosen)):
            chosen[i] = chosen[i] and chosen[self.parents[i]]
        lines = (" ".join("".join(pieces).split()) for node, pieces, _ in self.blocks if chosen[node])
        return "\n".join(line for line in lines if line)
