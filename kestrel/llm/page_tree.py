"""A page's block elements as a tree, with the features a content classifier needs."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np

from kestrel.operators.page_parser import PageParser

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
UNSEEN = frozenset("script style title template noscript svg iframe object select textarea button audio video canvas map".split())
CLOSED_BY = {  # open elements that a start tag ends, and the elements beyond which it does not look
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
# Words in tags, classes, ids and roles that tell what an element is for.
PURPOSES = {
    "main": "article main content post entry story body text prose",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc tabs tags",
    "head": "header head masthead banner topbar top logo brand",
    "foot": "footer foot copyright legal bottom colophon",
    "side": "sidebar side aside widget widgets related recommended rail more trending",
    "notice": "notice cookie cookies consent alert popup modal overlay newsletter subscribe gdpr message",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion",
    "form": "form login signin signup register search field",
    "comment": "comment comments reply replies respond discussion disqus thread reviews",
    "share": "share sharing social follow buttons",
}
PURPOSE_OF = {w: i for i, words in enumerate(PURPOSES.values()) for w in words.split()}
FEATURES = 2 * len(PURPOSES) + 19
# What an article may hold besides its text.
ASIDES = {list(PURPOSES).index(name) for name in ("menu", "notice", "advert", "form", "comment", "share")}
DEEPEST = 512  # open elements; as in browsers, deeper ones count as text of the last


@dataclass
class Element:
    """A block element, or a run of text beside other blocks (tag ``#text``)."""

    tag: str
    parent: int
    depth: int
    purposes: set[int] = field(default_factory=set)
    text: str = ""
    linked: int = 0
    main: bool = False


class _Builder(PageParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("#page", -1, 0)]
        self.open = [0]
        self.run: list[str] = []
        self.linked = 0
        self.unseen: list[tuple[str, int]] = []  # open unseen elements, and how many blocks were open around each
        self.in_link = False
        self.deeper: Counter[str] = Counter()  # open blocks beyond the deepest

    def flush(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            at = self.open[-1]
            self.elements.append(Element("#text", at, self.elements[at].depth + 1, text=text, linked=min(self.linked, len(text))))
        self.run, self.linked = [], 0

    def close_to(self, place: int) -> None:
        self.flush()
        del self.open[place:]
        self.unseen = [u for u in self.unseen if u[1] <= place]
        self.in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNSEEN and len(self.unseen) < DEEPEST:
            self.unseen.append((tag, len(self.open)))
        elif tag == "body":
            self.unseen = []
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.run.append(" ")
        if tag not in BLOCKS:
            return
        if len(self.open) > DEEPEST:
            self.deeper[tag] += 1
            self.run.append(" ")
            return
        self.flush()
        ends, within = CLOSED_BY.get(tag, (set(), set()))
        outermost = self.unseen[-1][1] if self.unseen else 1  # a start tag in an unseen element ends nothing around it
        for place in range(len(self.open) - 1, outermost - 1, -1):
            name = self.elements[self.open[place]].tag
            if name in ends or name == "p":
                self.close_to(place)
                break
            if name in within or not ends:
                break
        words = ["" if tag == "body" else tag, *(w for k, v in attrs if k in ("class", "id", "role", "aria-label") and v for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", v).lower()))]
        above = self.elements[self.open[-1]]
        purposes = {PURPOSE_OF[w] for w in words if w in PURPOSE_OF}
        main = above.main or tag in ("article", "main") or ("data-main", None) in attrs
        self.elements.append(Element(tag, self.open[-1], above.depth + 1, purposes, main=main and not purposes & ASIDES))
        if tag != "hr":
            self.open.append(len(self.elements) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in UNSEEN:
            for place in range(len(self.unseen) - 1, -1, -1):
                if self.unseen[place][0] == tag:
                    del self.unseen[place:]
                    break
        elif tag == "a":
            self.in_link = False
        elif self.deeper[tag]:
            self.deeper[tag] -= 1
            self.run.append(" ")
        elif tag in BLOCKS:
            for place in range(len(self.open) - 1, 0, -1):
                if self.elements[self.open[place]].tag == tag:
                    self.close_to(place)
                    break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.run.append(data)
            self.linked += len(data) if self.in_link else 0


def parse(html: str) -> list[Element]:
    """The elements in page order, parents first. Broken markup gives some tree, never an error."""
    builder = _Builder()
    builder.read(html)
    builder.flush()
    for e in builder.elements:
        if e.tag == "#text":
            e.main = builder.elements[e.parent].main
    return builder.elements


def features(elements: list[Element]) -> np.ndarray:
    """A row for each element: purposes of it and of those around it, subtree density, depth and siblings."""
    n = len(elements)
    parent = np.array([e.parent for e in elements])
    own, around = np.zeros((n, len(PURPOSES))), np.zeros((n, len(PURPOSES)))
    size, linked, marks, count, runs = (np.zeros(n) for _ in range(5))
    for i, e in enumerate(elements):
        own[i, list(e.purposes)] = 1
        size[i], linked[i], count[i], runs[i] = len(e.text), e.linked, 1, bool(e.text)
        marks[i] = e.text.count(".") + e.text.count(",")
        if i:
            around[i] = np.maximum(around[e.parent], own[e.parent])
    alone, children, order = size.copy(), np.zeros(n), np.zeros(n)
    for i in range(n - 1, 0, -1):
        p = parent[i]
        for total in (size, linked, marks, count, runs):
            total[p] += total[i]
        children[p] += 1
        order[i] = children[p]  # counted from the last sibling
    above = np.maximum(parent, 0)
    siblings = children[above]
    tags = [e.tag for e in elements]
    around_size, around_links = size[above] - size, linked[above] - linked
    rest = [[e.depth for e in elements], np.log1p(size), linked / (size + 1), marks / (size + 1) * 50, np.log1p(size / count), np.log1p(alone), np.log1p(count),
            runs / count, children, siblings, order / np.maximum(siblings, 1), np.log1p(around_size), around_links / (around_size + 1), size / (size[above] + 1),
            size / (size[0] + 1), [t == "p" for t in tags], [t[0] == "h" and t[1:].isdigit() for t in tags], [t == "li" for t in tags], [t == "#text" for t in tags]]
    return np.column_stack((own, around, np.array(rest, float).T))
