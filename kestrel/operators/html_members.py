"""Online members of community member-listing pages.

Finding the profile link needs the element tree of the page (a link three divs below
each member div), which regular expressions cannot follow reliably, so each page is
parsed inside ``mapInPandas``. One page
gives many rows; pages are independent, so the work spreads over all tasks.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators import page_parser
from kestrel.operators.page_parser import PageParser

# Python workers receive this code with the task, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(page_parser)

MEMBER_SCHEMA = "page_id BIGINT, position BIGINT, profile_url STRING"
# Elements that never have children or an end tag.
VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}


class _Elements(PageParser):
    """The elements of a page in document order; unclosed ones end with their parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.attrs: list[dict[str, str | None]] = []
        self.ends: list[int | None] = []  # the first element behind each one's descendants; null while it is open
        self.places: dict[str, list[int]] = defaultdict(list)
        self.stack: list[tuple[str, int]] = []
        self.open = Counter()

    def handle_starttag(self, tag, attrs):
        place = len(self.attrs)
        self.attrs.append(dict(attrs))
        self.places[tag].append(place)
        if tag in VOID_TAGS:
            self.ends.append(place + 1)
        else:
            self.ends.append(None)
            self.stack.append((tag, place))
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        ended = None if self.open[tag] else tag
        while ended != tag:
            ended, place = self.stack.pop()
            self.open[ended] -= 1
            self.ends[place] = len(self.attrs)

    def first_within(self, tag: str, place: int | None) -> int | None:
        """The first descendant named ``tag`` of the element at ``place``."""
        if place is None:
            return None
        found = self.places[tag]
        at = bisect_right(found, place)
        end = self.ends[place]
        return found[at] if at < len(found) and (end is None or found[at] < end) else None


def online_profile_links(html: str, host: str) -> list[str | None]:
    """Profile links of online or in-game members, in document order."""
    page = _Elements()
    page.read(html)
    onclick = re.compile(r"top\.location\.href='" + re.escape(host) + r"/id/[A-Za-z0-9_]+'")
    links = []
    for place in page.places["div"]:
        attrs = page.attrs[place]
        if not any("online" in t or "in-game" in t for t in (attrs.get("class") or "").split()):
            continue
        if not onclick.search(attrs.get("onclick") or ""):
            continue
        inner = place
        for tag in ("div", "div", "div", "a"):
            inner = page.first_within(tag, inner)
        links.append(None if inner is None else page.attrs[inner].get("href"))
    return links


def extract_online_profiles(pages: DataFrame, host: str) -> DataFrame:
    """``(page_id, position, profile_url)`` for each qualifying member of each listing page."""
    listings = pages.where(F.col("url").contains("/members?p=")).select("page_id", "html")

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for page_id, html in zip(batch["page_id"], batch["html"]):
                for position, link in enumerate(online_profile_links(html or "", host), start=1):
                    out.append((page_id, position, link))
            yield pd.DataFrame(out, columns=["page_id", "position", "profile_url"]).astype(
                {"page_id": "int64", "position": "int64"}
            )

    return listings.mapInPandas(parse, MEMBER_SCHEMA)
