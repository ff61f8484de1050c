"""Reading web pages, however broken, in time proportional to their size."""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Python refuses to read longer decimal numbers; no character has such a number.
ENDLESS_REFERENCE = re.compile(r"&#[0-9]{1000,}")


class PageParser(HTMLParser):
    """An ``HTMLParser`` that takes one whole page and never fails on its content.

    As in browsers, an unknown ``<![...>`` is a comment, and a tag or comment that never
    closes swallows the rest of the page.
    """

    def read(self, html: str) -> None:
        """Parse a whole page."""
        self.feed(ENDLESS_REFERENCE.sub("&#9999999", html))
        self.close()

    def _rest_if_open(self, end: int) -> int:
        return len(self.rawdata) if end < 0 else end

    def parse_starttag(self, i: int) -> int:
        return self._rest_if_open(super().parse_starttag(i))

    def parse_endtag(self, i: int) -> int:
        return self._rest_if_open(super().parse_endtag(i))

    def parse_comment(self, i: int, report: bool = True) -> int:
        return self._rest_if_open(super().parse_comment(i, report))

    def parse_pi(self, i: int) -> int:
        return self._rest_if_open(super().parse_pi(i))

    def parse_html_declaration(self, i: int) -> int:
        if self.rawdata.startswith("<![", i) and not self.rawdata.startswith("<![CDATA[", i):
            return self._rest_if_open(self.parse_bogus_comment(i))
        return self._rest_if_open(super().parse_html_declaration(i))
