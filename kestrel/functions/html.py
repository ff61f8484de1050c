"""Expressions that pull account ids out of crawled HTML, and request addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The account id embedded in a profile page's script data: "steamid":"<digits>".
PROFILE_ID = r'"steamid":"([0-9]+)"'
# An opening div tag (attributes included).
DIV_TAG = r"(?i)<div\b[^>]*>"
# Four ASCII digit runs joined by '/'; the fourth is the account id.
ECONOMY_ITEM = r"([0-9]+)/([0-9]+)/([0-9]+)/([0-9]+)"


def extract_profile_id(html: Column) -> Column:
    """Digits of the first ``"steamid":"<digits>"`` in the page; null when there is none."""
    return F.nullif(F.regexp_extract(html, PROFILE_ID, 1), F.lit(""))


def _attribute(tag: Column, name: str) -> Column:
    """The value of attribute ``name`` in one tag (double or single quotes), or ''."""
    double = F.regexp_extract(tag, rf'(?i)\s{name}\s*=\s*"([^"]*)"', 1)
    single = F.regexp_extract(tag, rf"(?i)\s{name}\s*=\s*'([^']*)'", 1)
    return F.when(double != "", double).otherwise(single)


def extract_showcase_id(html: Column) -> Column:
    """Account id from the first showcase item div with a usable ``data-economy-item``.

    Divs qualify when their class tokens include both ``showcase_slot`` and
    ``item_showcase_item``; empty or malformed attributes are skipped.
    """
    tags = F.regexp_extract_all(html, F.lit(DIV_TAG), 0)

    def usable(tag: Column) -> Column:
        tokens = F.split(F.trim(_attribute(tag, "class")), r"\s+")
        item = _attribute(tag, "data-economy-item")
        return (
            F.array_contains(tokens, "showcase_slot")
            & F.array_contains(tokens, "item_showcase_item")
            & item.rlike(ECONOMY_ITEM)
        )

    first = F.get(F.filter(tags, usable), 0)
    return F.nullif(F.regexp_extract(_attribute(first, "data-economy-item"), ECONOMY_ITEM, 4), F.lit(""))


def request_url(prefix: str, key: Column) -> Column:
    """``prefix`` immediately followed by the key's text (nothing trimmed or encoded)."""
    return F.concat(F.lit(prefix), key.cast("string"))


def without_trailing_slash(url: Column) -> Column:
    """The URL with one trailing '/' removed."""
    return F.regexp_replace(url, r"/\z", "")
