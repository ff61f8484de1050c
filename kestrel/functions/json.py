"""JSON decoding expressions built on Spark's VARIANT type.

``try_parse_json`` validates and decodes text JVM-side; ``schema_of_variant`` tells the
JSON type of a value, so a field of the wrong type can be nulled without failing the
row. Paths are literal JSON paths (``$.response.games``).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JSON kinds and the variant type names Spark reports for them.
_KIND_NAMES = {
    "string": ["STRING"],
    "bigint": ["BIGINT"],
    "boolean": ["BOOLEAN"],
}


# A text is put between these keys, which no payload has, so that one that closes its
# place early or adds members of its own is told from a single value.
_VALUE, _END = "kestrel:value", "kestrel:end"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let VARIANT parsing take objects that repeat a key (the last one counts), which JSON allows."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(text: Column) -> Column:
    """The text as a VARIANT, or null when it is not exactly one valid JSON value."""
    held = F.try_parse_json(F.concat(F.lit('{"%s":' % _VALUE), text, F.lit(',"%s":0}' % _END)))
    members = F.variant_get(held, "$", "map<string,variant>")
    whole = F.array_sort(F.map_keys(members)) == F.array(F.lit(_END), F.lit(_VALUE))
    return F.when(whole, F.element_at(members, _VALUE))


# In valid JSON a bare number is the whole text or follows one of these marks. This quick
# search spares texts without any from being rewritten.
_IS_NUMBER, _HAS_NUMBER = r"^\s*+-?[0-9]", r"[:,\[]\s*+-?[0-9]"
# Every bare number outside of quoted text; what comes before it is kept.
_NUMBER = r'''\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'''


def numbers_as_text(text: Column) -> Column:
    """Valid JSON with its numbers in quotes, so that decoding keeps their digits as written."""
    return F.when(text.rlike(_HAS_NUMBER) | text.rlike(_IS_NUMBER), F.regexp_replace(text, _NUMBER, '$1"$2"')).otherwise(text)


def kind(value: Column) -> Column:
    """Spark's type name of a VARIANT (``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ...)."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    """True when the VARIANT holds a JSON object (never null)."""
    return F.coalesce(kind(value).startswith("OBJECT"), F.lit(False))


def is_array(value: Column) -> Column:
    """True when the VARIANT holds a JSON array (never null)."""
    return F.coalesce(kind(value).startswith("ARRAY"), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object (white space around it allowed; never null).

    The text is parsed once, as the first of two array items: only if it is a single value
    does the second one follow it. Its members are not taken apart.
    """
    held = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"%s"]' % _END)))
    return F.coalesce(text.rlike(r"^\s*\{") & (F.try_variant_get(held, "$[1]", "string") == _END), F.lit(False))


def member(value: Column, path: str) -> Column:
    """The VARIANT at ``path`` below ``value`` (null when absent)."""
    return F.variant_get(value, path, "variant")


def typed(value: Column, path: str, type_name: str) -> Column:
    """The value at ``path`` when its JSON type is ``type_name``; otherwise null."""
    node = member(value, path)
    return F.when(kind(node).isin(*_KIND_NAMES[type_name]), F.variant_get(node, "$", type_name))


def object_members(value: Column) -> Column:
    """A JSON object as ``MAP<STRING, VARIANT>`` (null for other kinds)."""
    return F.when(is_object(value), F.variant_get(value, "$", "map<string,variant>"))


def array_items(value: Column, path: str) -> Column:
    """The JSON array at ``path`` as ``ARRAY<VARIANT>`` (null when absent or not an array)."""
    node = member(value, path)
    return F.when(is_array(node), F.variant_get(node, "$", "array<variant>"))
