"""Property tests: the loan field expressions agree with a plain-Python reading of each rule."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.functions import loan_fields as L

# Characters that exercise the rules: digits, signs, dots, exponents, spaces, tabs,
# line breaks, percent signs, letters and a non-ASCII digit.
ALPHABET = "0123456789+-.eE \t\n%RENTmonths٣"
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=50, max_size=120)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
WS = "[ \t\n\r\f\v]"


def strict_integer(s):
    if s is None or not re.fullmatch(rf"{WS}*[+-]?[0-9]+{WS}*", s):
        return None
    v = int(s.strip(" \t\n\r\f\v"))
    return v if -(2**63) <= v < 2**63 else None


def digits_or_zero(s):
    if s is not None and re.fullmatch(r"[0-9]+", s):
        v = int(s)
        return v if v < 2**63 else None
    return 0


def percent(s):
    if s is None:
        return None
    t = s.replace("%", "")
    if not re.fullmatch(rf"{WS}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{WS}*", t):
        return None
    return float(t.strip(" \t\n\r\f\v"))


def term(s):
    return None if s is None else strict_integer(s.replace(" months", ""))


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[1] for r in sorted(df.select("i", expr(df["s"]).alias("o")).collect())]


@SETTINGS
@given(values=TEXTS)
def test_integer_rules(spark, values):
    values = values + [None, "", " 12 ", "+7", "-5", "4.0", "١٢"]
    assert evaluate(spark, values, L.strict_integer) == [strict_integer(v) for v in values]
    assert evaluate(spark, values, L.digits_or_zero) == [digits_or_zero(v) for v in values]


@SETTINGS
@given(values=TEXTS)
def test_rate_and_term_rules(spark, values):
    values = values + [None, " 12.25%", "12.%", ".5", "1e3", "1e310", "-1e310", " 60 months", " 48 months", "nan"]
    got = evaluate(spark, values, L.parse_percent)
    want = [percent(v) for v in values]
    # Numbers too large for a double are infinite and must be equal.
    assert all(g == w or (g is not None and w is not None and abs(g - w) <= 1e-9 * max(1, abs(w)) < np.inf)
               for g, w in zip(got, want))
    terms = [None if v is None else v.strip() for v in values]
    assert evaluate(spark, terms, L.parse_term) == [
        None if (t := term(v)) is None or not -(2**31) <= t < 2**31 else t for v in terms
    ]


@SETTINGS
@given(values=st.lists(st.from_regex(r"\A[ \t]?[+-]?[0-9]{0,4}(\.[0-9]{0,3})?[ \t]?\Z", fullmatch=True),
                       min_size=50, max_size=120))
def test_float_path_numbers(spark, values):
    values = values + [None, "", "n/a", "55.3"]
    ok = evaluate(spark, values, L.float_text_ok)
    got = evaluate(spark, values, L.float_value)
    for v, k, g in zip(values, ok, got):
        t = None if v is None else v.strip(" \t")
        readable = v is None or v == "" or bool(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t or ""))
        assert k == readable, v
        if readable:
            want = 0.0 if not v else float(np.float32(float(t)))
            assert g == want, v
