"""Loan-application cleaning, model requests, features and quarantine.

Two cleaning rule sets exist. The *integer* path deletes non-ASCII characters, needs
nine keys and reads most fields as integers (non-digit text becomes 0). The *float*
path parses the text as is, keeps eleven text fields, repairs four, and converts to
32-bit floats for the model. Both keep the message key ``(topic_partition,
kafka_offset)`` so every accepted or rejected message can be traced. Each path is one
``select`` over the messages; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions import json as J
from kestrel.functions import loan_fields as L
from kestrel.operators.barrier import settle

KEY = ["topic_partition", "kafka_offset"]
LOAN_FIELDS = [
    "member_id", "annual_inc", "bc_open_to_buy", "total_il_high_credit_limit", "bc_util", "dti",
    "int_rate", "term", "loan_amnt", "fund_rate", "funded_amnt",
]
TEXT_SCHEMA = ", ".join(f"{name} STRING" for name in LOAN_FIELDS)
# Keys the integer path cannot do without (dti and fund_rate are forced to 0).
INTEGER_REQUIRED = [
    "member_id", "annual_inc", "bc_open_to_buy", "total_il_high_credit_limit", "bc_util",
    "int_rate", "term", "loan_amnt", "funded_amnt",
]
# Keys the float path cannot do without.
FLOAT_REQUIRED = ["member_id", "annual_inc", "int_rate", "term", "funded_amnt"]
# Model request fields, in request order (term is an integer, the rest 32-bit floats).
REQUEST_FIELDS = [
    "bc_open_to_buy", "total_il_high_credit_limit", "annual_inc", "bc_util", "dti",
    "int_rate", "term", "loan_amnt", "fund_rate", "funded_amnt",
]
FLOAT_REQUEST_FIELDS = [f for f in REQUEST_FIELDS if f != "term"]


def _parsed(messages: DataFrame, text: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """``KEY, _ok, _f``: whether the text is one JSON object, and its eleven fields as text (numbers as written)."""
    texts = messages.select(*KEY, *keep, text.alias("_text"))
    ok = J.is_json_object(F.col("_text"))
    return texts.select(*KEY, *keep, ok.alias("_ok"), F.from_json(J.numbers_as_text(F.col("_text")), TEXT_SCHEMA).alias("_f"))


def _first_reason(*cases: tuple[Column, str]) -> Column:
    out = None
    for cond, reason in cases:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


# Integer path -------------------------------------------------------------------------

def integer_path(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message with its integer-path fields and its first failing reason (or null).

    Reasons in order: ``bad_json``, ``missing_field``, ``bad_number``, ``out_of_range``
    (member id, income or funded amount outside signed 32 bits). ``keep`` names message
    columns to carry along (e.g. ``kafka_ts``).
    """
    parsed = _parsed(messages, L.strip_non_ascii(F.col("value")), keep)
    f = {name: F.col(f"_f.{name}") for name in LOAN_FIELDS}
    typed = parsed.select(
        *KEY,
        *keep,
        "_ok",
        *[f[n].isNull().alias(f"_null_{n}") for n in INTEGER_REQUIRED],
        L.is_strict_integer(f["member_id"]).alias("_member_ok"),
        L.strict_integer(f["member_id"]).alias("member_id"),
        L.digits_or_zero(f["annual_inc"]).alias("annual_inc"),
        L.digits_or_zero(f["bc_open_to_buy"]).alias("bc_open_to_buy"),
        L.digits_or_zero(f["total_il_high_credit_limit"]).alias("total_il_high_credit_limit"),
        L.digits_or_zero(f["bc_util"]).alias("bc_util"),
        F.lit(0).cast("bigint").alias("dti"),
        L.is_decimal(L.without(f["int_rate"], "%")).alias("_rate_ok"),
        L.parse_percent(f["int_rate"]).alias("int_rate"),
        L.is_strict_integer(L.without(f["term"], " months")).alias("_term_ok"),
        L.parse_term(f["term"]).alias("term"),
        L.is_strict_integer(f["loan_amnt"]).alias("_loan_ok"),
        L.strict_integer(f["loan_amnt"]).alias("loan_amnt"),
        F.lit(0).cast("bigint").alias("fund_rate"),
        L.is_strict_integer(f["funded_amnt"]).alias("_funded_ok"),
        L.strict_integer(f["funded_amnt"]).alias("funded_amnt"),
    )
    c = F.col
    missing = None
    for n in INTEGER_REQUIRED:
        missing = c(f"_null_{n}") if missing is None else missing | c(f"_null_{n}")
    bad_number = ~(c("_member_ok") & c("_rate_ok") & c("_term_ok") & c("_loan_ok") & c("_funded_ok")) | c(
        "term"
    ).isNull() | c("int_rate").isNull()
    # Text that is a valid integer but does not fit 64 bits is out of range as well.
    out_of_range = (
        c("member_id").isNull() | c("loan_amnt").isNull() | c("funded_amnt").isNull() | c("annual_inc").isNull()
        | ~L.in_int32(c("member_id")) | ~L.in_int32(c("annual_inc")) | ~L.in_int32(c("funded_amnt"))
    )
    reason = _first_reason(
        (~c("_ok"), "bad_json"), (missing, "missing_field"), (bad_number, "bad_number"), (out_of_range, "out_of_range")
    )
    fits_bigint = c("member_id").isNotNull() & c("loan_amnt").isNotNull() & c("funded_amnt").isNotNull() & c(
        "annual_inc"
    ).isNotNull()
    return settle(typed.select(*KEY, *keep, *LOAN_FIELDS, reason.alias("reason"), fits_bigint.alias("_fits")))


def clean_loans_integer(messages: DataFrame) -> DataFrame:
    """Messages that pass the integer rules, as eleven typed fields.

    32-bit range is not required here (that is an output rule of the stream).
    """
    p = integer_path(messages)
    ok = F.col("reason").isNull() | ((F.col("reason") == "out_of_range") & F.col("_fits"))
    return p.where(ok).select(*KEY, *LOAN_FIELDS)


# Float path ---------------------------------------------------------------------------

def float_path(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message with its repaired text fields and flags for the later checks."""
    parsed = _parsed(messages, F.col("value"), keep)
    f = {name: F.col(f"_f.{name}") for name in LOAN_FIELDS}
    repaired = {
        **f,
        "int_rate": L.java_trim(L.without(f["int_rate"], "%")),
        "term": L.java_trim(L.without(f["term"], " months")),
        "dti": F.lit("0"),
        "annual_inc": L.zero_if_contains(f["annual_inc"], "RENT"),
    }
    return settle(parsed.select(*KEY, *keep, "_ok", *[repaired[n].alias(n) for n in LOAN_FIELDS]))


def clean_loans_float(messages: DataFrame) -> DataFrame:
    """Parsed messages with the eleven float-path text fields (four of them repaired)."""
    return float_path(messages).where("_ok").select(*KEY, *LOAN_FIELDS)


def _request_checks(cleaned: DataFrame) -> DataFrame:
    c = F.col
    missing = None
    for n in FLOAT_REQUIRED:
        missing = c(n).isNull() if missing is None else missing | c(n).isNull()
    numbers_ok = None
    for n in FLOAT_REQUEST_FIELDS:
        ok = L.float_text_ok(c(n))
        numbers_ok = ok if numbers_ok is None else numbers_ok & ok
    term_ok = L.term_text_ok(c("term")) & L.term_value(c("term")).isNotNull()
    request_reason = _first_reason((missing, "missing_field"), (~(numbers_ok & term_ok), "bad_number"))
    return cleaned.withColumn("_request_reason", request_reason)


def model_request(cleaned: DataFrame) -> DataFrame:
    """Float-path cleaned loans as model requests: nine 32-bit floats and an integer term.

    Rows with a missing required field or unreadable number give nothing; ``member_id``
    is not part of the request.
    """
    checked = _request_checks(cleaned).where(F.col("_request_reason").isNull())
    values = [L.float_value(F.col(n)).alias(n) if n != "term" else L.term_value(F.col(n)).alias(n)
              for n in REQUEST_FIELDS]
    return checked.select(*KEY, *values)


def float_outcomes(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message with float-path request values, output integers and first failing reason."""
    checked = _request_checks(float_path(messages, keep))
    c = F.col
    outputs = {n: c(n).rlike(L.BARE_INTEGER) for n in ("member_id", "annual_inc", "funded_amnt")}
    output_ok = outputs["member_id"] & outputs["annual_inc"] & outputs["funded_amnt"]
    ints = {n: c(n).try_cast("bigint") for n in outputs}
    in_range = None
    for n, v in ints.items():
        ok = v.isNotNull() & L.in_int32(v)
        in_range = ok if in_range is None else in_range & ok
    reason = (
        F.when(~c("_ok"), F.lit("bad_json"))
        .when(c("_request_reason").isNotNull(), c("_request_reason"))
        .when(~F.coalesce(output_ok, F.lit(False)), F.lit("bad_number"))
        .when(~F.coalesce(in_range, F.lit(False)), F.lit("out_of_range"))
    )
    values = [L.float_value(c(n)).alias(n) if n != "term" else L.term_value(c(n)).alias(n) for n in REQUEST_FIELDS]
    return settle(checked.select(
        *KEY,
        *keep,
        *values,
        ints["member_id"].try_cast("int").alias("out_member_id"),
        ints["annual_inc"].try_cast("int").alias("out_annual_inc"),
        ints["funded_amnt"].try_cast("int").alias("out_funded_amnt"),
        reason.alias("reason"),
    ))


# Quarantine ---------------------------------------------------------------------------

def path_outcomes(messages: DataFrame) -> DataFrame:
    """``(topic_partition, kafka_offset, path, reason)`` for every message and both paths;
    ``reason`` is null when the path accepts the message."""
    integer = integer_path(messages).select(*KEY, F.lit("integer").alias("path"), "reason")
    floats = float_outcomes(messages).select(*KEY, F.lit("float").alias("path"), "reason")
    return integer.unionByName(floats)


def loan_rejects(messages: DataFrame) -> DataFrame:
    """One row per message and path that refuses it, with the first reason that applies."""
    return path_outcomes(messages).where(F.col("reason").isNotNull())


def loan_reject_summary(messages: DataFrame) -> DataFrame:
    """Messages per path and outcome ('accepted' or the reject reason)."""
    return path_outcomes(messages).groupBy(
        "path", F.coalesce("reason", F.lit("accepted")).alias("reason")
    ).agg(F.count(F.lit(1)).alias("messages"))


# Features and payloads ----------------------------------------------------------------

def template_values(template: DataFrame) -> list[tuple[str, float | None]]:
    """The default feature row as ``[(column, value), ...]`` in table order.

    The template is a single row (checked), so bringing it to the driver is bounded.
    """
    first_two = template.limit(2).collect()
    if len(first_two) != 1:
        raise ValueError(f"the feature template must hold exactly one row, found {len(first_two)}")
    row = first_two[0]
    return [(name, None if row[name] is None else float(row[name])) for name in template.columns]


def feature_overrides(requests_prefix: str = "") -> dict[str, Column]:
    """The ten template columns a request overwrites, as expressions over request columns."""
    def w(n: str) -> Column:
        return L.widen_float(F.col(f"{requests_prefix}{n}"))

    term = F.col(f"{requests_prefix}term")
    return {
        "bc_open_to_buy": w("bc_open_to_buy"),
        "total_il_high_credit_limit": w("total_il_high_credit_limit"),
        "annual_inc": w("annual_inc"),
        "bc_util": w("bc_util"),
        "dti": w("dti"),
        "loan_amnt": w("loan_amnt"),
        "int_rate": L.percent_to_fraction(w("int_rate")),
        "term_36_months": F.when(term == 36, 1.0).otherwise(0.0),
        "term_60_months": F.when(term == 36, 0.0).otherwise(1.0),
        "funded_amnt": L.percent_to_fraction(w("fund_rate")) * w("loan_amnt"),
    }


def feature_array(template: list[tuple[str, float | None]], overrides: dict[str, Column]) -> Column:
    """The template row as ``ARRAY<DOUBLE>`` with ``overrides`` in place of their columns."""
    return F.array(*[
        overrides[name].cast("double") if name in overrides else F.lit(value).cast("double")
        for name, value in template
    ])


def loan_features(requests: DataFrame, template: list[tuple[str, float | None]]) -> DataFrame:
    """``(topic_partition, kafka_offset, features)``: each request's 180-value feature row."""
    return requests.select(*KEY, feature_array(template, feature_overrides()).alias("features"))


def loan_request_json(requests: DataFrame) -> DataFrame:
    """Each model request encoded as a JSON object of ten numbers."""
    return requests.select(*KEY, F.to_json(F.struct(*REQUEST_FIELDS)).alias("request"))


def repeated_loan_messages(messages: DataFrame) -> DataFrame:
    """Message values delivered two or more times, with first position, copies and times.

    Texts are told apart by their SHA-256 digest, so only digests and positions are grouped,
    however often a text is repeated. The text itself is looked up once, by the position of
    its first copy.
    """
    digest = F.unhex(F.sha2("value", 256))
    repeated = messages.select(*KEY, "kafka_ts", digest.alias("_digest")).groupBy("_digest").agg(
        F.min(F.struct(*KEY)).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
        F.min("kafka_ts").alias("first_ts"),
        F.max("kafka_ts").alias("last_ts"),
    ).where("copies >= 2").select("_first.*", "_digest", "copies", "first_ts", "last_ts")
    first = messages.select(*KEY, "value").join(repeated, KEY).where(digest == F.col("_digest"))
    v = J.parse(F.col("value"))
    member = J.member(v, "$.member_id")
    member_kind = J.kind(member)
    text = F.from_json(J.numbers_as_text(F.col("value")), "member_id STRING")["member_id"]
    member_id = F.when(
        J.is_json_object(F.col("value"))
        & (member_kind.isin("STRING", "BIGINT", "DOUBLE", "FLOAT") | member_kind.startswith("DECIMAL")),
        text,
    )
    # A message that is stored twice has one position.
    return first.select(*KEY, "copies", "first_ts", "last_ts", member_id.alias("member_id")).distinct()


def publish_payloads(messages: DataFrame) -> DataFrame:
    """Messages as single-line payloads ``(key, value)`` ready for a topic."""
    return messages.select(F.col("kafka_key").alias("key"), L.flatten_payload(F.col("value")).alias("value"))


# Reference SQL (DuckDB dialect) ---------------------------------------------------------
# DuckDB's JSON reader accepts a comma before a closing bracket; these statements reject
# such text explicitly, as strict JSON requires.

_INTEGER_FIELDS_SQL = """
m0 AS (
  SELECT topic_partition, kafka_offset, regexp_replace(value, '[^\\x00-\\x7F]', '', 'g') AS v FROM loan_messages
),
m AS (
  SELECT topic_partition, kafka_offset,
         coalesce(json_valid(v) AND NOT regexp_matches(v, ',\\s*[}\\]]'), false) AS valid, v FROM m0
),
m2 AS (
  SELECT topic_partition, kafka_offset, CASE WHEN valid THEN v END AS v,
         valid AND coalesce(json_type(CASE WHEN valid THEN v END) = 'OBJECT', false) AS ok
  FROM m
),
p AS (
  SELECT topic_partition, kafka_offset, ok,
         json_extract_string(v, '$.member_id') AS member_id,
         json_extract_string(v, '$.annual_inc') AS annual_inc,
         json_extract_string(v, '$.bc_open_to_buy') AS bc_open_to_buy,
         json_extract_string(v, '$.total_il_high_credit_limit') AS total_il_high_credit_limit,
         json_extract_string(v, '$.bc_util') AS bc_util,
         replace(json_extract_string(v, '$.int_rate'), '%', '') AS int_rate,
         replace(json_extract_string(v, '$.term'), ' months', '') AS term,
         json_extract_string(v, '$.loan_amnt') AS loan_amnt,
         json_extract_string(v, '$.funded_amnt') AS funded_amnt
  FROM m2
),
t AS (
  SELECT topic_partition, kafka_offset, ok,
    (member_id IS NULL OR annual_inc IS NULL OR bc_open_to_buy IS NULL OR total_il_high_credit_limit IS NULL
     OR bc_util IS NULL OR int_rate IS NULL OR term IS NULL OR loan_amnt IS NULL OR funded_amnt IS NULL) AS missing,
    coalesce(regexp_full_match(member_id, '\\s*[+-]?[0-9]+\\s*')
      AND regexp_full_match(loan_amnt, '\\s*[+-]?[0-9]+\\s*')
      AND regexp_full_match(funded_amnt, '\\s*[+-]?[0-9]+\\s*')
      AND regexp_full_match(term, '\\s*[+-]?[0-9]+\\s*')
      AND regexp_full_match(int_rate, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*'), false) AS numbers_ok,
    TRY_CAST(regexp_replace(member_id, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS member_id,
    CASE WHEN regexp_full_match(annual_inc, '[0-9]+') THEN TRY_CAST(annual_inc AS BIGINT) ELSE 0 END AS annual_inc,
    CASE WHEN regexp_full_match(bc_open_to_buy, '[0-9]+') THEN TRY_CAST(bc_open_to_buy AS BIGINT) ELSE 0 END
      AS bc_open_to_buy,
    CASE WHEN regexp_full_match(total_il_high_credit_limit, '[0-9]+')
      THEN TRY_CAST(total_il_high_credit_limit AS BIGINT) ELSE 0 END AS total_il_high_credit_limit,
    CASE WHEN regexp_full_match(bc_util, '[0-9]+') THEN TRY_CAST(bc_util AS BIGINT) ELSE 0 END AS bc_util,
    CAST(0 AS BIGINT) AS dti,
    TRY_CAST(regexp_replace(int_rate, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS int_rate,
    TRY_CAST(regexp_replace(term, '^\\s+|\\s+$', '', 'g') AS INTEGER) AS term,
    TRY_CAST(regexp_replace(loan_amnt, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS loan_amnt,
    CAST(0 AS BIGINT) AS fund_rate,
    TRY_CAST(regexp_replace(funded_amnt, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS funded_amnt
  FROM p
),
integer_outcome AS (
  SELECT *,
    CASE WHEN NOT ok THEN 'bad_json'
         WHEN missing THEN 'missing_field'
         WHEN NOT numbers_ok OR term IS NULL OR int_rate IS NULL THEN 'bad_number'
         WHEN member_id IS NULL OR loan_amnt IS NULL OR funded_amnt IS NULL OR annual_inc IS NULL
           OR member_id NOT BETWEEN -2147483648 AND 2147483647
           OR annual_inc NOT BETWEEN -2147483648 AND 2147483647
           OR funded_amnt NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range'
    END AS reason
  FROM t
)"""

CLEAN_LOANS_INTEGER_SQL = f"""
WITH {_INTEGER_FIELDS_SQL}
SELECT topic_partition, kafka_offset, member_id, annual_inc, bc_open_to_buy, total_il_high_credit_limit,
       bc_util, dti, int_rate, term, loan_amnt, fund_rate, funded_amnt
FROM integer_outcome
WHERE reason IS NULL OR (reason = 'out_of_range' AND member_id IS NOT NULL AND loan_amnt IS NOT NULL
                         AND funded_amnt IS NOT NULL AND annual_inc IS NOT NULL)
"""

_FLOAT_FIELDS_SQL = """
fm AS (
  SELECT topic_partition, kafka_offset,
         coalesce(json_valid(value) AND NOT regexp_matches(value, ',\\s*[}\\]]'), false) AS valid, value
  FROM loan_messages
),
fm2 AS (
  SELECT topic_partition, kafka_offset, CASE WHEN valid THEN value END AS value,
         valid AND coalesce(json_type(CASE WHEN valid THEN value END) = 'OBJECT', false) AS ok
  FROM fm
),
fp AS (
  SELECT topic_partition, kafka_offset, ok,
         json_extract_string(value, '$.member_id') AS member_id,
         CASE WHEN contains(json_extract_string(value, '$.annual_inc'), 'RENT') THEN '0'
              ELSE json_extract_string(value, '$.annual_inc') END AS annual_inc,
         json_extract_string(value, '$.bc_open_to_buy') AS bc_open_to_buy,
         json_extract_string(value, '$.total_il_high_credit_limit') AS total_il_high_credit_limit,
         json_extract_string(value, '$.bc_util') AS bc_util,
         '0' AS dti,
         regexp_replace(replace(json_extract_string(value, '$.int_rate'), '%', ''),
                        '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS int_rate,
         regexp_replace(replace(json_extract_string(value, '$.term'), ' months', ''),
                        '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS term,
         json_extract_string(value, '$.loan_amnt') AS loan_amnt,
         json_extract_string(value, '$.fund_rate') AS fund_rate,
         json_extract_string(value, '$.funded_amnt') AS funded_amnt
  FROM fm2
)"""

CLEAN_LOANS_FLOAT_SQL = f"""
WITH {_FLOAT_FIELDS_SQL}
SELECT topic_partition, kafka_offset, member_id, annual_inc, bc_open_to_buy, total_il_high_credit_limit,
       bc_util, dti, int_rate, term, loan_amnt, fund_rate, funded_amnt
FROM fp WHERE ok
"""

_FLOAT_NUMBER = "'[\\x00-\\x20]*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)[\\x00-\\x20]*'"


def _float_sql(name: str) -> str:
    return (f"CASE WHEN {name} IS NULL OR {name} = '' THEN CAST(0 AS FLOAT) "
            f"ELSE TRY_CAST(regexp_replace({name}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS FLOAT) END")


_FLOAT_CHECKS_SQL = f"""
fq AS (
  SELECT *,
    CASE WHEN member_id IS NULL OR annual_inc IS NULL OR int_rate IS NULL OR term IS NULL OR funded_amnt IS NULL
           THEN 'missing_field'
         WHEN NOT ({' AND '.join(
             f"({n} IS NULL OR {n} = '' OR regexp_full_match({n}, {_FLOAT_NUMBER}))"
             for n in FLOAT_REQUEST_FIELDS)})
           OR NOT (term = '' OR regexp_full_match(term, '[+-]?[0-9]+'))
           OR (term <> '' AND TRY_CAST(term AS INTEGER) IS NULL) THEN 'bad_number'
    END AS request_reason
  FROM fp WHERE ok
),
fr AS (
  SELECT topic_partition, kafka_offset,
    {', '.join(f"{_float_sql(n)} AS {n}" for n in FLOAT_REQUEST_FIELDS)},
    CASE WHEN term = '' THEN 0 ELSE TRY_CAST(term AS INTEGER) END AS term,
    member_id AS member_text, annual_inc AS annual_text, funded_amnt AS funded_text, request_reason
  FROM fq
)"""

MODEL_REQUEST_SQL = f"""
WITH {_FLOAT_FIELDS_SQL}, {_FLOAT_CHECKS_SQL}
SELECT topic_partition, kafka_offset, {', '.join(REQUEST_FIELDS)}
FROM fr WHERE request_reason IS NULL
"""

_FLOAT_OUTCOME_SQL = f"""
{_FLOAT_FIELDS_SQL}, {_FLOAT_CHECKS_SQL},
float_outcome AS (
  SELECT fp.topic_partition, fp.kafka_offset,
    CASE WHEN NOT fp.ok THEN 'bad_json'
         WHEN fr.request_reason IS NOT NULL THEN fr.request_reason
         WHEN NOT (regexp_full_match(fr.member_text, '[+-]?[0-9]+') AND regexp_full_match(fr.annual_text, '[+-]?[0-9]+')
                   AND regexp_full_match(fr.funded_text, '[+-]?[0-9]+')) THEN 'bad_number'
         WHEN TRY_CAST(fr.member_text AS INTEGER) IS NULL OR TRY_CAST(fr.annual_text AS INTEGER) IS NULL
           OR TRY_CAST(fr.funded_text AS INTEGER) IS NULL THEN 'out_of_range'
    END AS reason
  FROM fp LEFT JOIN fr ON fr.topic_partition = fp.topic_partition AND fr.kafka_offset = fp.kafka_offset
)"""

LOAN_REJECTS_SQL = f"""
WITH {_INTEGER_FIELDS_SQL}, {_FLOAT_OUTCOME_SQL}
SELECT topic_partition, kafka_offset, 'integer' AS path, reason FROM integer_outcome WHERE reason IS NOT NULL
UNION ALL
SELECT topic_partition, kafka_offset, 'float' AS path, reason FROM float_outcome WHERE reason IS NOT NULL
"""

LOAN_REJECT_SUMMARY_SQL = f"""
WITH {_INTEGER_FIELDS_SQL}, {_FLOAT_OUTCOME_SQL}
SELECT 'integer' AS path, coalesce(reason, 'accepted') AS reason, count(*) AS messages
FROM integer_outcome GROUP BY 2
UNION ALL
SELECT 'float' AS path, coalesce(reason, 'accepted') AS reason, count(*) AS messages
FROM float_outcome GROUP BY 2
"""

REPEATED_LOAN_MESSAGES_SQL = """
WITH g AS (
  SELECT value, arg_min(topic_partition, (topic_partition, kafka_offset)) AS topic_partition,
         arg_min(kafka_offset, (topic_partition, kafka_offset)) AS kafka_offset,
         count(*) AS copies, min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts,
         coalesce(json_valid(value), false) AS valid
  FROM loan_messages GROUP BY value HAVING count(*) >= 2
),
j AS (SELECT *, CASE WHEN valid THEN value END AS doc FROM g)
SELECT topic_partition, kafka_offset, copies, first_ts, last_ts,
       CASE WHEN json_type(doc) = 'OBJECT'
             AND json_type(doc, '$.member_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN json_extract_string(doc, '$.member_id') END AS member_id
FROM j
"""

TOPIC_PUBLISH_SQL = """
SELECT kafka_key AS key, replace(replace(replace(value, chr(10), ''), '  ', ' '), '  ', ' ') AS value
FROM loan_messages
"""
