"""Validation of posted flight submissions.

A submission is accepted when it was sent as JSON (``application/json`` or ``text/json``), its
body is one JSON object, and each of the nine submission fields is present as a JSON string that
holds no comma, carriage return or line feed (event lines are unquoted, so such a value would shift
every later field). Values are kept exactly as decoded: no trimming, case folding or range checks.
Everything else is rejected with the first error found.

Of the body only the nine fields are read, each as a ``VARIANT`` whose type is then checked; others are
skipped, repeated or not. The check runs in the JVM on batch and streaming input alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.functions.text import UNICODE_WHITESPACE, first_reason
from delaycast.schemas import SUBMISSION_FIELDS

JSON_MEDIA_TYPES = ("application/json", "text/json")
FORBIDDEN_VALUE_PATTERN = "[,\r\n]"

ERROR_CONTENT_TYPE = "content type is not JSON"
ERROR_NOT_OBJECT = "body is not one JSON object"


def error_missing(name: str) -> str:
    return f"{name} is missing or null"


def error_not_string(name: str) -> str:
    return f"{name} is not a JSON string"


def error_separator(name: str) -> str:
    return f"{name} contains a comma or line break"


def media_type(content_type: Column) -> Column:
    """The media type of a Content-Type header: the part before ';', trimmed, lower case."""
    return F.lower(F.trim(F.substring_index(content_type, ";", 1), F.lit(UNICODE_WHITESPACE)))


#: Only strict JSON is read; what does not fit is kept as text beside the parsed fields.
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
                 "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BODY = "STRUCT<" + ", ".join(f"{name}: VARIANT" for name in SUBMISSION_FIELDS) + ">"


def validate_submissions(requests: DataFrame, key: str = "request_id",
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Judge each request; one output row per input row.

    Output: ``key``, ``accepted``, ``error`` and the nine submission fields (NULL when rejected).
    """
    # The body as a member of an object is one value and nothing after it, unless it closes that object
    # itself; as the element of an array it is one element. Only a single object passes as both.
    member = F.from_json(F.concat(F.lit('{"body":'), "body", F.lit("}")),
                         f"body {_BODY}, _corrupt STRING", _JSON_OPTIONS)
    element = F.from_json(F.concat(F.lit('{"body":['), "body", F.lit("]}")),
                          "body ARRAY<STRUCT<_none: STRING>>, _corrupt STRING", _JSON_OPTIONS)
    parsed = requests.select(key, *keep, "content_type", member.alias("_member"), element.alias("_element"))
    whole = (F.col("_member._corrupt").isNull() & F.col("_member.body").isNotNull()
             & F.col("_element._corrupt").isNull() & (F.size("_element.body") == 1))
    checks: list[tuple[Column, str]] = [
        (~media_type(F.col("content_type")).isin(*JSON_MEDIA_TYPES), ERROR_CONTENT_TYPE),
        (~F.coalesce(whole, F.lit(False)), ERROR_NOT_OBJECT),
    ]
    values = {}
    for name in SUBMISSION_FIELDS:
        node = F.col(f"_member.body.{name}")
        kind = F.schema_of_variant(node)
        value = F.try_variant_get(node, "$", "string")
        checks.append((node.isNull() | (kind == "VOID"), error_missing(name)))
        checks.append((kind != "STRING", error_not_string(name)))
        checks.append((value.rlike(FORBIDDEN_VALUE_PATTERN), error_separator(name)))
        values[name] = value
    staged = parsed.select(key, *keep, first_reason(*checks).alias("error"),
                           *[v.alias(n) for n, v in values.items()])
    ok = F.col("error").isNull()
    return staged.select(key, *keep, ok.alias("accepted"), "error",
                         *[F.when(ok, F.col(n)).alias(n) for n in SUBMISSION_FIELDS])


def accepted_submissions(judged: DataFrame) -> DataFrame:
    return judged.filter("accepted").drop("accepted", "error")


# DuckDB statement of the same rules, used by the tests; it reads the raw ``submissions`` table.
def _field_checks_sql(name: str) -> str:
    path = f"'$.{name}'"
    return (f"WHEN json_type(body, {path}) IS NULL OR json_type(body, {path}) = 'NULL' "
            f"THEN '{error_missing(name)}' "
            f"WHEN json_type(body, {path}) <> 'VARCHAR' THEN '{error_not_string(name)}' "
            f"WHEN regexp_matches(json_extract_string(body, {path}), '[,\\r\\n]') "
            f"THEN '{error_separator(name)}'")


VALIDATE_SUBMISSIONS_SQL = f"""
WITH judged AS (
  SELECT request_id, body,
         CASE
           WHEN lower(trim(split_part(content_type, ';', 1))) NOT IN ('application/json', 'text/json')
             THEN '{ERROR_CONTENT_TYPE}'
           WHEN NOT coalesce(json_valid(body), false) THEN '{ERROR_NOT_OBJECT}'
           WHEN json_type(body) <> 'OBJECT' THEN '{ERROR_NOT_OBJECT}'
           {" ".join(_field_checks_sql(n) for n in SUBMISSION_FIELDS)}
         END AS error
  FROM submissions
)
SELECT request_id, error IS NULL AS accepted, error,
       {", ".join(f"CASE WHEN error IS NULL THEN json_extract_string(body, '$.{n}') END AS {n}"
                  for n in SUBMISSION_FIELDS)}
FROM judged
"""
