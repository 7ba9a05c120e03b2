"""Decoding a log line into the fields the KPI jobs read.

A line counts as a JSON object only when, apart from surrounding JSON
whitespace, it is exactly one object. Spark's JSON reader stops after the first
value and ignores what follows, so the line is parsed as the first of two
elements of an array. The second one holds the line's hash, which the line itself
can't contain. Only if it comes back did the first one end where the line does.
One declared schema of string fields is used and nothing is inferred; a bare
number keeps its JSON text, a repeated key keeps its last value and keys match
case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rechargeflow.schema import LOG_FIELDS

# Strict JSON: no single quotes, unquoted names, comments or NaN literals.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}

# JSON whitespace: space, tab, CR and LF.
_JSON_WHITESPACE = " \t\r\n"
# The field that holds the end mark: one that is always read.
_END_KEY = LOG_FIELDS[0][1]
# A key with a bare number; looking for it costs less than replacing it in every line.
_BARE_NUMBER = r'"[ \t\r\n]*:[ \t\r\n]*[-0-9]'


def _end_mark(value: Column) -> Column:
    return F.xxhash64(value).cast("string")


def log_array_schema(fields: tuple[tuple[str, str], ...] = LOG_FIELDS) -> T.ArrayType:
    """Schema of a wrapped line: an array of objects with the given string keys."""
    return T.ArrayType(
        T.StructType([T.StructField(key, T.StringType()) for _, key in fields])
    )


def parse_log_array(value: Column, fields: tuple[tuple[str, str], ...] = LOG_FIELDS) -> Column:
    """Parses ``[value, end mark]`` once; the result feeds :func:`log_fields`.

    Bare numbers in the fields are quoted first, which keeps their text: the parser
    would turn ``1000.00`` into ``1000.0``.
    """
    keys = "|".join(key for _, key in fields)
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    quoted = F.regexp_replace(value, rf'("(?:{keys})"[ \t\r\n]*:[ \t\r\n]*)({number})(?=[ \t\r\n,}}])', '$1"$2"')
    text = F.when(value.rlike(_BARE_NUMBER), quoted).otherwise(value)
    wrapped = F.concat(F.lit("["), text, F.lit(f', {{"{_END_KEY}": "'), _end_mark(value), F.lit('"}]'))
    return F.from_json(wrapped, log_array_schema(fields), JSON_OPTIONS)


def is_object(value: Column, parsed: Column) -> Column:
    """True when the line is exactly one JSON object; never null."""
    body = F.btrim(value, F.lit(_JSON_WHITESPACE))
    return F.coalesce(
        body.startswith(F.lit("{"))
        & body.endswith(F.lit("}"))
        & (F.size(parsed) == 2)
        & parsed.getItem(0).isNotNull()
        & (F.get(parsed, F.lit(1)).getField(_END_KEY) == _end_mark(value)),
        F.lit(False),
    )


def log_fields(
    value: Column, parsed: Column, fields: tuple[tuple[str, str], ...] = LOG_FIELDS
) -> list[Column]:
    """``is_object`` plus one string column per field; fields are null for non-objects."""
    ok = is_object(value, parsed)
    first = parsed.getItem(0)
    cols = [ok.alias("is_object")]
    for name, key in fields:
        cols.append(F.when(ok, first.getField(key)).alias(name))
    return cols

