"""Decoding of action payloads.

A payload is the UTF-8 text of one JSON object with the fields ``unix_time``
(epoch seconds, a JSON integer), ``category_id`` (a number or a string, kept as
text), ``ip`` and ``type``.  Log files relay one object per line inside a JSON
array, so lines may carry a leading ``[`` and a trailing ``,`` or ``]``; these
are stripped before parsing.  Everything here is a Spark SQL expression, so it
runs inside whole-stage code generation on batch and streaming input alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fixed schema of an action; it is never inferred.
ACTION_SCHEMA = T.StructType(
    [
        T.StructField("unix_time", T.LongType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

ACTION_FIELDS = [f.name for f in ACTION_SCHEMA.fields]

# White space trimmed from both ends of a payload before the framing is cut.
_WHITE_SPACE = " \t\n\r\f\u000b"


def _text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def _trimmed(text: Column | str) -> Column:
    return F.btrim(_text(text), F.lit(_WHITE_SPACE))


def strip_framing(text: Column | str) -> Column:
    """Trim white space, then drop one leading ``[`` and one trailing ``,`` or ``]``.

    Plain prefix and suffix tests and substrings: no regular expression runs per row.  Each step is the
    variable of the next, so the text is trimmed once and not once for every place that looks at it.
    """
    opened = F.transform(F.array(_trimmed(text)), lambda t: F.when(t.startswith("["), F.substr(t, F.lit(2))).otherwise(t))
    return F.transform(opened, lambda t: F.when(t.endswith(",") | t.endswith("]"), F.left(t, F.length(t) - 1)).otherwise(t))[0]


def is_framed(text: Column | str) -> Column:
    """True when the trimmed text begins with ``[`` or ends with ``,`` or ``]``."""
    t = _trimmed(text)
    return t.startswith("[") | t.endswith(",") | t.endswith("]")


def _parse(body: Column, schema: T.StructType = ACTION_SCHEMA) -> Column:
    """``body`` parsed as the one element of an array, so that text after an object is not overlooked."""
    array = F.concat(F.lit("["), body, F.lit("]"))
    return F.from_json(array, T.ArrayType(schema), {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})


def _is_object(parsed: Column) -> Column:
    return F.coalesce((F.size(parsed) == 1) & parsed[0].isNotNull(), F.lit(False))


def _category(value: Column, text: Column, strict: bool) -> Column:
    """``value``, the parsed category, with a fraction's digits as ``text`` has them (``1.50``, not ``1.5``).

    With ``strict``, NULL unless a number or a string.  ``text`` is looked at again only for the few
    values that a fraction, an object, an array or a boolean could have left.
    """
    written = F.regexp_extract_all(_text(text), F.lit(r'"category_id"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda n: n.try_cast("double") == value.try_cast("double"))
    exact = F.when(value.contains("."), F.coalesce(F.try_element_at(same, F.lit(-1)), value)).otherwise(value)
    if not strict:
        return exact
    kind = F.schema_of_variant(F.from_json(strip_framing(text), "category_id variant")["category_id"])
    other = value.startswith("{") | value.startswith("[") | value.isin("true", "false")
    return F.when(~other | (kind == "STRING"), exact)


def _fields(parsed: Column, is_object: Column, text: Column, strict: bool) -> list[Column]:
    values = {name: parsed[0][name] for name in ACTION_FIELDS}
    values["category_id"] = _category(values["category_id"], text, strict)
    return [F.when(is_object, value).alias(name) for name, value in values.items()]


def decode_text(text: Column | str, strict: bool = False) -> Column:
    """Lenient decode of a payload into a struct.

    Fields: ``unix_time`` (NULL unless a JSON integer), ``category_id`` (text of
    a number or string; of any value unless ``strict``), ``ip``, ``type`` (strings
    exactly as they stand), and ``is_object`` (the framing-stripped text is a JSON
    object).  Text that is not a JSON object yields NULL in all four action fields;
    it never fails.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = _parse(strip_framing(text))
    is_object = _is_object(parsed)
    return F.struct(*_fields(parsed, is_object, text, strict), is_object.alias("is_object"))


def decoded_rows(df: DataFrame, text: Column | str, keep=(), extra=(), strict: bool = False) -> DataFrame:
    """``keep`` columns plus the decoded fields of ``text``, as :func:`decode_text` reads them, parsed once per row.

    ``extra`` names further string fields of the payload read in the same
    parse (NULL when absent or when the text is not an object).  The parse
    result leaves a generator, so filters on the decoded fields stay above it
    instead of being pushed below and parsing the text again.
    """
    keep, extra = list(keep), list(extra)
    schema = T.StructType(ACTION_SCHEMA.fields + [T.StructField(n, T.StringType()) for n in extra])
    source = F.col(text) if isinstance(text, str) else text
    staged = df.select(*keep, source.alias("_text"), _parse(strip_framing(source), schema).alias("_parsed"))
    parsed = staged.select(*keep, "_text", F.inline(F.array(F.struct("_parsed"))))
    p = F.col("_parsed")
    is_object = _is_object(p)
    extras = [F.when(is_object, p[0][n]).alias(n) for n in extra]
    return parsed.select(*keep, *_fields(p, is_object, F.col("_text"), strict), *extras, is_object.alias("is_object"))


def reject_reason(decoded: Column) -> Column:
    """The first reason a payload decoded with ``strict`` is refused, or NULL if valid.

    Order: ``not_object``, ``bad_unix_time``, ``no_category``, ``no_ip``, ``no_type``.
    """
    return (
        F.when(~decoded["is_object"], F.lit("not_object"))
        .when(decoded["unix_time"].isNull(), F.lit("bad_unix_time"))
        .when(decoded["category_id"].isNull(), F.lit("no_category"))
        .when(decoded["ip"].isNull(), F.lit("no_ip"))
        .when(decoded["type"].isNull(), F.lit("no_type"))
    )


def payload_digest(payload: Column | str) -> Column:
    """32-byte SHA-256 digest of a payload: a fixed-width stand-in for comparing payload bytes.

    Grouping or counting distinct payloads by digest shuffles 32 bytes per
    message instead of the whole payload; two different payloads share a
    digest with negligible probability (about 2^-128 per pair).
    """
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.unhex(F.sha2(c.cast("binary"), 256))
