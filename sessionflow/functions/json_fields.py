"""Typed field access on parsed JSON (VARIANT) values, as the ingest API's rules read them.

A body is parsed once with ``try_parse_json``. The work then runs in stages, each a separate
projection (or, inside arrays, a separate ``transform``): pick the fields out of the
document, classify each field's JSON kind with ``schema_of_variant``, then apply the rules.
Each stage refers to the previous one by name, so the parse and the lookups happen once per
value instead of once per rule that reads them. All of it is built-in expressions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LONG_LIMIT = 9.223372036854775e18
_DIGITS = r"^[+-]?[0-9]+\z"
_WHOLE_DECIMAL = r"^-?[0-9]+(\.0*)?\z"
_OBJECT_TEXT = r"^[ \t\r\n]*\{"


def with_document(df: DataFrame, text: Column, keep: list[str] | tuple[str, ...]) -> DataFrame:
    """``keep`` and ``_doc``: the text as a VARIANT, NULL unless all of it is one JSON object.

    The parser stops after the first value and ignores what follows. The text is therefore
    parsed in front of an end mark: ``[text,"mark"]`` has the mark as its second and last
    element only if the text is one complete value. The mark is new in every query, so no text
    can bring it along. Of repeated keys the last one counts, which the session is told to accept.
    """
    mark = uuid.uuid4().hex
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{mark}"]')))
    parsed = df.select(*keep, F.when(looks_like_object(text), marked).alias("_marked"))
    pair = F.col("_marked")
    complete = (F.try_variant_get(pair, "$[1]", "string") == mark) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return parsed.select(*keep, F.when(complete, F.try_variant_get(pair, "$[0]", "variant")).alias("_doc"))


def looks_like_object(text: Column) -> Column:
    """True when the text's first non-blank character opens a JSON object."""
    return F.coalesce(text.rlike(_OBJECT_TEXT), F.lit(False))


def field(value: Column, name: str) -> Column:
    """Field ``name`` of a JSON object as a VARIANT; SQL NULL when absent."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """JSON kind of a VARIANT: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID (null), OBJECT<...>, ..."""
    return F.schema_of_variant(value)


def pick_fields(doc: Column, names: tuple[str, ...]) -> Column:
    """Stage 1: a struct of the named fields of an object, each a VARIANT or NULL."""
    return F.struct(*[field(doc, n).alias(n) for n in names])


def classify_fields(fields: Column, names: tuple[str, ...]) -> Column:
    """Stage 2: for each field ``n``, ``n`` (the VARIANT) and ``n_kind`` (its JSON kind)."""
    parts = []
    for n in names:
        parts += [fields[n].alias(n), kind(fields[n]).alias(f"{n}_kind")]
    return F.struct(*parts)


def strict_long(value: Column, k: Column) -> Column:
    """A JSON integer as BIGINT; NULL for any other kind, text and booleans included."""
    return F.when(k == F.lit("BIGINT"), F.try_variant_get(value, "$", "bigint"))


def strict_string(value: Column, k: Column) -> Column:
    """A JSON string; NULL for any other kind."""
    return F.when(k == F.lit("STRING"), F.try_variant_get(value, "$", "string"))


def any_as_text(text: Column, name: str) -> Callable[[Column, Column], Column]:
    """A reader of field ``name`` of the JSON object ``text``: a string's value, or the JSON text
    of any other value as it was written; NULL for null."""
    written = F.from_json(text, f"`{name}` string")[name]
    return lambda value, k: F.when(k == F.lit("STRING"), strict_string(value, k)).when(k != F.lit("VOID"), written)


def whole_number(value: Column, k: Column) -> Column:
    """The BIGINT a lenient integer field accepts, else NULL.

    Accepted: JSON integers, decimals and floats without a fraction, strings of decimal
    digits (optionally signed), and ``true``/``false`` as 1/0. Values beyond BIGINT are not.
    """
    text = F.try_variant_get(value, "$", "string")
    as_double = F.try_variant_get(value, "$", "double")
    return (
        F.when(k == F.lit("BIGINT"), F.try_variant_get(value, "$", "bigint"))
        .when(k.startswith("DECIMAL") & text.rlike(_WHOLE_DECIMAL), F.try_variant_get(value, "$", "bigint"))
        .when(
            k.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double)) & (F.abs(as_double) < F.lit(_LONG_LIMIT)),
            as_double.cast("long"),
        )
        .when((k == F.lit("STRING")) & text.rlike(_DIGITS), text.try_cast("long"))
        .when(k == F.lit("BOOLEAN"), F.try_variant_get(value, "$", "boolean").cast("long"))
    )


def is_falsy_time(value: Column, k: Column) -> Column:
    """True when a time field is absent, null, numeric zero, ``false`` or an empty string."""
    numeric = (k == F.lit("BIGINT")) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")
    return (
        value.isNull()
        | (k == F.lit("VOID"))
        | (numeric & (F.try_variant_get(value, "$", "double") == F.lit(0.0)))
        | ((k == F.lit("BOOLEAN")) & ~F.try_variant_get(value, "$", "boolean"))
        | ((k == F.lit("STRING")) & (F.try_variant_get(value, "$", "string") == F.lit("")))
    )
