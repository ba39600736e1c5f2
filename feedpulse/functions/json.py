"""Column expressions over JSON records held as VARIANT values.

A message is parsed once with ``try_parse_json``; every field the jobs need is
then read from the binary variant, which distinguishes a key holding JSON
``null`` from an absent key.  All helpers return JVM-side expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON allows these white-space characters around a value.
JSON_BLANKS = " \t\n\r"


def opens_object(text: Column) -> Column:
    """True when the first non-blank character of ``text`` is ``{``.

    For text that parses, this tells an object from other JSON values without
    walking the parsed value.
    """
    return F.substring(F.ltrim(text, F.lit(JSON_BLANKS)), 1, 1) == "{"


def parse_value(text: Column) -> Column:
    """Parse text holding one JSON value into a VARIANT; NULL when it does not.

    The parser stops after the first value, so the text is parsed as the first
    of two elements of an array; anything after the value keeps the second,
    a hash of the text, from its place.
    """
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.filter(F.array(both), lambda v: F.try_variant_get(v, "$[1]", "bigint") == mark)
    return node(F.get(whole, F.lit(0)), "$[0]")


def parse_object(text: Column) -> Column:
    """Parse text holding one JSON object into a VARIANT; NULL for anything else."""
    return F.when(opens_object(text), parse_value(text))


def node(v: Column, path: str) -> Column:
    """The variant at ``path``; SQL NULL when absent, variant null when JSON null."""
    return F.try_variant_get(v, path, "variant")


def kind_of(node_: Column) -> Column:
    """The JSON type of a variant as Spark names it: STRING, BIGINT, OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(node_)


def has_key(v: Column, path: str) -> Column:
    """Key presence: true even when the key holds JSON null."""
    return node(v, path).isNotNull()


def int_of(n: Column) -> Column:
    """A variant that is a JSON integer fitting a BIGINT, as BIGINT; else NULL."""
    return F.when(kind_of(n) == "BIGINT", F.try_variant_get(n, "$", "bigint"))


def string_of(n: Column) -> Column:
    """A variant that is a JSON string, as STRING; else NULL."""
    return F.when(kind_of(n) == "STRING", F.try_variant_get(n, "$", "string"))


def digits_or_int_of(n: Column) -> Column:
    """A JSON integer, or a string of ASCII decimal digits, as BIGINT; else NULL."""
    k = kind_of(n)
    s = F.try_variant_get(n, "$", "string")
    return F.when(k == "BIGINT", F.try_variant_get(n, "$", "bigint")).when(
        (k == "STRING") & s.rlike(r"^[0-9]+\z"), s.try_cast("bigint")
    )


def text_of(n: Column, number_text: Column | None = None) -> Column:
    """A variant coerced to text the way a JSON tree prints a leaf.

    A string is kept as it is, JSON null becomes ``"null"``, an object or array
    becomes ``""`` and any other scalar its JSON text.  NULL when ``n`` is NULL
    (the key is absent).  A variant keeps a fraction like ``0.0`` as the
    decimal 0, so for fractional numbers ``number_text`` (the same value read
    as a string, see :func:`string_at`) supplies the printed form; it is only
    evaluated for such values.
    """
    k = kind_of(n)
    fractional = k.startswith("DECIMAL") | (k == "DOUBLE") | (k == "FLOAT")
    out = (
        F.when(n.isNull(), F.lit(None).cast("string"))
        .when(k == "STRING", F.try_variant_get(n, "$", "string"))
        .when(k == "VOID", F.lit("null"))
        .when(k.startswith("OBJECT") | k.startswith("ARRAY"), F.lit(""))
    )
    if number_text is not None:
        out = out.when(fractional, number_text)
    return out.otherwise(F.to_json(n))


def string_at(text: Column, path: tuple[str, ...]) -> Column:
    """The JSON value at ``path`` of an object text, read as a string.

    Numbers come out as a JSON tree prints them (``0.0``, ``1.5``, ``100.0``
    for ``1e2``); a repeated key gives its last value.
    """
    inner = "STRING"
    for key in reversed(path[1:]):
        inner = f"STRUCT<`{key}`: {inner}>"
    value = F.from_json(text, f"`{path[0]}` {inner}", STRICT_JSON)
    for key in path:
        value = value[key]
    return value


def json_int(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer that fits a BIGINT, else NULL."""
    return int_of(node(v, path))


def json_string(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return string_of(node(v, path))


def digits_or_int(v: Column, path: str) -> Column:
    """A JSON integer, or a string of ASCII decimal digits, as BIGINT; else NULL."""
    return digits_or_int_of(node(v, path))


def as_text(v: Column, path: str, source: Column | None = None) -> Column:
    """The value at ``path`` coerced to text (see :func:`text_of`); NULL when the key is absent.

    ``source``, the JSON text ``v`` was parsed from, lets fractional numbers
    keep their printed form.  ``path`` is ``$.a`` or ``$.a.b``.
    """
    number_text = None
    if source is not None:
        number_text = string_at(source, tuple(path[2:].split(".")))
    return text_of(node(v, path), number_text)


# Reader options that keep ``from_json`` to strict JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def object_fields(text: Column, schema: str) -> Column:
    """Read only the fields in ``schema`` from text holding one JSON object.

    Fields declared ``VARIANT`` keep JSON null (a variant null) apart from an
    absent key (SQL NULL); a repeated key keeps its last value.  Other keys
    are skipped without being materialized, which is cheaper than parsing the
    whole object.  NULL unless the text is one valid JSON object and nothing
    else (checked as in :func:`parse_value`).
    """
    mark = F.xxhash64(text)
    both = F.concat(F.lit("["), text, F.lit(',{"_end":'), mark.cast("string"), F.lit("}]"))
    parsed = F.from_json(both, f"ARRAY<STRUCT<{schema}, `_end` BIGINT>>", STRICT_JSON)
    whole = F.filter(F.array(parsed), lambda a: (F.size(a) == 2) & (F.get(a, F.lit(1))["_end"] == mark))
    return F.when(opens_object(text), F.get(F.get(whole, F.lit(0)), F.lit(0)))
