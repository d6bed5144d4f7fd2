"""JSON checks used to decode API replies.

Bodies are parsed once into Spark's VARIANT type. A path lookup on a VARIANT returns
SQL NULL when a key is absent and a variant null when the key holds JSON null, which
is the distinction the decoders need (a missing key takes a default, an explicit null
stays NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse_body(body: Column) -> Column:
    """The body as a VARIANT; NULL when it is NULL or not valid JSON.

    The parser stops after the first value and would let any text follow. As the first of two
    array elements, the body has to be one value and nothing else.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit("\n,0]")))
    second, third = (F.try_variant_get(pair, f"$[{i}]", "variant") for i in (1, 2))
    return F.when(second.isNotNull() & third.isNull(), F.try_variant_get(pair, "$[0]", "variant"))


def member(v: Column, path: str) -> Column:
    """The value at ``path`` (e.g. '$.response.players'); SQL NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def is_json_null(v: Column) -> Column:
    """True when the value is present and JSON null."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_object(v: Column) -> Column:
    """True for a JSON object. Casting to a one-field struct reads only that field."""
    return F.try_variant_get(v, "$", "struct<__probe:variant>").isNotNull() & ~is_json_null(v)


def elements(v: Column) -> Column:
    """The elements of a JSON array as VARIANTs; NULL when the value is not an array."""
    return F.when(~is_json_null(v), F.try_variant_get(v, "$", "array<variant>"))


def array_length(v: Column) -> Column:
    """Number of elements of a JSON array; NULL when the value is absent or not an array."""
    items = elements(v)
    return F.when(items.isNotNull(), F.size(items))


def key_count(v: Column) -> Column:
    """Number of keys of a JSON object; NULL when the value is not an object."""
    keys = F.try_variant_get(v, "$", "map<string,variant>")
    return F.when(is_object(v) & keys.isNotNull(), F.size(keys))


def is_number(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMBER_KINDS), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def as_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def as_int(v: Column) -> Column:
    return F.try_variant_get(v, "$", "int")


def as_long(v: Column) -> Column:
    return F.try_variant_get(v, "$", "bigint")


def text_field(obj: Column, key: str, absent_default: Column) -> Column:
    """Text of ``obj.key``: ``absent_default`` when the key is absent, NULL for JSON null."""
    value = member(obj, f"$.{key}")
    return F.when(value.isNull(), absent_default).when(is_json_null(value), F.lit(None)).otherwise(as_text(value))
