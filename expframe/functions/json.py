"""Typed access to JSON text columns through Spark's VARIANT type.

``try_parse_json`` parses once per row inside the JVM; the helpers below
test the JSON type of a value with ``schema_of_variant`` so that, for
example, ``2`` counts as an integer but ``2.0`` and ``true`` do not.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_END = "\u241e end of value"
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(col: str | Column) -> Column:
    """JSON text -> VARIANT; invalid JSON gives null.

    Text after the value makes it invalid. The parser alone would stop at the
    value's end, so the value is read as the first of exactly two list elements.
    Of a name that an object repeats, the last value counts; Spark refuses such
    objects unless the session allows them, which this function sees to.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    c = F.col(col) if isinstance(col, str) else col
    pair = F.try_parse_json(F.concat(F.lit("["), c, F.lit(f',"{_END}"]')))
    whole = ((F.try_variant_get(pair, "$[1]", "string") == _END)
             & F.try_variant_get(pair, "$[2]", "variant").isNull())
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def vtype(v: Column) -> Column:
    """Schema string of a variant value (``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ...)."""
    return F.schema_of_variant(v)


def field(v: Column, path: str) -> Column:
    """Sub-value at a JSON path as VARIANT; null when absent."""
    return F.try_variant_get(v, path, "variant")


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("ARRAY"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(vtype(v) == "STRING", F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(vtype(v).isin(*INTEGER_TYPES), F.lit(False))


def is_whole_number(v: Column) -> Column:
    """Whether a number is written without a fraction or exponent; up to 38 digits are told apart from fractions."""
    return is_integer(v) | F.coalesce(vtype(v).rlike(r"^DECIMAL\((19|[23]\d),0\)$"), F.lit(False))


def is_number(v: Column) -> Column:
    t = vtype(v)
    return F.coalesce(t.isin(*INTEGER_TYPES) | (t == "DOUBLE") | (t == "FLOAT")
                      | t.startswith("DECIMAL"), F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(vtype(v) == "BOOLEAN", F.lit(False))


def integer_at(v: Column, path: str) -> Column:
    """Value at ``path`` as bigint when it is a JSON integer, else null."""
    x = field(v, path)
    return F.when(is_integer(x), F.try_variant_get(x, "$", "bigint"))


def string_at(v: Column, path: str) -> Column:
    """Value at ``path`` when it is a JSON string, else null."""
    x = field(v, path)
    return F.when(is_string(x), F.try_variant_get(x, "$", "string"))


def boolean_at(v: Column, path: str) -> Column:
    x = field(v, path)
    return F.when(is_boolean(x), F.try_variant_get(x, "$", "boolean"))


def number_at(v: Column, path: str) -> Column:
    """Value at ``path`` as double when it is any JSON number, else null."""
    x = field(v, path)
    return F.when(is_number(x), F.try_variant_get(x, "$", "double"))


def elements(v: Column, path: str = "$") -> Column:
    """Elements of a JSON array as array<variant>; null when not an array."""
    x = field(v, path)
    return F.when(is_array(x), F.try_variant_get(x, "$", "array<variant>"))


def string_list_at(v: Column, path: str) -> Column:
    """array<string> when the value is a list whose elements are all strings, else null."""
    arr = elements(v, path)
    return F.when(F.forall(arr, lambda e: is_string(e)),
                  F.transform(arr, lambda e: F.try_variant_get(e, "$", "string")))


def object_list_at(v: Column, path: str) -> Column:
    """array<variant> when the value is a list whose elements are all objects, else null."""
    arr = elements(v, path)
    return F.when(F.forall(arr, lambda e: is_object(e)), arr)


def as_text(v: Column) -> Column:
    """A JSON value read as text: strings unquoted, other values as JSON text."""
    return F.try_variant_get(v, "$", "string")


def json_text(v: Column) -> Column:
    """JSON text of a variant value (null stays null)."""
    return F.to_json(v)


def canonical(col: str | Column) -> Column:
    """Canonical JSON text: keys sorted and spacing removed, so equal values compare equal."""
    return F.to_json(parse(col))
