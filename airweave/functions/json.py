"""SQL expressions over JSON text, through Spark's VARIANT type.

Bodies are parsed once with ``try_parse_json`` (bad JSON gives NULL, never an
error) and cast to ``map<string, variant>`` so keys stay case-sensitive and
values keep their JSON types. A JSON number is told apart from numeric text by
the variant's own type, so ``"12"`` is never read as 12.

The helpers take and return Spark SQL expression text: a rule made of many
small functions becomes one expression, built and analysed in a single step.
:func:`col` turns the text into a Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names of JSON numbers (decimals appear as DECIMAL(p,s)).
_NUMBER_TYPES = "'^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)'"


def col(sql: str) -> Column:
    """A Column from SQL expression text."""
    return F.expr(sql)


def quote(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_variant(text: str) -> str:
    """JSON text to VARIANT; NULL text or invalid JSON gives NULL."""
    return f"try_parse_json({text})"


def as_object(variant: str) -> str:
    """The variant as ``map<string, variant>`` when it is a JSON object, else NULL."""
    return f"try_variant_get({variant}, '$', 'map<string,variant>')"


def parse_object(text: str) -> str:
    """JSON text to ``map<string, variant>``; not an object (or not JSON) gives NULL."""
    return as_object(parse_variant(text))


def field(obj: str, key: str) -> str:
    """Top-level field of a parsed object map (case-sensitive); absent gives NULL."""
    return f"{obj}[{quote(key)}]"


def has_key(obj: str, key: str) -> str:
    return f"coalesce(map_contains_key({obj}, {quote(key)}), false)"


def is_number(value: str) -> str:
    """True when the variant holds a JSON number; NULL input gives false."""
    return f"coalesce(schema_of_variant({value}) RLIKE {_NUMBER_TYPES}, false)"


def is_string(value: str) -> str:
    return f"coalesce(schema_of_variant({value}) = 'STRING', false)"


def number_as_double(value: str) -> str:
    """A JSON number as DOUBLE; JSON null, text or anything else gives NULL."""
    return f"CASE WHEN {is_number(value)} THEN try_variant_get({value}, '$', 'double') END"


def number_as_decimal(value: str, scale: int = 10) -> str:
    """A JSON number as an exact ``decimal(38, scale)``; other values give NULL."""
    return f"CASE WHEN {is_number(value)} THEN try_variant_get({value}, '$', 'decimal(38,{scale})') END"


def string_value(value: str) -> str:
    """A JSON string without its quotes; other JSON values give NULL."""
    return f"CASE WHEN {is_string(value)} THEN try_variant_get({value}, '$', 'string') END"


def value_as_text(value: str) -> str:
    """A JSON string without quotes, any other non-null JSON value as its JSON text."""
    return (f"CASE WHEN {value} IS NULL OR is_variant_null({value}) THEN CAST(NULL AS STRING) "
            f"WHEN {is_string(value)} THEN try_variant_get({value}, '$', 'string') ELSE to_json({value}) END")
