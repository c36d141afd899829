"""Strict JSON parsing using Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_document(text: Column) -> Column:
    """Parse ``text`` into a variant for ``is_complete_json`` and ``get_value_at_path``.

    Spark's parsers stop after the first value and ignore trailing content. To detect this, the
    text is wrapped in an array with its own hash appended as a sentinel. The hash is parsed as the
    second element only if the text is exactly one JSON value.
    """
    sentinel = F.xxhash64(text).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )


def is_complete_json(document: Column, text: Column) -> Column:
    """Check whether a document's source text is one valid JSON value with no trailing content."""
    return F.try_variant_get(document, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))


def get_value_at_path(document: Column, path: str, schema: str) -> Column:
    """Return the value at ``path`` (``".a.b"``, or ``""`` for root), or null on schema mismatch."""
    return F.try_variant_get(document, f"$[0]{path}", schema)


def strict_cast(value: Column, sql_type: str) -> Column:
    """Cast a variant to ``sql_type`` if its type matches exactly, otherwise return null.

    Values are never coerced, so ``"7"`` does not become 7.
    """
    return F.when(
        F.schema_of_variant(value) == sql_type.upper(), value.try_cast(sql_type)
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant.

    One of ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``.
    """
    variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(
            variant_type.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"),
            F.lower(variant_type),
        )
        .when(variant_type == "VOID", "null")
        .otherwise("number")
    )
