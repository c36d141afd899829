"""Parsing and flattening of instructions from the nested feed or API response bodies."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeperbook.functions import json_values
from keeperbook.sources.outsized import revalidate_oversized_body

ACCEPTED = "accepted"

# Columns that ``validate`` parses from an accepted response body.
CONTENT_COLUMNS = ("instructions", "long_texts")


class LeafField(NamedTuple):
    """An instruction field's SQL type and its paths in an API response and in the feed."""

    sql_type: str
    in_response: str
    in_feed: str


LEAF_FIELDS = {
    "program_id": LeafField("string", "program.id", "program.id"),
    "program_name": LeafField("string", "program.name", "program.name"),
    "program_parsed_name": LeafField(
        "string", "program.parsedName", "program.parsed_name"
    ),
    "action_name": LeafField("string", "action.name", "action.name"),
    "action_type": LeafField("string", "action.type", "action.type"),
    "payload": LeafField("string", "data.base58", "data.base58"),
    "is_external": LeafField("boolean", "external", "is_external"),
    "transaction_id": LeafField("string", "transaction.signature", "txn.signature"),
    "success": LeafField("boolean", "transaction.success", "txn.success"),
    "transaction_index": LeafField(
        "bigint", "transaction.transactionIndex", "txn.transaction_index"
    ),
    "fee_payer": LeafField("string", "transaction.feePayer", "txn.fee_payer"),
    "log_logs": LeafField("string", "log.logs", "log.logs"),
    "log_instruction": LeafField("string", "log.instruction", "log.instruction"),
    "log_result": LeafField("string", "log.result", "log.result"),
    "accounts_count": LeafField("bigint", "accountsCount", "accounts_count"),
    "block_height": LeafField("bigint", "block.height", "block.height"),
    "block_timestamp_iso8601": LeafField(
        "string", "block.timestamp.iso8601", "block.timestamp.iso8601"
    ),
}


def flatten_feed(feed: DataFrame, keep: Sequence[str] = ("received_at",)) -> DataFrame:
    """Flatten the feed to its leaf fields plus the ``keep`` columns. Unused fields are pruned."""
    field_exprs = (f"{field.in_feed} AS {name}" for name, field in LEAF_FIELDS.items())
    return feed.selectExpr(*field_exprs, *keep)


def _reparse_element(element: Column, schema: str) -> Column:
    error_message = F.format_string(
        "Response %s has an instruction too large to read.", "response_id"
    )
    parsed = F.coalesce(F.try_parse_json(element), F.raise_error(error_message))
    return F.try_variant_get(parsed, "$", schema)


def validate(responses: DataFrame, element_schema: str = "struct<>") -> DataFrame:
    """Add each response's ``verdict`` and, if it is accepted, its array of ``instructions``.

    The verdict is the first match among ``bad_status``, ``not_json`` (not exactly one JSON object),
    ``errors`` (a top-level key of that name, with any value), ``no_instructions`` and ``accepted``.
    Elements are parsed as ``element_schema``; the default only supports counting them. Body size
    never affects the verdict, but strings from an oversized body may be returned in ``long_texts``.
    Responses already validated with the ``variant`` schema are not parsed again.
    """
    body = F.col("body")
    document = F.col("_document")
    instructions = F.col("instructions")
    if "instructions" in responses.columns:
        typed = F.transform(
            instructions, lambda x: F.try_variant_get(x, "$", element_schema)
        )
        return responses.withColumn("instructions", typed)

    is_ok = F.col("status_code").eqNullSafe(200)
    parsed_df = responses.withColumn(
        "_document", F.when(is_ok, json_values.parse_document(body))
    )
    extracted_df = parsed_df.withColumns(
        {
            "_is_whole": json_values.is_complete_json(document, body),
            "_root": json_values.get_value_at_path(
                document, "", "struct<errors: variant>"
            ),
            "_second": revalidate_oversized_body(
                F.when(is_ok & document.isNull(), body)
            ),
            "instructions": json_values.get_value_at_path(
                document, ".data.solana.instructions", f"array<{element_schema} >"
            ),
        }
    )
    verdict = (
        F.when(~is_ok, "bad_status")
        .when(~F.col("_is_whole") | F.col("_root").isNull(), "not_json")
        .when(F.col("_root.errors").isNotNull(), "errors")
        .when(instructions.isNull(), "no_instructions")
        .otherwise(ACCEPTED)
    )
    reparsed = F.transform(
        "_second.elements", lambda x: _reparse_element(x, element_schema)
    )
    return extracted_df.withColumns(
        {
            "verdict": F.coalesce("_second.verdict", verdict),
            "instructions": F.when(verdict == ACCEPTED, instructions).otherwise(
                reparsed
            ),
            "long_texts": F.col("_second.long_texts"),
        }
    ).drop("_document", "_is_whole", "_root", "_second")


def drop_accepted_bodies(validated_df: DataFrame) -> DataFrame:
    """Set ``body`` to null for accepted responses. Rejected bodies are kept for quarantine."""
    return validated_df.withColumn(
        "body", F.when(F.col("verdict") != ACCEPTED, F.col("body"))
    )


def _build_variant_schema(paths: Sequence[str]) -> str:
    """Build a nested struct schema with a variant field at each dotted path."""
    subpaths_by_key: dict[str, list[str]] = {}
    for path in paths:
        key, _, subpath = path.partition(".")
        subpaths_by_key.setdefault(key, []).append(subpath)
    fields = (
        f"`{key}`: {'variant' if subpaths == [''] else _build_variant_schema(subpaths)}"
        for key, subpaths in subpaths_by_key.items()
    )
    return f"struct<{', '.join(fields)}>"


def explode_instructions(
    responses: DataFrame, fields: Sequence[str] = tuple(LEAF_FIELDS)
) -> DataFrame:
    """Validate responses and return one row per instruction, with ``element_index`` and ``fields``.

    A rejected or empty response yields one row with a null index, so a single pass over the bodies
    produces both the data and the request metadata. Only rejected responses keep their ``body``.
    Fields are cast independently, so a type mismatch nulls only the affected field.
    """
    schema = _build_variant_schema([LEAF_FIELDS[name].in_response for name in fields])
    validated_df = drop_accepted_bodies(validate(responses, schema))
    zipped = F.arrays_zip(
        "instructions", F.coalesce("long_texts", F.array()).alias("long_texts")
    )
    elements = validated_df.select(
        "*", F.posexplode_outer(zipped).alias("element_index", "element")
    )

    def extract_field(field: LeafField) -> Column:
        typed = json_values.strict_cast(
            F.col(f"element.instructions.{field.in_response}"), field.sql_type
        )
        if field.sql_type != "string":
            return typed
        return F.coalesce(
            F.try_element_at("element.long_texts", F.lit(field.in_response)), typed
        )

    field_columns = {name: extract_field(LEAF_FIELDS[name]) for name in fields}
    return elements.withColumns(field_columns).drop(*CONTENT_COLUMNS, "element")


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten accepted responses to one row per instruction, unfiltered and with all leaf fields."""
    elements = explode_instructions(responses).where(F.col("element_index").isNotNull())
    return elements.select("response_id", "element_index", *LEAF_FIELDS)
