"""Detect schema drift in API responses and changes to the program's instructions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeperbook.config import KNOWN_PREFIXES, TRACKED_PROGRAM
from keeperbook.functions.instructions import has_prefix, extract_prefix
from keeperbook.functions.json_values import json_type
from keeperbook.functions.times import parse_time
from keeperbook.operators.joins import skew_join
from keeperbook.plans.transactions import BLOCK_TIME, filter_by_program
from keeperbook.session import materialize
from keeperbook.sources.instructions import validate

_LEVELS_PER_PASS = 4


def _flatten_one_level(nodes: DataFrame) -> DataFrame:
    """Explode each JSON object into one row per member, leaving other values unchanged."""
    members = F.col("value").try_cast("map<string, variant>")
    key = F.col("key")
    return nodes.select("*", F.explode_outer(members).alias("key", "member")).select(
        "shape",
        F.when(key.isNull(), F.col("path"))
        .otherwise(F.array_append("path", key))
        .alias("path"),
        F.when(key.isNull(), F.col("value")).otherwise(F.col("member")).alias("value"),
    )


def _extract_leaf_fields(samples: DataFrame) -> DataFrame:
    """Return the path and JSON type of every leaf field in each schema's sample, at any depth."""
    nodes = samples.withColumn("path", F.array().cast("array<string>"))
    has_members = F.size(F.col("value").try_cast("map<string, variant>")) > 0
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = _flatten_one_level(nodes)
        nodes = materialize(nodes)
        if nodes.where(has_members).count() == 0:
            break
    return nodes.select(
        "shape",
        F.array_join("path", ".").alias("field_path"),
        json_type(F.col("value")).alias("json_type"),
    ).where(F.col("json_type") != "object")


def profile_response_fields(responses: DataFrame) -> DataFrame:
    """Report the frequency and time range of each leaf path and JSON type in accepted instructions.

    Instructions have few distinct schemas, so they are counted by schema hash (``shape``) and only
    one sample per schema is flattened.
    """
    elements = (
        validate(responses, "variant")
        .select(
            "response_id",
            "window_start",
            F.explode_outer("instructions").alias("value"),
        )
        .where(F.col("value").try_cast("struct<>").isNotNull())
        .withColumn("shape", F.unhex(F.sha2(F.schema_of_variant("value"), 256)))
    )
    # Rows with a response_id hold a schema's per-response count; the null row holds its sample.
    is_sample = F.col("response_id").isNull()
    grouped = materialize(
        elements.selectExpr(
            "shape",
            "stack(2, response_id, window_start, NULL, NULL, NULL, value)"
            " AS (response_id, window_start, value)",
        )
        .groupBy("shape", "response_id", "window_start")
        .agg(F.count("*").alias("elements"), F.first("value").alias("value"))
    )
    leaf_fields = _extract_leaf_fields(
        grouped.where(is_sample).select("shape", "value")
    )
    return (
        skew_join(grouped.where(~is_sample).drop("value"), leaf_fields, ["shape"])
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("elements").alias("occurrences"),
            F.count_distinct("response_id").alias("responses"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
        )
    )


def find_unknown_prefixes(
    instructions: DataFrame, program: str = TRACKED_PROGRAM
) -> DataFrame:
    """Find unknown payload prefixes in successful calls. Keeper calls using them earn no reward."""
    payload = F.col("payload")
    return (
        filter_by_program(instructions, program)
        .where(
            F.col("success") & (payload != "") & ~has_prefix(payload, KNOWN_PREFIXES)
        )
        .withColumn("moment", parse_time(F.col(BLOCK_TIME)))
        .groupBy(extract_prefix(payload).alias("prefix"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("transaction_id").alias("transactions"),
            F.count_distinct("fee_payer").alias("wallets"),
            F.min("moment").alias("first_seen"),
            F.max("moment").alias("last_seen"),
        )
    )
