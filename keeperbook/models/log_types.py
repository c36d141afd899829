"""Instruction type classification from logs and account counts, to help label unknown payloads."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeperbook.config import CONSUME_CLASS, KNOWN_PREFIXES, TRACKED_PROGRAM
from keeperbook.functions.instructions import (
    extract_compute_units,
    extract_prefix,
    get_instruction_type,
)
from keeperbook.plans.transactions import filter_by_program, with_block_time

_NUM_HASH_FEATURES = 1 << 13

# Most hash buckets are empty, so the default smoothing of 1 would dominate a small training set.
_SMOOTHING = 0.01


def _feature_tokens() -> Column:
    """Build tokens from all log words, the account count and log-bucketed compute units."""
    logs = F.coalesce("log_logs", F.lit(""))
    units_bucket = F.floor(F.log2(extract_compute_units(logs) + 1) * 4)
    numeric_tokens = F.array(
        F.concat_ws("=", F.lit("#accounts"), F.col("accounts_count").cast("string")),
        F.concat_ws("=", F.lit("#units"), units_bucket.cast("string")),
    )
    return F.concat(F.regexp_extract_all(logs, F.lit(r"\p{L}+"), 0), numeric_tokens)


def predict_types(
    instructions: DataFrame, origin: date, program: str = TRACKED_PROGRAM
) -> DataFrame:
    """Predict a known instruction type for each call from ``origin`` on.

    Trains naive Bayes on earlier labeled calls. The payload is not used as a feature; it only
    supplies the training labels and the ``known_type`` for evaluation.
    """
    payload = F.col("payload")
    calls = with_block_time(filter_by_program(instructions, program)).select(
        "transaction_id",
        extract_prefix(payload).alias("prefix"),
        get_instruction_type(payload, KNOWN_PREFIXES).alias("known_type"),
        (F.col("activity_date") < origin).alias("is_past"),
        _feature_tokens().alias("clues"),
    )
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    calls = hashing_tf.transform(calls)
    training_df = calls.where("is_past AND known_type IS NOT NULL")
    scoring_df = calls.where("NOT is_past")
    types = sorted(training_df.agg(F.collect_set("known_type")).first()[0])
    if types:
        label = F.array_position(F.lit(types), F.col("known_type")) - 1
        model = NaiveBayes(smoothing=_SMOOTHING).fit(
            training_df.withColumn("label", label)
        )
        scoring_df = model.transform(scoring_df)
        predicted_type = F.get(F.lit(types), F.col("prediction").cast("int"))
    else:
        predicted_type = F.lit(CONSUME_CLASS)
    return scoring_df.select(
        "transaction_id", "prefix", "known_type", predicted_type.alias("predicted_type")
    )
