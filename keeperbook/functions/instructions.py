"""Column expressions that derive an instruction's type and reward class from its payload."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from keeperbook.config import CONSUME_CLASS, KEEPER_PREFIXES, OTHER_CLASS, PREFIX_LENGTH


def extract_prefix(payload: Column) -> Column:
    """Extract the instruction type prefix, or the whole payload if it is shorter."""
    return F.substring(payload, 1, PREFIX_LENGTH)


def has_prefix(
    payload: Column, prefixes: Mapping[str, str] = KEEPER_PREFIXES
) -> Column:
    """Check whether the payload's prefix is in ``prefixes``. A null payload yields null."""
    return extract_prefix(payload).isin(*prefixes)


def get_instruction_type(
    payload: Column, prefixes: Mapping[str, str] = KEEPER_PREFIXES
) -> Column:
    """Look up the payload's instruction type in ``prefixes``, returning null if not found."""
    type_by_prefix = F.create_map(
        *(F.lit(text) for entry in prefixes.items() for text in entry)
    )
    return F.try_element_at(type_by_prefix, extract_prefix(payload))


def get_reward_class(instruction_type: Column) -> Column:
    """Map a keeper instruction type to its reward class."""
    return F.when(instruction_type == CONSUME_CLASS, CONSUME_CLASS).otherwise(
        OTHER_CLASS
    )


def extract_compute_units(logs: Column) -> Column:
    """Extract the outermost call's compute units from the last ``used N of M units`` log line."""
    pattern = r"(?dm)^used ([0-9]{1,9}) of [0-9]{1,9} units$"
    return F.try_element_at(F.regexp_extract_all(logs, F.lit(pattern)), F.lit(-1)).cast(
        "bigint"
    )
