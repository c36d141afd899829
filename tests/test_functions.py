"""Compare column expressions with plain Python equivalents. Malformed inputs are synthetic."""

import re
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keeperbook.functions import formatting, object_names, times
from keeperbook.functions.instructions import extract_compute_units
from keeperbook.plans.replies import commands
from tests.support import (
    START,
    timestamp_at,
    make_raw_file_name,
    make_df,
    format_iso,
    rows_of,
)


def evaluate_columns(spark, values, sql_type, *columns):
    indexed_df = make_df(spark, list(enumerate(values)), f"n int, x {sql_type}")
    aliased_columns = (
        column.alias(f"c{index}") for index, column in enumerate(columns)
    )
    return [row[1:] for row in rows_of(indexed_df, "n", *aliased_columns)]


def parse_epoch_second_strictly(text):
    if not re.fullmatch(times.TIME_PATTERN, text):
        return None
    try:
        return int(
            datetime(*map(int, re.findall("[0-9]+", text)), tzinfo=UTC).timestamp()
        )
    except ValueError:
        return None


def test_timestamp_parsing_requires_exact_format_and_valid_datetime(spark):
    valid_text = "2024-02-29T23:59:59Z"
    chars = "0369-+:.TZz \n\0é٣"
    texts = {
        valid_text,
        "",
        "0000-01-01T00:00:00Z",
        "0001-01-01T00:00:00Z",
        "1582-10-10T00:00:00Z",
    }
    texts |= {"1969-12-31T23:59:59Z", "2022-06-12T24:00:00Z", "+022-06-12T10:00:00Z"}
    for position in range(len(valid_text) + 1):
        prefix, suffix = valid_text[:position], valid_text[position:]
        texts |= {
            prefix + char + suffix[offset:]
            for char in ["", *chars]
            for offset in (0, 1)
        }
        texts |= {
            prefix + char1 + char2 + suffix[2:] for char1 in chars for char2 in chars
        }
    texts = sorted(texts)
    actual = evaluate_columns(
        spark,
        texts,
        "string",
        F.when(times.is_valid_time("x"), times.valid_time_to_epoch_second("x")),
        F.unix_seconds(times.parse_time(F.col("x"))),
    )
    mismatches = [
        text
        for text, row in zip(texts, actual)
        if row != (parse_epoch_second_strictly(text),) * 2
    ]
    assert mismatches == []


def test_timestamp_formatting_and_date_conversion_use_utc(spark):
    timestamps = [
        timestamp_at(0),
        timestamp_at(86_399),
        timestamp_at(45_296),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    ]
    x = F.col("x")
    file_name = object_names.build_window_file_name(x, times.add_seconds(x, 600))
    columns = [
        times.format_time(x),
        times.to_utc_date(x),
        object_names.window_id(x),
        file_name,
    ]
    assert evaluate_columns(spark, timestamps, "timestamp", *columns) == [
        (
            format_iso(ts),
            ts.date(),
            ts.strftime("%Y%m%dT%H%M%S"),
            make_raw_file_name(ts),
        )
        for ts in timestamps
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(0, 1e12), min_size=50, max_size=200))
def test_number_formatting_matches_python(spark, generated_values):
    values = [0.125, 0.375, 0.005, 1050.0, 999.995, *generated_values]
    x = F.col("x")
    assert evaluate_columns(
        spark,
        [*values, None],
        "double",
        formatting.amount(x),
        formatting.percentage(x % 1),
    ) == [*((f"{value:,.2f}", f"{value % 1:.1%}") for value in values), ("nan", "nan%")]


def test_extract_compute_units_uses_last_matching_line_of_full_log(spark):
    expected_by_log = {
        "used 1 of 9 units\n" + "note\n" * 10_000 + "used 2 of 9 units": 2,
        "used 1 of 9 units\nused 2 of 9 uni": 1,
        "used 1 of 9 units\r\n": None,
        "used 1234567890 of 9 units": None,
        None: None,
    }
    actual = evaluate_columns(
        spark, list(expected_by_log), "string", extract_compute_units(F.col("x"))
    )
    assert [units for (units,) in actual] == list(expected_by_log.values())


def test_commands_are_split_on_ascii_whitespace_only(spark):
    # Synthetic chat messages.
    texts = [
        "$stats\r\nA b",
        "$rewards",
        "$rewards A b",
        " $stats A",
        "$statsA",
        "$Stats A",
        None,
    ]
    rows = [
        (message_id, START, 1, 1, text) for message_id, text in enumerate(texts)
    ] * 2
    schema = "message_id long, sent_at timestamp, channel_id long, author_id long, content string"
    assert rows_of(
        commands(make_df(spark, rows, schema)), "message_id", "keeper_address"
    ) == [
        (0, "A"),
        (1, None),
        (2, "A b"),
    ]
