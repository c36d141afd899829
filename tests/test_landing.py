"""Tests for replaying a stored table as a stream."""

import pytest

from keeperbook.streaming.landing import replay_as_stream
from tests.test_shuffled_bytes import measure_shuffle_bytes


def test_replay_does_not_shuffle_full_table(spark):
    text_expr = "concat_ws('', transform(sequence(1, 20), n -> sha2(concat(id, '-', n), 256))) AS text"
    df = spark.range(3_000).selectExpr("id % 100 AS arrival", text_expr)
    assert (
        measure_shuffle_bytes(spark, lambda: replay_as_stream(df, "arrival"))
        < 0.1 * 3_000 * 20 * 64
    )


@pytest.mark.parametrize("parts", [1, 64])
@pytest.mark.parametrize(
    "arrival", ["-id", "if(id < 300, 0, id % 2 + 1)", "7", "nullif(id % 2, 0)"]
)
def test_replay_emits_all_rows_in_equal_batches_ordered_by_arrival(
    spark, tmp_path, arrival, parts
):
    df = spark.range(0, 900, 1, parts).selectExpr("id", f"{arrival} AS arrival")
    batches = []
    writer = replay_as_stream(df, "arrival").writeStream.option(
        "checkpointLocation", str(tmp_path)
    )
    writer = writer.foreachBatch(lambda batch_df, _: batches.append(batch_df.collect()))
    writer.trigger(availableNow=True).start().awaitTermination()
    assert [len(batch) for batch in batches] == [300] * 3
    assert sorted(row for batch in batches for row in batch) == df.collect()
    arrivals = [
        value
        for batch in batches
        for value in sorted(row.arrival or 0 for row in batch)
    ]
    assert arrivals == sorted(arrivals)
