"""Test the catalog queries against their reference SQL on sample, edge-case and empty tables."""

import pytest

from keeperbook.queries import sql
from keeperbook.queries.catalog import all_queries
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    run_concurrently,
    to_sorted_tuples,
)

QUERIES = all_queries()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, data_root):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run all queries concurrently, which also checks that they do not interfere."""
    return run_concurrently(
        lambda name: QUERIES[name](spark, data_dir).toArrow(), reversed(QUERIES)
    )


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(name, results, data_dir):
    expected = connect_duckdb(data_dir).sql(sql.statement(name)).to_arrow_table()
    actual = results[name].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(to_sorted_tuples(actual), to_sorted_tuples(expected))


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(sql.names())))
def test_query_without_reference_sql_returns_rows_iff_input_is_nonempty(
    name, results, data_dir
):
    [(input_count,)] = (
        connect_duckdb(data_dir)
        .sql("SELECT count(*) FROM keeper_transactions")
        .fetchall()
    )
    assert (results[name].result().num_rows > 0) == (input_count > 0)


def test_streamed_stats_replies_match_wallet_reports(results, data_dir):
    expected = (
        connect_duckdb(data_dir).sql(sql.statement("stats_answers")).to_arrow_table()
    )
    replies = to_sorted_tuples(results["stream_stats_replies"].result())
    reports = {
        address: report
        for address, _, report in to_sorted_tuples(results["stats_report"].result())
    }
    assert replies == [
        (*row, reports.get(row[2])) for row in to_sorted_tuples(expected)
    ]


def test_report_shows_the_formatted_values_in_order(results, data_dir):
    expected = (
        connect_duckdb(data_dir).sql(sql.statement("report_values")).to_arrow_table()
    )
    reports = to_sorted_tuples(results["stats_report"].result())
    assert [row[:2] for row in reports] == to_sorted_tuples(expected)
    for _, values, report in reports:
        rendered_values = [
            line.split(": ")[1] for line in report.splitlines() if ": " in line
        ]
        assert rendered_values == values.split("|") and len(rendered_values) == 22
