"""Test every built-in query and pipeline stage on edge-case rows and empty tables.

The credential and benchmark item in the corpus are synthetic.
"""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from keeperbook.llm import queries, sql
from keeperbook.llm.corpus import Corpus
from keeperbook.llm.workspace import ScratchSpace, stored
from keeperbook.sources import files
from tests.llm.support import (
    TABLES,
    replace_words,
    generate_words,
    generate_text,
    write_corpus,
)
from tests.support import run_concurrently, to_sorted_tuples

RUNS = [
    queries.source_mixture,
    queries.secret_spans,
    queries.language_model_scores,
    queries.deduplicated_passages,
    queries.main_texts,
    queries.benchmark_leaks,
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.document_licenses,
    queries.url_verdicts,
    corpus_pipeline.run,
]
STAGES = dict(corpus_pipeline.STAGES)

# Names that collide with columns the operators use internally.
CONFLICTING_COLUMNS = """row found document described rate copies copy cell n_tokens topic n_words kept block
    held_out size group bucket spans text_hash license digest host path rule verdict""".split()
SCHEMAS = {
    name: ", ".join([schema, *(f"`{column}` string" for column in CONFLICTING_COLUMNS)])
    for name, schema in TABLES.items()
}

ITEM = generate_text(1, 30)
NEAR = generate_words(2, 200)
LONG_TEXT_WORD_COUNT = 450_000
SECRET = f"token = {'0f' * 20}"
TEXTS = {
    1: None,
    2: "",
    3: " \n\t",
    4: f"{generate_text(4, LONG_TEXT_WORD_COUNT)} {ITEM} {SECRET}\nReleased under the MIT License.",
    5: " ".join(NEAR),
    6: " ".join(NEAR),
    7: " ".join(replace_words(NEAR, [100])),
    8: f"{generate_text(8, 60)} {SECRET}",
    9: f"{generate_text(9, 60)} {ITEM}",
    10: generate_text(10, 80),
    None: generate_text(11, 80),
    -(2**63): generate_text(12, 80),
    **{doc_id: generate_text(doc_id, 80) for doc_id in range(20, 80)},
}
ROWS = [
    (
        doc_id,
        text,
        *([None, None] if index % 7 == 0 else ["en", f"s{index % 2}"]),
        None,
        *CONFLICTING_COLUMNS,
    )
    for index, (doc_id, text) in enumerate(TEXTS.items())
]
ROWS.append(ROWS[9])
PAGE = (
    1,
    "http://example.com/en/1",
    "<nav>menu</nav><p>Some text.</p>",
    *CONFLICTING_COLUMNS,
)
EDGE_CASE_TABLES = {
    "documents": ROWS,
    "pages": [PAGE, PAGE, (2, None, None), (3, "", ""), (None, *PAGE[1:])],
    "benchmark": [(1, ITEM, *CONFLICTING_COLUMNS), (1, ITEM), (2, None), (None, "")],
    "labels": [(5, None, None), (None, 1, 1), (10, 1, 0), (10, 1, 0)],
}


def run_queries_and_stages(spark, data_dir):
    def run_job(job):
        if job in RUNS:
            return job(spark, data_dir).toArrow()
        return job(spark, Corpus(spark, data_dir).documents(), data_dir).toArrow()

    return run_concurrently(run_job, [*reversed(RUNS), *STAGES.values()])


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd"), SCHEMAS, **EDGE_CASE_TABLES)


@pytest.fixture(scope="module")
def on_odd(spark, odd_folder):
    return run_queries_and_stages(spark, odd_folder)


@pytest.fixture(scope="module")
def on_empty(spark, tmp_path_factory):
    without_labels = {
        name: schema for name, schema in TABLES.items() if name != "labels"
    }
    return run_queries_and_stages(
        spark, write_corpus(tmp_path_factory.mktemp("empty"), without_labels)
    )


def column(future, name, key="doc_id"):
    table = future.result()
    return dict(zip(table[key].to_pylist(), table[name].to_pylist()))


def count_ids(future):
    return Counter(future.result()[0].to_pylist())


@pytest.mark.parametrize("job", [*RUNS, *STAGES.values()])
def test_empty_input_returns_no_rows(on_empty, job):
    assert on_empty[job].result().num_rows == 0


@pytest.mark.parametrize(
    "run", [run for run in RUNS[:-1] if run is not queries.benchmark_leaks]
)
def test_returns_result_for_every_edge_case_row(on_odd, on_empty, run):
    table = (
        "pages" if run in (queries.main_texts, queries.url_verdicts) else "documents"
    )
    expected = [row[0] for row in EDGE_CASE_TABLES[table]]
    deduplicates_ids = run is queries.document_licenses
    assert count_ids(on_odd[run]) == Counter(
        set(expected) if deduplicates_ids else expected
    )
    assert on_odd[run].result().column_names == on_empty[run].result().column_names


def test_null_and_empty_texts_return_documented_results(on_odd):
    for doc_id in (1, 2, 3):
        assert column(on_odd[queries.source_mixture], "n_tokens")[doc_id] == 0
        assert column(on_odd[queries.secret_spans], "spans")[doc_id] == ""
        assert column(on_odd[queries.language_model_scores], "n_tokens")[doc_id] == 1
        assert (
            column(on_odd[queries.deduplicated_passages], "text")[doc_id]
            == TEXTS[doc_id]
        )
        assert column(on_odd[queries.quality_verdicts], "failed_rules")[doc_id] == [
            "too_short"
        ]
        assert column(on_odd[queries.near_duplicates], "component_id")[doc_id] == doc_id
        assert column(on_odd[queries.document_licenses], "licenses")[doc_id] == []
    texts = column(on_odd[queries.main_texts], "text", "page_id")
    assert texts == {1: "Some text.", 2: "", 3: "", None: "Some text."}


def test_long_text_is_not_truncated(on_odd):
    word_count = LONG_TEXT_WORD_COUNT + 38
    assert column(on_odd[queries.source_mixture], "n_tokens")[4] == word_count
    assert (
        column(on_odd[queries.language_model_scores], "n_tokens")[4] == word_count + 1
    )
    assert 1.9 < column(on_odd[queries.language_model_scores], "bits_per_byte")[4] < 2.3
    assert column(on_odd[queries.quality_verdicts], "n_words")[4] == word_count
    assert column(on_odd[queries.near_duplicates], "n_shingles")[4] > 0.999 * word_count
    assert column(on_odd[queries.deduplicated_passages], "text")[4] == TEXTS[4]
    assert column(on_odd[queries.secret_spans], "n_assign")[4] == 1
    assert column(on_odd[queries.document_licenses], "license")[4] == "MIT"
    assert count_ids(on_odd[queries.benchmark_leaks]) == {4: 1, 9: 1}


def test_url_verdicts_match_reference_sql(on_odd, odd_folder):
    connection = duckdb.connect()
    pages_path = f"{odd_folder}/pages.parquet"
    connection.execute(f"CREATE VIEW pages AS SELECT page_id, url FROM '{pages_path}'")
    expected = connection.sql(sql.URL_VERDICTS_SQL).to_arrow_table()
    assert to_sorted_tuples(on_odd[queries.url_verdicts].result()) == to_sorted_tuples(
        expected
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_rules", [1, 2, 3]),
        ("near_duplicates", [6, 7, 10]),
        ("decontamination", [4, 9]),
        ("secret_scan", []),
    ],
)
def test_filter_stages_drop_only_expected_rows(on_odd, name, dropped):
    assert count_ids(on_odd[STAGES[name]]) == Counter(row[0] for row in ROWS) - Counter(
        dropped
    )


@pytest.mark.parametrize("job", [*STAGES.values(), corpus_pipeline.run])
def test_stages_preserve_input_columns(on_odd, job):
    unredacted_rows = [
        row for row in to_sorted_tuples(on_odd[job].result()) if row[0] not in (4, 8)
    ]
    assert unredacted_rows and set(unredacted_rows) <= set(ROWS)


def test_pipeline_applies_all_stages(on_odd):
    assert column(on_odd[STAGES["secret_scan"]], "text")[8].endswith(
        "token = [REDACTED]"
    )
    output_texts = column(on_odd[corpus_pipeline.run], "text")
    assert not {1, 2, 3, 4, 6, 7, 9} & set(output_texts) and 20 < len(output_texts) < 45
    assert not any(SECRET in text for text in output_texts.values())


def test_scratch_space_deletes_temp_tables_and_restores_session_config(spark):
    with ScratchSpace(spark) as scratch:
        temp_df = scratch.store(spark.range(3), "passing")
        persisted_df = stored(temp_df, "lasting")
    assert (
        not files.exists(spark, temp_df.inputFiles()[0]) and persisted_df.count() == 3
    )
    assert spark.conf.get("spark.checkpoint.dir") in persisted_df.inputFiles()[0]
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled", None)
        is None
    )
