"""Tests for the corpus CLI."""

import pytest

from keeperbook.llm.cli import main
from tests.llm.support import write_corpus
from tests.support import rows_of


def test_command_writes_output_and_fails_if_path_exists(spark, tmp_path):
    pages = [(1, "http://example.com/en/1", ""), (2, "http://example.org/", "")]
    output_path = str(tmp_path / "verdicts")
    command = [
        "url-verdicts",
        "--data",
        write_corpus(tmp_path, pages=pages),
        "--output",
        output_path,
    ]
    main(command)
    assert rows_of(spark.read.parquet(output_path), "page_id", "verdict") == [
        (1, "block"),
        (2, "allow"),
    ]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near-duplicates" in capsys.readouterr().out
