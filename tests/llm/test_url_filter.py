"""Test URL filtering against a brute-force evaluation of every rule on every URL."""

import random
import re

import pytest

from keeperbook.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.llm.support import lower_ascii
from tests.support import make_df, rows_of


def evaluate_url(url, rules):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("prefix_bytes", [4, 1])
def test_verdicts_match_brute_force_despite_hash_prefix_collisions(spark, prefix_bytes):
    rng = random.Random(3)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "com", "É"], k=rng.randint(1, max_labels))
        )

    def random_path(max_parts):
        return "".join(
            rng.choices(["/", "/en", "/EN/", "x", "é"], k=rng.randint(0, max_parts))
        )

    verdicts = rng.choices(["allow", "block"], k=150)
    rules = [
        (random_host(3), f"/{random_path(2)}"[: rng.randint(0, 9)], verdict)
        for verdict in verdicts
    ]
    suffixes = ["", "?q=/en/", "#/en", "?u=http://b.com/"]
    urls = [
        f"https://{random_host(5).upper()}/{random_path(4)}{rng.choice(suffixes)}"
        for _ in range(500)
    ]
    urls += [
        None,
        "",
        "a.com/en",
        "://",
        "http://a.com",
        "http://a.com:80/",
        "x://a.com?/en",
    ]
    urls += [f"http://{'a.' * 5_000}com/{'en/' * 5_000}"]
    pages_df = make_df(spark, list(enumerate(urls)), "page_id long, url string")
    result_df = apply_url_rules(
        pages_df, make_df(spark, rules, RULE_SCHEMA), prefix_bytes=prefix_bytes
    )
    assert rows_of(result_df) == [
        (page_id, *evaluate_url(url, rules)) for page_id, url in enumerate(urls)
    ]


def test_edge_case_rules(spark):
    pages_df = make_df(
        spark, [(1, "http://a.com/x"), (2, None)], "page_id long, url string"
    )
    edge_case_rules = [
        ("A.com", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
    ]
    rules_df = make_df(spark, edge_case_rules, RULE_SCHEMA)
    actual = rows_of(apply_url_rules(pages_df, rules_df), "rule", "verdict")
    assert actual == [("a.com", "block"), (None, "allow")]
    default_verdicts_df = apply_url_rules(pages_df, rules_df.limit(0), default="block")
    assert rows_of(default_verdicts_df, "verdict") == [("block",)] * 2
    with pytest.raises(Exception, match="allow or block"):
        apply_url_rules(pages_df, make_df(spark, [("com", "/", "maybe")], RULE_SCHEMA))
