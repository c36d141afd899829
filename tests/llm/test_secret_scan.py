"""Test secret detection and redaction. All credentials are synthetic."""

import hashlib
import json
import random
import re
import string

import pytest

from keeperbook.llm import queries, secret_scan
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import make_df, rows_of

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def random_key(seed, length=32, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_pattern_spans(text):
    findings = [
        ("assign", m)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    findings += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    findings += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    findings.sort(key=lambda finding: finding[1].start())
    return [f"{kind}:{m.start()}:{m.end()}" for kind, m in findings]


def novel(text):
    return [
        text[start:end]
        for kind, start, end, *_ in secret_scan.find_spans(text)
        if kind == "novel"
    ]


def test_fixed_patterns_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "apikey",
        "API_KEY",
        "ſecret",
        "to\u212aen",
        "=",
        "=",
        ": ",
        '"',
    ]
    fragments += [
        "AKIA",
        "ABCDEF012345",
        "0123456789abcdef",
        "abcdefg",
        "é😀",
        " ",
        "\n",
        "x",
    ]
    texts = [None, "", "token=secret: abcdefghij", f"token = '{'a1' * 16}'"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    data_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    rows = collect_by_id(queries.secret_spans(spark, data_dir))
    for doc_id, text in enumerate(texts):
        expected, row = find_pattern_spans(text or ""), rows[doc_id]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row["spans"]) == expected
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
    assert rows[3]["spans"] == "assign:0:41,hex:9:41"


@pytest.mark.parametrize(
    "template",
    [
        "Authorization: Bearer {}",
        'client.setPrivateKey("{}")',
        "postgres://admin:{}@db.example.com/main",
        "The passphrase is {}, keep it safe.",
        "with a token: https://{}@git.example.com/main",
        "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----",
    ],
)
def test_detects_random_strings_in_sensitive_context(template):
    keys = [random_key(seed, 20 + 3 * seed) for seed in range(60)]
    detected = [
        novel(f"{generate_text(1, 80)}\n{template.format(key)}\n") == [key]
        for key in keys
    ]
    assert sum(detected) >= 58


@pytest.mark.parametrize(
    "template",
    ['DB_PASSWORD="{}"', "{{'pwd': '{}'}}", "postgres://app:{}@db.example.com/main"],
)
def test_detects_full_span_of_passwords_with_symbols(template):
    alphabet = string.ascii_letters + string.digits + "!#$%&*?^" * 2
    keys = [
        f"{random_key(seed, seed % 12)}!{random_key(~seed, 16, alphabet)}"
        for seed in range(60)
    ]
    detected = [
        novel(f"{generate_text(1, 80)}\n{template.format(key)}\n") == [key]
        for key in keys
    ]
    assert sum(detected) >= 58


def test_ignores_identifiers_placeholders_and_strings_without_sensitive_context():
    benign_texts = [
        "credential = get_default_credentials_provider_v2()",
        "Bearer YOUR_ACCESS_TOKEN_HERE_1234567890",
        "private key: xxxxxxxxxxxxxxxx0000000000000000",
        "class Qz7WidgetRegistry: pass\nsession = Qz7WidgetRegistryFactory()",
        "the token AbstractSingletonProxyFactoryBean",
        'password = "${S3_BUCKET_PASSWORD_QA}"',
        'cache_key = "{tenant.id}:{page2}:v7"',
        'token: "https://q7.example.com/x?v=1"',
        '"password": "パスワードは8文字以上で入力してください。"',
        'password = "changeme!changeme!123"',
        "postgres://app:<your-db2-password>@db.example.com/main",
        f"The build id is {random_key(1)}.",
        f"token\n{random_key(2)}",
    ]
    assert [novel(text) for text in benign_texts] == [[]] * len(benign_texts)


def test_detects_every_occurrence_of_repeated_key():
    key = random_key(3)
    assert novel(f"Bearer {key}\nBearer {key}") == [key, key]


def test_corpus_identifiers_suppress_false_positives(spark):
    documents_df = make_documents_df(
        spark, ["zorblat quenmix vashtul"] * 3 + ["rareword"]
    )
    identifiers = secret_scan.collect_corpus_identifiers(documents_df, size=3)
    assert set(identifiers) - set(secret_scan.COMMON_IDENTIFIERS) == {
        "zorblat",
        "quenmix",
        "vashtul",
    }
    text = "session zorblat_vashtul_quenmix2"
    assert novel(text)
    assert not secret_scan.find_spans(
        text, secret_scan.NoveltyConfig(identifiers=identifiers)
    )


def test_redaction_removes_all_secrets_and_preserves_clean_rows(spark):
    sensitive_text = f'é token = "{"ab12" * 10}" and Bearer {random_key(4)}.'
    rows = [(1, sensitive_text, len(sensitive_text)), (2, "clean", 99), (3, None, None)]
    redacted_df = secret_scan.redact(
        make_df(spark, rows, "doc_id long, text string, n_chars long")
    )
    expected = 'é token = "[REDACTED]" and Bearer [REDACTED].'
    assert rows_of(redacted_df) == [(1, expected, len(expected)), *rows[1:]]
    assert rows_of(secret_scan.scan(redacted_df)) == [(1, []), (2, []), (3, [])]


@pytest.mark.parametrize("headers", [[], ["Proc-Type: 4,ENCRYPTED", ""]])
@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_detects_every_private_key_line_in_plain_text_and_json(headers, line_break):
    key_lines = [*(random_key(seed, 64) for seed in range(25)), "q7Zx0A=="]
    pem_lines = [
        "-----BEGIN PRIVATE KEY-----",
        *headers,
        *key_lines,
        "-----END PRIVATE KEY-----",
    ]
    key = line_break.join(pem_lines)
    assert novel(json.dumps({"private_key": key})) == novel(key) == key_lines


def test_sensitive_context_extends_to_closing_quote():
    key = random_key(5)
    assert novel(
        f'cookie: "{generate_text(1, 30)} {key}" and build {random_key(6)}'
    ) == [key]


@pytest.mark.parametrize(
    "template",
    ["mysql://app:{}@db.example.com", "uid=app;pwd={};", "pwd: {}", "pwd = '{}'"],
)
def test_detects_short_passwords_in_connection_strings_and_assignments(template):
    keys = [random_key(seed, 12) for seed in range(60)]
    assert sum(novel(template.format(key)) == [key] for key in keys) >= 58
    assert [novel(template.format(value)) for value in ("changeme", "${DB2_PASS}")] == [
        [],
        [],
    ]
