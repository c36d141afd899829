"""Tests for license detection. The copyright holders and the in-house license are fictional."""

import textwrap
from pathlib import Path

import pytest

from keeperbook.llm.known_licenses import RIGHTS_RESERVED, get_license_texts
from keeperbook.llm.license_scan import (
    load_built_in_digests,
    compute_license_digests,
    scan_licenses,
)
from tests.llm.support import collect_by_id, make_documents_df, generate_text
from tests.support import make_df

MIT, _, BSD_2, BSD_3, APACHE = (text for _, _, text in get_license_texts()[:5])
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def rewrap_text(text, width, prefix=""):
    paragraphs = (textwrap.fill(part, width) for part in text.split("\n\n") if part)
    return textwrap.indent("\n\n".join(paragraphs), prefix, lambda line: True)


def test_matching_ignores_formatting_but_rejects_modified_terms(spark):
    mit_variant = MIT.replace("sublicense", "sub-licence").replace("HOLDERS", "OWNERS")
    bulleted_bsd = BSD_2.upper().replace("1. ", "* ").replace("2. ", "* ")
    notice = "This work is licensed under the GNU General Public License, version 3."
    cases = [
        (f"Copyright (c) 2020 Some One\n\n{MIT}", ["MIT"], True),
        (
            rewrap_text(f"© Some One\n\n{mit_variant}", 41, " * ").replace(
                "\n", "\r\n"
            ),
            ["MIT"],
            True,
        ),
        (rewrap_text(bulleted_bsd, 24), ["BSD-2-Clause"], True),
        (f"Notes\n\n{BSD_3}\n\n{generate_text(1, 40)}", ["BSD-3-Clause"], False),
        (f"{rewrap_text(APACHE, 70, '# ')}\n\nimport os", ["Apache-2.0"], False),
        (
            f"{generate_text(2, 9)}\nLICENCED under the Apache licence v2",
            ["Apache-2.0"],
            False,
        ),
        ("x\nCopyright 2021 Some One. Released under the MIT License.", ["MIT"], False),
        (f"x\n{notice}", ["GPL-3.0"], False),
        (MIT.replace("free of charge", "for a fee"), [], False),
        ("This is not released under the MIT License.", [], False),
        ("Licensed under the Apache License, Version 1.1", [], False),
        ("Copyright 2020 Some One", [], False),
        (None, [], False),
        ("", [], False),
    ]
    documents_df = make_documents_df(spark, [text for text, _, _ in cases])
    rows = collect_by_id(scan_licenses(documents_df, load_built_in_digests(spark)))
    actual = [
        (rows[n]["licenses"], rows[n]["is_license_text"]) for n in range(len(cases))
    ]
    assert actual == [case[1:] for case in cases]


def test_selects_most_restrictive_license_including_custom_licenses(spark):
    custom_licenses = [
        ("House", "internal", "For staff only."),
        ("Blank", "permissive", "..."),
    ]
    custom_digests_df = compute_license_digests(
        make_df(spark, custom_licenses, "license string, category string, text string")
    )
    digests_df = load_built_in_digests(spark).union(custom_digests_df)
    multi_license_text = "// SPDX-License-Identifier: MIT\nLicensed under CC BY-NC 4.0."
    documents_df = make_documents_df(
        spark, [multi_license_text, multi_license_text + "\nfor STAFF only", ""]
    )
    rows = collect_by_id(scan_licenses(documents_df, digests_df))
    assert rows[0]["licenses"] == ["CC-BY-NC-4.0", "MIT"]
    assert [(rows[n]["license"], rows[n]["category"]) for n in range(3)] == [
        ("CC-BY-NC-4.0", "non_commercial"),
        ("House", "internal"),
        (None, None),
    ]


def test_all_rights_reserved_applies_only_without_license_grant(spark):
    copyright_line = "Copyright (c) 2020 Some One."
    reserved = "All rights reserved."
    cases = [
        (f"{copyright_line}\n{reserved}\n\n{BSD_2}", "BSD-2-Clause", True),
        (
            f"BSD 3-Clause License\n\n{copyright_line}\n{reserved}\n\n{BSD_3}",
            "BSD-3-Clause",
            True,
        ),
        (f"The MIT License (MIT)\n{copyright_line}\n{MIT}", "MIT", True),
        (
            f"# {copyright_line} {reserved}\n{rewrap_text(APACHE, 70, '# ')}\n\nimport os",
            "Apache-2.0",
            False,
        ),
        (
            f"x\n{copyright_line} {reserved} Released under the MIT License.",
            "MIT",
            False,
        ),
        (
            f"{generate_text(1, 40)}\n{copyright_line} {reserved}",
            RIGHTS_RESERVED,
            False,
        ),
        (f"{generate_text(1, 40)}\n{reserved}", RIGHTS_RESERVED, False),
    ]
    documents_df = make_documents_df(spark, [text for text, _, _ in cases])
    rows = collect_by_id(scan_licenses(documents_df, load_built_in_digests(spark)))
    actual = [
        (rows[n]["license"], rows[n]["is_license_text"]) for n in range(len(cases))
    ]
    assert actual == [case[1:] for case in cases]


def test_built_in_digests_are_unique(spark):
    digests_df = load_built_in_digests(spark)
    assert digests_df.groupBy("digest").count().where("count > 1").isEmpty()


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the system's licence files"
)
def test_matches_long_licenses_by_digest(spark):
    spdx_ids = {"Apache-2.0": "Apache-2.0", "GPL-3": "GPL-3.0", "MPL-2.0": "MPL-2.0"}
    texts = [
        textwrap.indent((SYSTEM_LICENSES / name).read_text().upper(), "// ")
        for name in spdx_ids
    ]
    rows = collect_by_id(
        scan_licenses(make_documents_df(spark, texts), load_built_in_digests(spark))
    )
    for doc_id, spdx_id in enumerate(spdx_ids.values()):
        assert rows[doc_id]["license"] == spdx_id and rows[doc_id]["is_license_text"]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the system's licence files"
)
def test_detects_long_licenses_embedded_in_text(spark):
    spdx_ids = {name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")}
    spdx_ids |= {name: f"{name}.0" for name in ("GPL-2", "GPL-3", "LGPL-3")}
    texts = [
        f"Terms\n{(SYSTEM_LICENSES / name).read_text()}{generate_text(1, 9)}"
        for name in spdx_ids
    ]
    documents_df = make_documents_df(spark, [*texts, "\n".join(texts)])
    rows = collect_by_id(scan_licenses(documents_df, load_built_in_digests(spark)))
    for doc_id, spdx_id in enumerate(spdx_ids.values()):
        assert (
            rows[doc_id]["license"] == spdx_id and not rows[doc_id]["is_license_text"]
        )
    assert rows[len(texts)]["licenses"] == sorted(spdx_ids.values())


def test_detects_custom_license_with_many_paragraphs(spark):
    license_text = "\n\n".join(
        f"{generate_text(n, 12)} under the terms of this licence" for n in range(40)
    )
    licenses_df = make_df(
        spark,
        [("House", "own", license_text)],
        "license string, category string, text string",
    )
    variants = [
        license_text,
        rewrap_text(license_text, 20, "# "),
        license_text.replace("this", "that", 1),
        f"{license_text} or not",
    ]
    documents_df = make_documents_df(
        spark, [f"Terms\n\n{text}\n\nThe end" for text in variants]
    )
    rows = collect_by_id(
        scan_licenses(documents_df, compute_license_digests(licenses_df))
    )
    assert [rows[n]["licenses"] for n in range(4)] == [["House"], ["House"], [], []]
