"""Built-in license catalog: full text of short licenses, digests of long ones, one-line notices."""

# License identifier reported for a standalone "All rights reserved." notice.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# SPDX identifier, category, and the aliases used in notices.
_LICENSES = (
    ("MIT", "permissive", ("MIT", "Expat")),
    ("ISC", "permissive", ("ISC",)),
    ("BSD-2-Clause", "permissive", ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD")),
    ("BSD-3-Clause", "permissive", ("BSD 3-Clause", "3-Clause BSD", "New BSD")),
    ("Apache-2.0", "permissive", ("Apache 2.0", "Apache License 2.0")),
    ("BSL-1.0", "permissive", ("Boost Software License 1.0",)),
    ("Zlib", "permissive", ("zlib",)),
    ("Unlicense", "public_domain", ("Unlicense",)),
    ("CC0-1.0", "public_domain", ("CC0", "CC0 1.0", "CC0 1.0 Universal")),
    ("MPL-2.0", "weak_copyleft", ("MPL 2.0", "Mozilla Public License 2.0")),
    ("EPL-2.0", "weak_copyleft", ("EPL 2.0", "Eclipse Public License 2.0")),
)
# Abbreviation, full name, category and versions of the GNU licenses.
_GNU_LICENSES = (
    ("GPL", "General Public License", "copyleft", ("2.0", "3.0")),
    ("LGPL", "Lesser General Public License", "weak_copyleft", ("2.1", "3.0")),
    ("AGPL", "Affero General Public License", "copyleft", ("3.0",)),
)
# Code, terms and category of the Creative Commons licenses.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"),
)

# Components of a notice such as "This work is licensed under the MIT License".
_SUBJECTS = ("work", "file", "project", "software", "code", "content", "document")
_VERBS = ("licensed", "released", "distributed", "available")

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_GNU_HEADER = """This {subject} is free software: you can redistribute it and/or modify it under
the terms of the GNU {name} as published by the Free Software Foundation, either version {version}
of the License, or (at your option) any later version."""

# Digests of the long licenses, computed from the normalized official text.
_FULL_TEXT_DIGESTS = {
    "Apache-2.0": "2792d6ee5769fc973164eb8f40f095a02a6926df7ef6d32918bccab7bfc8621a",
    "CC0-1.0": "8ce56f4e920ad64762b08c170dab01f6c68e9f87667c8613848c2d380baada11",
    "GPL-2.0": "ac28acdcd8f57d405406e5c5834b8c3abada91f0fb12cff6450ab77f1bf25b18",
    "GPL-3.0": "c42fa6561a787908b5fd0b7667b3040c70a88c1a4aca1efe60213d6b9d0cdd25",
    "LGPL-2.1": "59a434c10ddb4f0eca0ba191c90f3a6435b8ebb075de5234dc57e032ecbf1e15",
    "LGPL-3.0": "ebb63d5fca7117242aff1ec1284bcda473f55653809b742dab3088466f6b2a20",
    "MPL-2.0": "55133a0204bc11c8ea7803f5dc741bc5b4829edb995197408143550d5383b838",
}
# Prefix and length of each normalized text.
_FULL_TEXT_OUTLINES = {
    "Apache-2.0": ("apachelicense2january200", 8_241),
    "CC0-1.0": ("creativecommonslegalcode", 5_582),
    "GPL-2.0": ("gnugeneralpubliclicense2", 14_013),
    "GPL-3.0": ("gnugeneralpubliclicense3", 27_582),
    "LGPL-2.1": ("gnulessergeneralpublicli", 20_637),
    "LGPL-3.0": ("gnulessergeneralpublicli", 5_803),
    "MPL-2.0": ("mozillapubliclicense2def", 11_739),
}


def _list_named_licenses() -> list[tuple[str, str, tuple[str, ...]]]:
    gnu_licenses = [
        (f"{code}-{v}", category, (f"{code} {v}", f"GNU {code} {v}", f"GNU {name} {v}"))
        for code, name, category, versions in _GNU_LICENSES
        for v in versions
    ]
    cc_licenses = [
        (
            f"CC-{code}-{v}",
            category,
            (f"CC {code} {v}", f"Creative Commons {terms} {v} {scope}"),
        )
        for code, terms, category in _CREATIVE_COMMONS_LICENSES
        for v, scope in (("3.0", "Unported"), ("4.0", "International"))
    ]
    return [*_LICENSES, *gnu_licenses, *cc_licenses]


def _build_notices(spdx_id: str, aliases: tuple[str, ...]) -> list[str]:
    intros = ["", *(f"This {subject} is " for subject in _SUBJECTS)]
    prefixes = [
        "License:",
        *(f"{intro}{verb} under" for intro in intros for verb in _VERBS),
    ]
    return [
        f"SPDX-License-Identifier: {spdx_id}",
        *(
            f"{prefix} {alias}{suffix}"
            for prefix in prefixes
            for alias in aliases
            for suffix in ("", " License")
        ),
    ]


def _build_titles(spdx_id: str) -> list[str]:
    """Build the titles that can precede a license's full text, excluding copyright statements."""
    titles = (f"{spdx_id} License", f"The {spdx_id} License")
    suffixes = ("", f" ({spdx_id})", " All rights reserved.")
    return [title + suffix for title in titles for suffix in suffixes]


def get_license_texts() -> list[tuple[str, str, str]]:
    """Return (license, category, text) for every known license text and notice variant."""
    full_texts = [
        ("MIT", "permissive", _MIT),
        ("ISC", "permissive", _ISC),
        ("BSD-2-Clause", "permissive", _BSD.format(third_clause="")),
        ("BSD-3-Clause", "permissive", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
    ]
    variants = [
        *full_texts,
        ("Apache-2.0", "permissive", _APACHE_HEADER),
        (RIGHTS_RESERVED, "proprietary", "All rights reserved."),
    ]
    variants += [
        (spdx_id, category, f"{title}\n\n{text}")
        for spdx_id, category, text in full_texts
        for title in _build_titles(spdx_id)
    ]
    variants += [
        (f"{code}-{v}", category, text)
        for code, name, category, versions in _GNU_LICENSES
        for v in versions
        for text in (
            _GNU_HEADER.format(subject="program", name=name, version=v),
            _GNU_HEADER.format(subject="library", name=name, version=v),
            f"SPDX-License-Identifier: {code}-{v}-only",
            f"SPDX-License-Identifier: {code}-{v}-or-later",
        )
    ]
    return variants + [
        (spdx_id, category, text)
        for spdx_id, category, aliases in _list_named_licenses()
        for text in _build_notices(spdx_id, aliases)
    ]


def get_full_text_digests() -> list[tuple[str, str, str, str, int]]:
    """Return (digest, license, category, opening, length) for licenses too long to inline."""
    categories = {spdx_id: category for spdx_id, category, _ in _list_named_licenses()}
    return [
        (digest, spdx_id, categories[spdx_id], *_FULL_TEXT_OUTLINES[spdx_id])
        for spdx_id, digest in _FULL_TEXT_DIGESTS.items()
    ]
