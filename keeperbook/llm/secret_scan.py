"""Credential detection and redaction.

Three fixed patterns match well-known formats. In addition, any long string in a sensitive context
is a candidate and is scored by novelty: its zstandard-compressed size, using the surrounding text
and common identifiers as the compression dictionary, relative to that of a random string. Names
and placeholders compress well against the dictionary; keys do not.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeperbook.llm.texts import (
    pack_text_input,
    map_text_batches,
    slice_batches,
    document_frequencies,
    sanitize_text,
)

REDACTED = "[REDACTED]"

# (kind, regex, capture group of the secret, minimum secret length)
_PATTERNS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
KINDS = (*(kind for kind, *_ in _PATTERNS), "novel")

# Keywords that mark the rest of a line as sensitive: credential names, URL userinfo, and
# provider-specific token prefixes.
_KEYWORD_PATTERN = (
    r"(?i:passw|passphrase|pwd|secret|token|credential|bearer|authoriz|signature|cookie|session"
    r"|(?:\b|_|api|access|private)(?:key|auth|salt|pass)(?:\b|_))|[a-z]Key"
    r"|://[^\s/:@]{1,64}:|\b(?:gh[pousr]_|glpat-|xox[abprs]-|sk-|[sr]k_live_|AIza|eyJ)"
)
# A private key extends to its END line or, if that is missing, to the end of the base64 content.
_KEY_BLOCK_PATTERN = (
    r"(?s)PRIVATE KEY(?: BLOCK)?-----((?:(?!-----).)++(?=-----END)|[\sA-Za-z0-9+/=\\]+)"
)
# Inside a quoted key, line breaks and slashes may be escaped.
_KEY_LINE_PATTERN = (
    r"\\++[nrt]|((?:[A-Za-z0-9+/=_-]|\\++(?:/|u00(?i:2b|2f|3d)))++)|\\++"
)
# Matches from the end of a keyword through the quoted value assigned or passed to it.
_QUOTED_VALUE_PATTERN = (
    r"""[\w-]{0,64}+["']?\x20*+[:=(]\x20*+(["'])(?:\\.|(?!\1).)*+\1"""
)
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]+(?:[.~][A-Za-z0-9+/_-]+)*=*"
# Skip a URL's slashes and host (unless userinfo precedes it) and placeholders like <my-s3-key>.
_SKIP_PATTERN = r"://(?:[\w.-]++(?!@|:\D))?|<(?:[A-Za-z]++\d?[_-])++[A-Za-z]++\d?>"
# A credential may contain any symbols when it is explicitly delimited: in a quoted assignment or
# in URL userinfo.
_DELIMITED_VALUE_PATTERNS = (
    r"""(?i:passw(?:or)?d|passphrase|pwd|secret|token|key)["']?\x20*[:=]\x20*["']([^\s"']++)["']""",
    r"://[^\s/:@]{1,64}:([^\s/@]++)@",
)
# When the syntax also identifies the value as a password, short values qualify, quoted or not.
_PASSWORD_NAME_PATTERN = r"""(?i:passw(?:or)?d|passphrase|pwd)["']?"""
_PASSWORD_PATTERNS = (
    rf"""(?:{_PASSWORD_NAME_PATTERN}|(?i:secret|token)["']?)\x20*[:=]\x20*["']([^\s"']++)["']""",
    rf"""{_PASSWORD_NAME_PATTERN}=(?![/=])((?:(?!&\w+=)[^\s"',;()<>\\])++)(?!\()""",
    rf"{_PASSWORD_NAME_PATTERN}\x20*[:=]\x20*(?!/)((?>{_CANDIDATE_PATTERN}))(?![^\s,;])",
    _DELIMITED_VALUE_PATTERNS[1],
)
# Matches a URL or a template placeholder.
_URL_OR_PLACEHOLDER_PATTERN = r"://|\{\{|\{[\w.]+\}|[$%]\(\w+\)|^\$[A-Z_\d]+$|^<.*>$"

# Words commonly used in source code identifiers and placeholders.
COMMON_IDENTIFIERS = tuple(
    """abcdefghijklmnopqrstuvwxyz 0123456789 1234567890 access account address admin algorithm
    application argument authentication authorization backend bearer buffer builder cache callback
    certificate change changeme client configuration confirm connection context controller cookie
    create credentials current database decode decrypt default delete description development
    directory dummy encoded encryption endpoint environment error example exception expiration
    expires factory field filename format function generate generator handler hashed header
    identifier index initialize input insert instance interface internal invalid length loader
    localhost login manager maximum message method minimum missing number object options output
    parameter parser password placeholder policy prefix private production properties provider
    public random reader redacted refresh replace repository request required reset resource
    response result sample secret security server service session settings signature signing
    storage store string system template temporary testing timeout token update username
    validate validation value variable verification verify version your""".split()
)


@dataclass(frozen=True)
class NoveltyConfig:
    """Settings for candidate detection and novelty scoring.

    A candidate has at least ``min_length`` characters and starts within ``cue_reach`` characters
    after a keyword on the same line, in a keyword's quoted value, or inside a private-key block.
    Quoted credential values and URL passwords are treated as single candidates, symbols included,
    and a password needs only ``min_password_length`` characters. A candidate is reported if its
    novelty is at least ``threshold``. ``context`` characters on either side are added to the
    compression dictionary.
    """

    min_length: int = 16
    cue_reach: int = 48
    context: int = 2_000
    threshold: float = 0.9
    identifiers: Sequence[str] = COMMON_IDENTIFIERS
    min_password_length: int = 8


class Span(NamedTuple):
    """A detected secret, including any assignment name. The value begins at ``secret_start``."""

    kind: str
    start: int
    end: int
    secret_start: int
    novelty: float | None = None


def _find_delimited_values(
    text: str, settings: NoveltyConfig
) -> Iterator[tuple[int, int]]:
    """Yield spans of passwords and delimited values, leaving long plain ones to the keyword scan."""
    for pattern in dict.fromkeys((*_DELIMITED_VALUE_PATTERNS, *_PASSWORD_PATTERNS)):
        min_length = (
            settings.min_password_length
            if pattern in _PASSWORD_PATTERNS
            else settings.min_length
        )
        for match in re.finditer(pattern, text, re.ASCII):
            value = match[1]
            is_keyword_candidate = len(value) >= settings.min_length and re.fullmatch(
                _CANDIDATE_PATTERN, value
            )
            if len(value) < min_length or is_keyword_candidate:
                continue
            is_harmless = re.search(
                _URL_OR_PLACEHOLDER_PATTERN, value
            ) or _looks_like_words(value)
            if value.isascii() and not is_harmless:
                yield match.span(1)


def _find_private_key_lines(
    text: str, settings: NoveltyConfig
) -> Iterator[tuple[int, int]]:
    """Yield spans of long private-key lines, plus a short trailing line in terminated blocks."""
    for block in re.finditer(_KEY_BLOCK_PATTERN, text):
        lines = [
            line
            for line in re.compile(_KEY_LINE_PATTERN).finditer(text, *block.span(1))
            if line[1]
        ]
        has_end_marker = text.startswith("-----END", block.end())
        prev_is_long = False
        for line in lines:
            is_long = len(line[1]) >= settings.min_length and not _looks_like_words(
                line[1]
            )
            if is_long or (prev_is_long and has_end_marker):
                yield line.span()
            prev_is_long = is_long


def _find_keyword_candidates(
    text: str, settings: NoveltyConfig
) -> Iterator[tuple[int, int]]:
    """Yield spans of long strings that start in a keyword's search window or contain a keyword."""
    windows = []
    for keyword in re.finditer(_KEYWORD_PATTERN, text, re.ASCII):
        if quoted := re.compile(_QUOTED_VALUE_PATTERN, re.ASCII).match(
            text, keyword.end()
        ):
            windows.append(quoted.span())
        line_end = text.find("\n", keyword.end(), keyword.end() + settings.cue_reach)
        windows.append(
            (
                keyword.end(),
                line_end if line_end >= 0 else keyword.end() + settings.cue_reach,
            )
        )
    windows.sort(reverse=True)
    for match in (
        re.finditer(f"(?P<skipped>{_SKIP_PATTERN})|{_CANDIDATE_PATTERN}", text)
        if windows
        else ()
    ):
        start, end = match.span()
        start += text[start - 1 : start + 1] in (r"\n", r"\r", r"\t")
        while windows and windows[-1][1] <= start:
            windows.pop()
        if not windows:
            return
        if end - start >= settings.min_length and end > windows[-1][0]:
            if not (match["skipped"] or _looks_like_words(match[0])):
                yield start, end


def _looks_like_words(candidate: str) -> bool:
    """Return True if there are no digits and each camelCase boundary starts a word of 3+ letters."""
    if re.search(r"\d", candidate):
        return False
    return not re.search(r"[a-z][A-Z](?![a-z]{2})", candidate)


def _marginal_compressed_bytes(
    candidate: str, compressor: zstandard.ZstdCompressor
) -> int:
    return len(compressor.compress(candidate.lower().encode())) - len(
        compressor.compress(b"")
    )


def _generate_random_baseline(candidate: str) -> str:
    """Generate a seeded random string with the candidate's length and inferred alphabet."""
    alphabets = (
        string.digits,
        string.digits + "abcdef",
        string.digits + string.ascii_letters,
    )
    used_chars = set(re.sub(r"[\W_]", "", candidate.lower()))
    alphabet = next(chars for chars in alphabets if used_chars <= set(chars))
    return "".join(random.Random(0).choices(alphabet, k=len(candidate)))


def novelty_score(
    text: str, start: int, end: int, settings: NoveltyConfig = NoveltyConfig()
) -> float:
    """Return the marginal compressed size of ``text[start:end]`` relative to a random string's.

    All copies of the candidate are removed from the context; otherwise a repeated key would
    compress against itself and go undetected.
    """
    candidate = text[start:end]
    context = text[max(start - settings.context, 0) : end + settings.context].replace(
        candidate, " "
    )
    dict_content = (
        f"_{'_'.join(settings.identifiers)}_{context}".lower().encode().ljust(8)
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    # Three-byte matches matter here, and only zstd's optimal parsers search for them.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        19,
        source_size=len(candidate),
        dict_size=len(dict_content),
        min_match=3,
        write_content_size=0,
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    return _marginal_compressed_bytes(
        candidate, compressor
    ) / _marginal_compressed_bytes(_generate_random_baseline(candidate), compressor)


def find_spans(text: str, settings: NoveltyConfig = NoveltyConfig()) -> list[Span]:
    """Return all secret spans in ``text``, sorted by start offset and then by kind."""
    spans = [
        Span(kind, *match.span(), match.start(group))
        for kind, pattern, group, min_length in _PATTERNS
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    covered = bytearray(len(text))
    for span in spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    finders = _find_delimited_values, _find_private_key_lines, _find_keyword_candidates
    for start, end in chain.from_iterable(finder(text, settings) for finder in finders):
        if 0 in covered[start:end]:
            if (
                score := novelty_score(text, start, end, settings)
            ) >= settings.threshold:
                spans.append(Span("novel", start, end, start, score))
                covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_secret_spans(texts: pa.Array, settings: NoveltyConfig) -> dict[str, list]:
    """Find spans per text, converting only texts with a pattern or keyword match to Python."""
    prefilter_pattern = "|".join(
        [*(pattern for _, pattern, *_ in _PATTERNS), _KEYWORD_PATTERN]
    )
    spans = [[] for _ in range(len(texts))]
    for index in pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter_pattern)
    ).to_pylist():
        spans[index] = find_spans(texts[index].as_py(), settings)
    return {"spans": spans}


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.secret_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], REDACTED]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _redact_texts(texts: pa.Array, settings: NoveltyConfig) -> dict[str, list]:
    texts_with_spans = zip(texts, _find_secret_spans(texts, settings)["spans"])
    return {
        "text": [
            _redact_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
    }


def scan(documents: DataFrame, settings: NoveltyConfig = NoveltyConfig()) -> DataFrame:
    """Scan for secrets and return ``doc_id`` and ``spans`` (``Span`` structs) for each input row.

    Offsets are in code points, end exclusive. Spans of different kinds may overlap, and those with
    the same start are ordered by ``KINDS``. Only ``novel`` spans have a novelty score. Texts are
    never truncated, and null or empty texts have no spans. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    fields = "kind: string, start: long, end: long, secret_start: long, novelty: double"
    schema = f"spans array<struct<{fields}>>"
    scanned = map_text_batches(
        pack_text_input(documents, "doc_id"),
        partial(_find_secret_spans, settings=settings),
        schema,
    )
    return scanned.select("row.doc_id", "found.spans")


def redact(
    documents: DataFrame, settings: NoveltyConfig = NoveltyConfig()
) -> DataFrame:
    """Replace each secret that ``scan`` finds with ``REDACTED``, keeping all rows and columns.

    Overlapping secrets are merged into one marker. ``n_chars``, if present, is updated for redacted
    texts. All other rows, including those with a null text, are unchanged.
    """
    redact_batch = partial(_redact_texts, settings=settings)
    redacted = map_text_batches(
        pack_text_input(documents, "*"), redact_batch, "text string"
    )
    row = F.col("row").withField("text", F.coalesce("found.text", "row.text"))
    if "n_chars" in documents.columns:
        length = F.length("found.text").cast(documents.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return redacted.select(row.alias("row")).select("row.*")


def _count_identifiers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, doc_counts = document_frequencies(batch["text"])
        is_identifier = pc.match_substring_regex(words, "^[a-z_]{4,15}$")
        yield pa.record_batch({"word": words, "held": doc_counts}).filter(is_identifier)


def collect_corpus_identifiers(
    documents: DataFrame, size: int = 2_000
) -> tuple[str, ...]:
    """Return the top ``size`` words by document frequency, plus ``COMMON_IDENTIFIERS``.

    Ties are broken alphabetically. Only short words without digits qualify, which keeps widely
    copied keys out of the result.
    """
    counts = (
        documents.select(sanitize_text().alias("text"))
        .mapInArrow(_count_identifiers, "word string, held long")
        .groupBy("word")
        .agg(F.sum("held").alias("held"))
    )
    top_words = counts.orderBy(F.desc("held"), "word").limit(size).collect()
    return (*(row.word for row in reversed(top_words)), *COMMON_IDENTIFIERS)
