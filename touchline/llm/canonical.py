"""Canonicalize licence text so that copies differing only in formatting have the same digest."""

import re
import unicodedata
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

# Maps equivalent spellings to their canonical form, based on the SPDX matching guidelines. Spaces and
# hyphens are stripped first, so "sub-license" and "per cent" need no entry.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
_VARIANT = re.compile("|".join(SPELLING_VARIANTS))

# Matches the start of a copyright notice, but not mentions of copyright in the licence terms.
_COPYRIGHT_NOTICE = (
    r"(?:copyright[ :]*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\) *(?:copyright )?\d{4})"
)

# Opening phrases of licences and licence notices. A copyright notice ends at one of these or at end of line.
_LICENSE_TERMS = (
    r"all rights reserved|spdx-license-identifier|permission (?:is hereby|to use)|redistribution and use"
    r"|this (?:program|work|project|software|file) is"
    r"|(?<=[.,;|-] )(?:licen[cs]ed|released|distributed|available) under"
)
_COPYRIGHT_BEFORE_TERMS = re.compile(
    rf"{_COPYRIGHT_NOTICE}.{{0,200}}?(?={_LICENSE_TERMS})"
)
_COPYRIGHT_LINE = re.compile(
    rf"^[^\w\n]*?(?:portions )?{_COPYRIGHT_NOTICE}.*", re.MULTILINE
)
_LIST_MARKER = re.compile(r"\n[^\w\n]*+(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)] ")
_PUNCTUATION = re.compile(r"[^\w\n]+")
_ASCII_PUNCTUATION = bytes(
    byte for byte in range(128) if not chr(byte).isalnum() and byte != ord("\n")
)
_ALL_RIGHTS_RESERVED_TEXT = "allrightsreserved"

# Digest scopes.
TEXT = "text"
PARAGRAPH = "paragraph"
LINE = "line"


def canonical_digest(text: str) -> bytes:
    """Return the SHA-256 digest of the full canonicalized text."""
    return next(canonical_digests(text))[2]


def canonical_digests(text: str) -> Iterator[tuple[str, int, bytes]]:
    """Yield the scope, first line number and digest for the full text and for each paragraph and line.

    Ignores case, Unicode compatibility forms, whitespace, punctuation, comment and list markers, copyright
    lines and ``SPELLING_VARIANTS``. "All rights reserved" is ignored unless it is the only content. Skips
    single-line paragraphs and any paragraph or line whose canonical form equals that of the full text.
    """
    lines = _normalize_lines(text)
    full_text = "".join(lines)
    has_variants = any(variant in full_text for variant in SPELLING_VARIANTS)

    def compute_digest(content: str) -> bytes:
        content = (
            _VARIANT.sub(lambda match: SPELLING_VARIANTS[match[0]], content)
            if has_variants
            else content
        )
        return sha256(
            (content.replace(_ALL_RIGHTS_RESERVED_TEXT, "") or content).encode()
        ).digest()

    yield TEXT, 1, (full_digest := compute_digest(full_text))
    for is_nonempty, group in groupby(
        enumerate(lines, 1), lambda numbered_line: bool(numbered_line[1])
    ):
        if is_nonempty:
            parts = [(LINE, line_no, line) for line_no, line in group]
            if (
                len(parts) > 1
                and (paragraph := "".join(line for _, _, line in parts)) != full_text
            ):
                parts.insert(0, (PARAGRAPH, parts[0][1], paragraph))
            yield from (
                (scope, line_no, digest)
                for scope, line_no, content in parts
                if (digest := compute_digest(content)) != full_digest
            )


def _normalize_lines(text: str) -> list[str]:
    """Return the case-folded letters and digits of each line, with copyright notices removed."""
    text = "\n" + "\n".join(unicodedata.normalize("NFKC", text).casefold().splitlines())
    if "copyright" in text or "©" in text or "(c)" in text:
        text = _COPYRIGHT_LINE.sub("", _COPYRIGHT_BEFORE_TERMS.sub("", text))
    text = _LIST_MARKER.sub("\n", text).replace(" & ", " and ")
    text = text.encode().translate(None, _ASCII_PUNCTUATION).decode()
    return (text if text.isascii() else _PUNCTUATION.sub("", text)).split("\n")[1:]
