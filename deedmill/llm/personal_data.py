"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Detection runs on the raw text, then again on normalized text to catch obfuscated values. Spans
from the second pass are mapped back to offsets in the raw text.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from deedmill.llm.rows import sanitize_utf8
from deedmill.llm.transducers import NormalizedText, may_be_obfuscated

PII_TYPES = ("email", "ip", "card", "phone")

# Possessive quantifiers and anchoring at the start of a character run keep matching linear-time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NEXT_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOP_LEVEL_DOMAIN = re.compile(r"\.[A-Za-z]{2,}-*\Z")
_NOT_A_DIGIT = re.compile(r"[^0-9]")

_LUHN_DOUBLED = str.maketrans("0123456789", "0246813579")
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value": pa.string(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII match at code point offsets ``[start, end)``, with its deobfuscated ``value``."""

    kind: str
    start: int
    end: int
    value: str
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` that ``find_spans`` detects in its full text.

    Null or empty text has no spans. Rows are processed independently, including duplicates and rows
    with null ids. Other columns are ignored. Runtime is linear in text length, and empty input
    returns an empty DataFrame.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _find_spans_in_batch(texts)], _SPANS_TYPE
        )

    return docs.select("doc_id", find_spans_udf(sanitize_utf8("text")).alias("spans"))


def redact_personal_data(text: Column | str) -> Column:
    """Replace each PII span with a placeholder such as ``<EMAIL>``.

    Overlapping spans share one placeholder. Nulls are preserved.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and _mask(text, spans)
                for text, spans in _find_spans_in_batch(texts)
            ],
            pa.string(),
        )

    return redact_udf(F.make_valid_utf8(text))


def find_spans(text: str, normalize: bool = True) -> list[Span]:
    """Return all PII spans in the text, sorted by kind and then by offset.

    Raw-text spans are the leftmost non-overlapping matches of each kind that pass validation:
    octets up to 255 for IP addresses, 13 to 19 digits and a Luhn checksum for cards, and 9 to 15
    digits for phones. They are always kept. A ``disguised`` span is added unless it duplicates a
    raw-text span, so the two can overlap when an identifier is only partly obfuscated.
    """
    spans = {
        (kind, *match.span()): Span(kind, *match.span(), match[0], False)
        for kind, match in _detect(text)
    }
    if normalize and (normalized := NormalizedText(text)).text != text:
        for kind, match in _detect(normalized.text):
            if kind != "email" or _TOP_LEVEL_DOMAIN.search(match[0]):
                offsets = normalized.source_span(*match.span())
                spans.setdefault((kind, *offsets), Span(kind, *offsets, match[0], True))
    return sorted(
        spans.values(),
        key=lambda span: (PII_TYPES.index(span.kind), span.start, span.end),
    )


def _find_spans_in_batch(texts: pa.Array) -> Iterator[tuple[str | None, list[Span]]]:
    for scalar, normalize in zip(texts, may_be_obfuscated(texts).to_pylist()):
        text = scalar.as_py()
        yield text, find_spans(text or "", normalize)


def _detect(text: str) -> Iterator[tuple[str, re.Match]]:
    if "@" in text:
        end = 0
        while match := _EMAIL.match(text, end) or _NEXT_EMAIL.search(text, end):
            yield "email", match
            end = match.end()
    if not any(digit in text for digit in "0123456789"):
        return
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0").zfill(3) for octet in match[0].split("."))
        if all(len(octet) == 3 and octet <= "255" for octet in octets):
            yield "ip", match
    for match in _CARD.finditer(text):
        digits = _NOT_A_DIGIT.sub("", match[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            yield "card", match
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_A_DIGIT.sub("", match[0])) <= 15:
            yield "phone", match


def _passes_luhn(digits: str) -> bool:
    return (
        sum(map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLED))) % 10 == 0
    )


def _mask(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
