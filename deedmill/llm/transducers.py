"""Deobfuscate identifiers while tracking each character's offset in the source text.

A transducer scans a text and yields ordered, non-overlapping (start, end, replacement) edits.
"""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc

Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterator[Edit]]

# Homoglyphs that NFKC does not normalize to ASCII, paired with the ASCII characters they resemble.
_HOMOGLYPHS = (
    ("аԁеһіјорԛѕԝхусӏ", "adehijopqswxycl"),
    ("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY"),
    ("αικνορυχ", "aikvopux"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX"),
    ("ɑɡ‐‑‒–—−。｡·", "ag------..."),
)
_HOMOGLYPH_TO_ASCII = {
    glyph: char for glyphs, chars in _HOMOGLYPHS for glyph, char in zip(glyphs, chars)
}

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit) for row in _DIGIT_NAMES for digit, name in enumerate(row.split())
}
_DIGITS["oh"] = "0"
_AT_NAMES = "at|arroba|arobase"
_DOT_NAMES = "dot|punkt|point|punto"

_ESCAPE = re.compile(
    r"&(?:#[0-9]{2,5}|#[xX][0-9a-fA-F]{2,4}|commat|period|plus);|%(?:40|2[EeBb])"
)
_BEYOND_LATIN = re.compile(r"[^\x00-\x7f\xc0-\u024f]")

_NAME = f"(?:{'|'.join(sorted(_DIGITS, key=len, reverse=True))})"
_DIGIT_NAME = re.compile(rf"(?<![^\W\d_]){_NAME}(?![^\W\d_])", re.IGNORECASE)
_BETWEEN_NAMES = re.compile(r",? ?|-")
_BETWEEN_DIGITS = re.compile(
    rf"[ ,.()\[\]-]{{0,3}}(?:(?:{_DOT_NAMES})[ )\]]{{1,2}})?", re.IGNORECASE
)
_DIGIT_BEFORE = re.compile(rf"[0-9+]{_BETWEEN_DIGITS.pattern}\Z", re.IGNORECASE)
_DIGIT_AFTER = re.compile(rf"{_BETWEEN_DIGITS.pattern}[0-9]", re.IGNORECASE)
_MAX_GAP_LENGTH = 12


def _obfuscated_sign_pattern(names: str, sign: str) -> str:
    """Build a regex for a bracketed sign or sign name, or a sign name between underscores."""
    return rf" ?[\[({{<] ?(?:{names}|{re.escape(sign)}) ?[\])}}>] ?|_(?:{names})_"


# Treat a bare "point" as an ordinary word unless a digit or a common top-level domain follows.
_ORDINARY_POINT = r"point (?![0-9]|(?:com|org|net|fr)\b)"
_DOT = rf"{_obfuscated_sign_pattern(_DOT_NAMES, '.')}| (?!{_ORDINARY_POINT})(?:{_DOT_NAMES}|\.) "

# Treat a bare "at" as an ordinary word unless the following domain has an obfuscated dot, it is
# uppercase within lowercase text, or it appears between a likely account name and a hostname.
_UPPERCASE_AT = "(?-i:(?<=[a-z0-9]) AT (?=[a-z]))"
_BARE_AT = rf" (?:{_AT_NAMES}) (?=[a-z0-9.-]{{1,253}}+(?:{_DOT}))"
_AT = f"{_obfuscated_sign_pattern(_AT_NAMES, '@')}| @ |{_BARE_AT}|{_UPPERCASE_AT}"
_AT_HOST = r" at (?=(?:[a-z0-9-]++\.)+[a-z]{2,}+(?![\w@+%-]|\.\w))"
_ACCOUNT = re.compile(r"[a-z](?:[._][a-z0-9]+|[0-9]+)\Z", re.IGNORECASE)
_MAX_ACCOUNT_LENGTH = 64
_SIGN = re.compile(
    rf"(?=[ _\[({{<])(?<=[a-z0-9])(?:(?P<at>{_AT})|(?P<dot>{_DOT})|(?P<at_host>{_AT_HOST}))"
    r"(?=[a-z0-9])|\bplus ?(?=[0-9])",
    re.IGNORECASE,
)
_SIGNS = {"at": "@", "at_host": "@", "dot": ".", None: "+"}

# Prefilter: text that matches none of these patterns is left unchanged by every transducer.
_OBFUSCATION_PATTERNS = (
    _ESCAPE.pattern,
    r"[^\x00-\x7f\xc0-\x{024f}]",
    f"{_NAME}{_BETWEEN_DIGITS.pattern}(?:{_NAME}|[0-9])",
    _obfuscated_sign_pattern(_AT_NAMES, "@"),
    _obfuscated_sign_pattern(_DOT_NAMES, "."),
    f" (?:{_DOT_NAMES}|[.@]) ",
    r"(?-i: AT [a-z])| at [a-z0-9-]+\.[a-z0-9-]",
    "plus ?[0-9]",
)


def may_be_obfuscated(texts: pa.Array) -> pa.BooleanArray:
    """Flag texts that may need normalizing. One regex scan is much faster than the transducers."""
    return pc.match_substring_regex(
        texts, "|".join(_OBFUSCATION_PATTERNS), ignore_case=True
    )


def decode_escapes(text: str) -> Iterator[Edit]:
    """Decode HTML character references like ``&#64;``, and percent-encoded ``@``, ``.``, ``+``."""
    for match in _ESCAPE.finditer(text):
        yield *match.span(), unquote(html.unescape(match[0]))


def fold_homoglyphs(text: str) -> Iterator[Edit]:
    """Fold homoglyphs and Unicode digits to ASCII, and strip invisible and combining characters."""
    replacements: dict[str, str] = {}
    for match in _BEYOND_LATIN.finditer(text):
        character = match[0]
        if character not in replacements:
            replacements[character] = _fold_to_ascii(character)
        if replacements[character] != character:
            yield *match.span(), replacements[character]


def read_spelled_digits(text: str) -> Iterator[Edit]:
    """Convert digit words to numerals when next to another digit word or between two digits.

    Isolated digit words are left as is. A space, comma or dash between two digit words is removed.
    """
    matches = [
        match for match in _DIGIT_NAME.finditer(text) if match[0].lower() in _DIGITS
    ]
    for prev_match, match, next_match in zip(
        [None, *matches], matches, [*matches[1:], None]
    ):
        start, end = match.span()
        if prev_match and _BETWEEN_NAMES.fullmatch(text, prev_match.end(), start):
            yield prev_match.end(), start, ""
        if (
            (prev_match and _BETWEEN_DIGITS.fullmatch(text, prev_match.end(), start))
            or (next_match and _BETWEEN_DIGITS.fullmatch(text, end, next_match.start()))
            or (
                _DIGIT_AFTER.match(text, end)
                and _DIGIT_BEFORE.search(text, start - _MAX_GAP_LENGTH, start)
            )
        ):
            yield start, end, _DIGITS[match[0].lower()]


def restore_signs(text: str) -> Iterator[Edit]:
    """Restore obfuscated ``@``, ``.`` and ``+`` signs.

    Handles forms like ``[at]``, ``(dot)`` and `` dot `` between alphanumerics, and ``plus 1``.
    """
    for match in _SIGN.finditer(text):
        start, end = match.span()
        if match.lastgroup != "at_host" or _ACCOUNT.search(
            text, start - _MAX_ACCOUNT_LENGTH, start
        ):
            yield start, end, _SIGNS[match.lastgroup]


TRANSDUCERS = (decode_escapes, fold_homoglyphs, read_spelled_digits, restore_signs)


class NormalizedText:
    """The ``text`` produced by a chain of transducers, with an offset mapping to the source."""

    def __init__(
        self, source: str, transducers: Sequence[Transducer] = TRANSDUCERS
    ) -> None:
        self.text = source
        self._alignments: list[list[tuple[int, int, int, int]]] = []
        for transducer in transducers:
            self._apply(transducer(self.text))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map ``text[start:end]``, which must be non-empty, to its span in the source."""
        for alignment in reversed(self._alignments):
            start = _source_span(alignment, start)[0]
            end = _source_span(alignment, end - 1)[1]
        return start, end

    def _apply(self, edits: Iterator[Edit]) -> None:
        """Apply the edits, recording the new and old span of each one that changes the length."""
        parts = []
        alignment = [(0, 0, 0, 0)]
        cursor = 0
        shift = 0
        for start, end, replacement in edits:
            parts += self.text[cursor:start], replacement
            cursor = end
            if length_delta := len(replacement) - (end - start):
                alignment.append(
                    (start + shift, end + shift + length_delta, start, end)
                )
                shift += length_delta
        if parts:
            self.text = "".join([*parts, self.text[cursor:]])
            self._alignments.append(alignment)


def _source_span(
    alignment: list[tuple[int, int, int, int]], offset: int
) -> tuple[int, int]:
    """Map a character offset in a transducer's output to its span in the input."""
    last_edit = bisect_right(alignment, offset, key=itemgetter(0)) - 1
    _, new_end, old_start, old_end = alignment[last_edit]
    if offset < new_end:
        return old_start, old_end
    return old_end + offset - new_end, old_end + offset - new_end + 1


def _fold_to_ascii(character: str) -> str:
    if unicodedata.category(character) in ("Cf", "Mn", "Me"):
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalized = _HOMOGLYPH_TO_ASCII.get(character) or unicodedata.normalize(
        "NFKC", character
    )
    return normalized if normalized.isascii() else character
