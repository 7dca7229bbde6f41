"""Language-independent numeric features for lines of text."""

import unicodedata
from collections import Counter
from collections.abc import Sequence
from operator import eq
from typing import NamedTuple

import numpy as np

_LETTER, _UPPER, _DIGIT, _SPACE, _STOP, _PAUSE, _EXCLAMATION, _SYMBOL = _KINDS = range(
    8
)

_PUNCTUATION = {".?。？؟।": _STOP, ",;:'\"()-’“”«»、，،": _PAUSE, "!！": _EXCLAMATION}

FEATURE_COUNT = 17


class LineFeatures(NamedTuple):
    """Flattened line features for a batch: ``counts`` is per text, the other fields per line."""

    counts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def extract_line_features(texts: Sequence[str]) -> LineFeatures:
    """Extract features for every non-blank line."""
    lines, line_counts, stats = [], [], []
    for text in texts:
        text_lines = [
            stripped for line in text.split("\n") if (stripped := line.strip())
        ]
        occurrences = Counter(text_lines)
        for prev_line, line in zip(["", *text_lines], text_lines):
            words = line.split()
            adjacent_repeats = sum(map(eq, words, words[1:]))
            stats += len(line), len(words), len(set(words)), adjacent_repeats
            stats += occurrences[line], line == prev_line
        lines += text_lines
        line_counts.append(len(text_lines))
    (
        lengths,
        n_words,
        n_distinct_words,
        adjacent_repeats,
        occurrences,
        repeats_prev_line,
    ) = (
        np.array(stats, np.int64).reshape(-1, 6).T
    )

    char_classes = _classify_characters("".join(lines))
    starts = np.cumsum(lengths) - lengths
    ratios = [
        np.add.reduceat(char_classes == c, starts, dtype=np.int32) / lengths
        for c in _KINDS
    ]

    # Square root and log scaling amplify small ratios and keep every feature roughly in [0, 1].
    features = [
        np.ones(len(lines)),
        np.log(lengths) / 8,
        np.log(n_words) / 6,
        np.log(lengths / n_words) / 2,
        *np.sqrt(ratios[_UPPER:]),
        char_classes[starts] == _UPPER,
        char_classes[starts + lengths - 1] == _STOP,
        1 - n_distinct_words / n_words,
        adjacent_repeats / n_words,
        np.log(occurrences) / 4,
        repeats_prev_line,
    ]
    return LineFeatures(
        np.array(line_counts, np.int64), lengths, np.stack(features, axis=1)
    )


def _classify_characters(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup_table = np.zeros(code_points.max(initial=127) + 1, np.uint8)
    for code_point in [
        *range(128),
        *np.unique(code_points[code_points > 127]).tolist(),
    ]:
        lookup_table[code_point] = _classify_character(chr(code_point))
    return lookup_table[code_points]


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _SPACE
    return next(
        (
            char_class
            for marks, char_class in _PUNCTUATION.items()
            if character in marks
        ),
        _SYMBOL,
    )
