"""Count tokens per section or field by tokenizing the full text once.

Tokenizing each section separately would miscount, because tokens can cross section boundaries.
Instead, each token is mapped to its character span, and the spans are interval-joined to the
sections.
"""

import base64
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedmill.llm.batches import list_array, positions_in_runs
from deedmill.llm.rows import sanitize_utf8

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# GPT-2-style pre-tokenization pattern, applied before the byte-level BPE merges. Whitespace is
# matched in chunks of up to 1,000 characters, because a very long run would otherwise overflow the
# stack.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1,1000}(?!\S))+|\s+"

# Section patterns whose matches cover the whole text. Each match includes its trailing whitespace.
LINES = r"[^\n]*+\n|[^\n]++"
SENTENCES = r"(?s)(?=.)(?:[^.!?\n]++|[.!?]++(?!\s))*+[.!?]*+\s*+"

# Rules for allocating a token that overlaps several sections: to the section with the largest
# overlap (the earliest on a tie), to the first, to the last, or to each in proportion to overlap.
RULES = ("majority", "first", "last", "proportional")

_ATTRIBUTION_SCHEMA = """n_tokens long, n_crossing long, n_outside long,
    sections array<struct<start int, end int, tokens double>>"""


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary, loaded once and serialized to the executors with the tasks."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a ``.tiktoken`` rank file, defaulting to the one in ``TOKENIZER_DIR``."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError("give the path of a vocabulary, or set TOKENIZER_DIR")
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


class OffsetEncoder:
    """Tokenizer that returns character offsets. Special tokens are encoded as ordinary text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=vocabulary.pattern,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )
        self._characters_begun = np.zeros(self._encoding.n_vocab, np.int32)
        self._characters_touched = np.zeros(self._encoding.n_vocab, np.int32)
        continuation_bytes = bytes(range(0x80, 0xC0))
        for token, rank in vocabulary.ranks.items():
            self._characters_begun[rank] = len(
                token.translate(None, continuation_bytes)
            )
            self._characters_touched[rank] = (
                len(token[1:].translate(None, continuation_bytes)) + 1
            )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points, including any partial characters."""
        token_ids = self._encoding.encode_to_numpy(text, disallowed_special=()).astype(
            np.intp
        )
        ends = np.cumsum(self._characters_begun[token_ids], dtype=np.int32)
        return ends - self._characters_touched[token_ids], ends


def count_section_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column | str = LINES,
    rule: str = "majority",
) -> DataFrame:
    """Count the tokens in each section of each document.

    Returns ``doc_id``, ``n_tokens``, ``n_crossing``, ``n_outside`` and ``sections`` for each row.

    ``sections`` is either a regex that matches each section or a column of (start, end) structs,
    in code points and in text order. Each output section includes its ``tokens`` count.
    ``n_crossing`` counts tokens that overlap several sections, which are allocated using one of the
    ``RULES``. ``n_outside`` counts tokens that overlap no section. The section counts and
    ``n_outside`` sum to ``n_tokens``.

    Null text and null section arrays are treated as empty. Each section is clipped to the text and
    trimmed so it does not overlap earlier sections; a section with a null bound is empty. Rows are
    processed independently, so duplicate rows and null IDs are counted normally. Other columns are
    ignored. Text is never chunked, regardless of length. Empty input produces empty output.
    """
    attribution = _attribute_tokens(sanitize_utf8("text"), sections, vocabulary, rule)
    return docs.select("doc_id", attribution.alias("found")).select("doc_id", "found.*")


def count_field_tokens(
    records: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    separator: str = "\n\n",
    rule: str = "majority",
) -> DataFrame:
    """Count tokens per field for text columns that are concatenated with ``separator`` in training.

    Works like ``count_section_tokens``, but returns ``field_tokens``, a map from field name to
    token count, in place of ``sections``. Null fields are treated as empty. Tokens entirely within
    a separator count toward ``n_outside``.
    """
    texts = [sanitize_utf8(field) for field in fields]
    offset_increments = (F.length(text) + len(separator) for text in texts)
    spans = (
        F.struct(start.alias("start"), (start + F.length(text)).alias("end"))
        for text, start in zip(texts, accumulate(offset_increments, initial=F.lit(0)))
    )
    concatenated_df = records.select(
        "doc_id",
        F.concat_ws(separator, *texts).alias("text"),
        F.array(*spans).alias("spans"),
    )
    counts_df = count_section_tokens(concatenated_df, vocabulary, F.col("spans"), rule)
    tokens_by_field = F.map_from_arrays(F.lit(list(fields)), "sections.tokens")
    return counts_df.withColumn("field_tokens", tokens_by_field).drop("sections")


def allocate_tokens(
    token_spans: tuple[np.ndarray, np.ndarray],
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, int, int]:
    """Allocate tokens to sorted, disjoint sections.

    Returns the token count per section, the number of tokens that overlap several sections, and the
    number that overlap none. Both sides are sorted, so the interval join takes two binary searches
    per section.
    """
    token_starts, token_ends = token_spans
    first_token_idx = np.searchsorted(token_ends, starts, side="right")
    tokens_per_section = (np.searchsorted(token_starts, ends) - first_token_idx) * (
        ends > starts
    )
    section_idx = np.repeat(np.arange(len(starts)), tokens_per_section)
    token_idx = first_token_idx[section_idx] + positions_in_runs(tokens_per_section)
    match_counts = np.bincount(token_idx, minlength=len(token_ends))

    is_crossing = match_counts[token_idx] > 1
    section_idx = section_idx[is_crossing]
    token_idx = token_idx[is_crossing]
    overlap = np.minimum(token_ends[token_idx], ends[section_idx]) - np.maximum(
        token_starts[token_idx], starts[section_idx]
    )
    if rule == "proportional":
        weights = overlap / np.bincount(token_idx, overlap)[token_idx]
    else:
        priority = {"majority": -overlap, "first": section_idx, "last": -section_idx}[
            rule
        ]
        order = np.lexsort((section_idx, priority, token_idx))
        weights = np.zeros(len(token_idx))
        weights[order] = np.diff(token_idx[order], prepend=-1) != 0
    counts = tokens_per_section - np.bincount(
        section_idx, 1 - weights, minlength=len(starts)
    )
    return (
        counts.astype(float),
        np.count_nonzero(match_counts > 1),
        np.count_nonzero(match_counts == 0),
    )


def _attribute_tokens(
    text: Column, sections: Column | str, vocabulary: Vocabulary, rule: str
) -> Column:
    if rule not in RULES:
        raise ValueError(f"the rule must be one of {', '.join(RULES)}")
    pattern = re.compile(sections) if isinstance(sections, str) else None
    spans_col = (F.lit(None) if pattern else sections).cast(
        "array<struct<start int, end int>>"
    )

    @F.arrow_udf(_ATTRIBUTION_SCHEMA)
    def attribute_tokens_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = OffsetEncoder(vocabulary)
        for texts, spans in batches:
            yield _attribute_batch(encoder, pattern, rule, texts, spans)

    return attribute_tokens_udf(text, spans_col)


def _attribute_batch(
    encoder: OffsetEncoder,
    pattern: re.Pattern | None,
    rule: str,
    texts: pa.Array,
    span_lists: pa.Array,
) -> pa.StructArray:
    totals, sections = [], []
    for text, spans in zip(map(pa.StringScalar.as_py, texts), span_lists):
        if pattern:
            bounds = [match.span() for match in pattern.finditer(text)]
        else:
            bounds = [
                tuple(span.values()) if span else (0, 0) for span in spans.as_py() or ()
            ]
            bounds = [(0, 0) if None in pair else pair for pair in bounds]
        clipped = np.clip(np.array(bounds, np.int32).ravel(), 0, len(text))
        starts, ends = np.maximum.accumulate(clipped).reshape(-1, 2).T
        token_spans = encoder.spans(text)
        counts, n_crossing, n_outside = allocate_tokens(token_spans, starts, ends, rule)
        totals.append((len(token_spans[0]), n_crossing, n_outside, len(counts)))
        sections.append((starts, ends, counts))
    *totals, lengths = np.array(totals, np.int64).T
    flat_sections = pa.StructArray.from_arrays(
        [np.concatenate(column) for column in zip(*sections)],
        ["start", "end", "tokens"],
    )
    return pa.StructArray.from_arrays(
        [*totals, list_array(lengths, flat_sections)],
        ["n_tokens", "n_crossing", "n_outside", "sections"],
    )
