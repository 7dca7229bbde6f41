"""Per-task construction of subtrees of a sparse, word-level suffix tree.

Finding repeats of ``length`` words does not require every suffix. Each window of that length selects
its minimizer: the suffix whose *stem* (its first ``length // 3`` words) lies in the window and has
the smallest hash (Roberts et al., "Reducing storage requirements for biological sequence
comparison", 2004). Identical windows select the same offset, so every repeat passes through a node
at least one stem deep. Adjacent windows usually share a minimizer, so about one suffix in 18 is
kept for 50-word windows.

A leaf stores the words of all windows that selected it: the left context (*lead*), then the suffix
up to the end of the last window. Hashes are used only to select and partition leaves; the tree
compares the actual words.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from deedmill.llm.batches import positions_in_runs

# A suffix's path has one hash byte for each of these prefix lengths, in words (None is the full
# stem), so suffixes that share a word prefix also share a byte prefix.
PATH_PREFIXES = (1, 2, 3, 4, 8, None, None, None)

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**32 - 1)


class Subtree:
    """A compact trie over the rows of a matrix of word ids.

    Stored as the sorted leaves and their longest common prefix (LCP) array. An internal node of
    depth d is a maximal run of leaves whose LCP is at least d.
    """

    def __init__(self, words: np.ndarray) -> None:
        padded = np.pad(words, ((0, 0), (0, 1)))
        self._leaves = np.argsort(padded.view(f"V{padded.strides[0]}").ravel())
        sorted_rows = padded[self._leaves]
        mismatches = sorted_rows[1:] != sorted_rows[:-1]
        mismatches[:, -1] = True
        self._branch_depths = np.concatenate([[0], mismatches.argmax(axis=1)])

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each row's shallowest ancestor at ``depth`` or deeper."""
        nodes = np.empty(len(self._leaves), np.int64)
        nodes[self._leaves] = np.cumsum(self._branch_depths < depth)
        return nodes


def stem_length(length: int) -> int:
    """Return the minimizer length, in words, for windows of ``length`` words."""
    return max(length // 3, 1)


def select_suffixes(
    texts: Sequence[bytes], length: int
) -> dict[str, np.ndarray] | None:
    """Return the leaves for the texts' minimizers, or ``None`` if no text has ``length`` words.

    ``text`` is an index into ``texts``. A leaf covers ``n_words`` words from word offset ``start``,
    of which the first ``lead`` precede its suffix. ``echoes`` counts the identical windows directly
    after its last window, in a run of one repeated word; these need no leaves of their own.
    """
    words = [text.split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64)
    if counts.max() < length:
        return None
    hashes = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64)
    del words
    total, stem_len = len(hashes), stem_length(length)
    sums = np.cumulative_sum(hashes * _powers(_HASH_BASE, total), include_initial=True)
    inv_powers = _powers(pow(_HASH_BASE, -1, 2**64), total)

    stem_hashes = (sums[stem_len:] - sums[:-stem_len]) * inv_powers[
        : total - stem_len + 1
    ]
    packed_keys = stem_hashes & ~_POSITION_MASK | np.arange(
        len(stem_hashes), dtype=np.uint64
    )
    positions = positions_in_runs(counts)
    windows = np.flatnonzero(positions + length <= np.repeat(counts, counts))
    minimizers = (
        _sliding_minimum(packed_keys, length - stem_len + 1)[windows] & _POSITION_MASK
    ).view(np.int64)

    run_ids = np.cumulative_sum(hashes[1:] != hashes[:-1], include_initial=True)
    is_repeat = (positions[windows] > 0) & (
        run_ids[windows + length - 1] == run_ids[windows - 1]
    )
    group_starts = np.flatnonzero((np.diff(minimizers, prepend=-1) != 0) & ~is_repeat)
    starts = windows[group_starts]
    suffixes = minimizers[group_starts]

    paths = np.zeros(len(suffixes), np.uint64)
    for level, prefix_len in enumerate(PATH_PREFIXES):
        prefix_hashes = (
            sums[suffixes + min(prefix_len or stem_len, stem_len)] - sums[suffixes]
        ) * inv_powers[suffixes]
        paths = (
            paths << 8
            | prefix_hashes * np.uint64(pow(_HASH_BASE, level + 1, 2**64)) >> 56
        )
    return {
        "text": np.searchsorted(np.cumsum(counts), starts, side="right"),
        "path": paths.view(np.int64),
        "start": positions[starts].astype(np.int32),
        "lead": (suffixes - starts).astype(np.int32),
        "n_words": np.add.reduceat(~is_repeat, group_starts, dtype=np.int32)
        + (length - 1),
        "echoes": np.add.reduceat(is_repeat, group_starts, dtype=np.int32),
    }


def find_repeated_spans(leaves: pa.Table, length: int) -> dict[str, np.ndarray]:
    """Find spans of at least ``length`` words that also occur in a leaf with a lower ``rank``.

    ``leaves`` must be sorted by ``rank``, with ``words`` joined by spaces. A node at depth d is a
    right-maximal repeat. It meets the minimum length for those leaves that also share
    ``length - d`` words of left context, which is checked with a second trie over the reversed
    leads. All repeats in a leaf contain its stem, so they merge into one span: words ``start`` to
    ``end`` in the document of the leaf at index ``leaf``. ``source`` is the lowest matching rank.
    """
    rank, start, lead, n_words, trailing_repeats = (
        leaves[name].to_numpy()
        for name in ("rank", "start", "lead", "n_words", "echoes")
    )
    word_lists = pc.split_pattern(leaves["words"].combine_chunks(), " ")
    word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()
    suffix_starts = np.cumsum(n_words) - n_words + lead
    max_lead = length - stem_length(length)
    forward = Subtree(
        _build_padded_matrix(word_ids, suffix_starts, 1, n_words - lead, length)
    )
    backward = Subtree(
        _build_padded_matrix(word_ids, suffix_starts - 1, -1, lead, max_lead)
    )

    left = np.zeros_like(lead)
    right = np.zeros_like(lead)
    source = rank.copy()
    for extension in range(max_lead + 1):
        depth = length - extension
        candidates = np.flatnonzero((lead >= extension) & (n_words - lead >= depth))
        match_keys = forward.nodes_at(depth) << 32 | backward.nodes_at(extension)
        _, first_indices, group_ids = np.unique(
            match_keys[candidates], return_index=True, return_inverse=True
        )
        min_rank = rank[candidates[first_indices[group_ids]]]
        source[candidates] = np.minimum(source[candidates], min_rank)
        duplicates = candidates[min_rank < rank[candidates]]
        left[duplicates] = extension
        right[duplicates] = np.maximum(
            right[duplicates],
            depth + (0 if extension else trailing_repeats[duplicates]),
        )

    matched = np.flatnonzero(source < rank)
    return {
        "leaf": matched,
        "start": (start + lead - left)[matched],
        "end": (start + lead + right)[matched],
        "source": source[matched],
    }


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _build_padded_matrix(
    word_ids: np.ndarray, starts: np.ndarray, step: int, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Build one row of ``word_ids`` per offset in ``starts``, padded with -1 beyond ``lengths``."""
    columns = np.arange(width)
    matrix = word_ids.take(starts[:, None] + step * columns, mode="clip")
    return np.where(columns < lengths[:, None], matrix, np.int32(-1))
