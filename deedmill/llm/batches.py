"""Helpers for rebatching Arrow data to limit the memory usage of a Python task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 512 * 1024


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Group non-null strings into slices of about ``SLICE_BYTES``, without splitting a string."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: lengths [2, 3] give [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def list_array(lengths: Iterable[int], values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)
