"""Helpers for rebatching the Arrow input of a Python task."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch so that all rows with the same ``key`` are in the same table.

    The input must be sorted by ``key``, which must be non-null. Small groups share a table to
    avoid the overhead of one call per group.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key]
        last_group_start = keys.index(keys[-1]).as_py()
        if last_group_start or (buffered and buffered[-1][key][-1] != keys[0]):
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def slice_by_bytes(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Split string arrays into slices of at most ``max_bytes``. A larger string gets its own."""
    for texts in batches:
        start = slice_bytes = 0
        for index, size in enumerate(pc.binary_length(texts).to_pylist()):
            slice_bytes += size or 0
            if slice_bytes > max_bytes and index > start:
                yield texts[start:index]
                start, slice_bytes = index, size or 0
        yield texts[start:]
