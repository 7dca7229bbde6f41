"""Read a directory of text files, splitting large files into blocks that are read in parallel.

Spark's built-in file sources skip names starting with ``_`` or ``.``, which are valid export names.
They also cannot split a CSV file with multiline fields, or a JSON document.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileInfo
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from deedmill.sources.storage import Folder, open_folder
from deedmill.sources.table import empty_dataframe
from deedmill.workspace import materialize, get_task_count

BLOCK_BYTES = 4 * 1024 * 1024

_LISTING_SCHEMA = "path string, size bigint, modified_at timestamp_ntz"
_SEARCH_BYTES = 1024 * 1024


@dataclass(frozen=True)
class SplitSpec:
    """Rules for splitting files of one format into blocks that can be parsed independently.

    ``opening`` must match at the start of a file, or the file is not split. A ``boundary`` match
    must end at the start of a record, regardless of where the search began. ``complete`` builds a
    valid standalone file from (opening, block, is_first, is_last).
    """

    opening: re.Pattern[bytes]
    boundary: re.Pattern[bytes]
    complete: Callable[[bytes, bytes, bool, bool], bytes]
    block_bytes: int = BLOCK_BYTES


def list_files(
    spark: SparkSession, location: str, recursive: bool = False
) -> DataFrame:
    """List the current files as (path relative to ``location``, size, modified_at in UTC).

    The driver lists only the top level. With ``recursive``, executors list the subdirectories.
    """
    folder = open_folder(spark, location)
    entries = folder.entries()
    root_files = _build_listing_table(
        folder, [entry for entry in entries if entry.is_file]
    )
    files_df = (
        spark.createDataFrame(root_files, _LISTING_SCHEMA)
        if len(root_files)
        else empty_dataframe(spark, _LISTING_SCHEMA)
    )
    subfolders = [entry.path for entry in entries if recursive and not entry.is_file]
    if not subfolders:
        return files_df
    subfolders_df = spark.createDataFrame(pa.table({"path": subfolders})).repartition(
        min(len(subfolders), get_task_count(spark))
    )
    return files_df.union(
        materialize(
            subfolders_df.mapInArrow(partial(_list_subfolders, folder), _LISTING_SCHEMA)
        )
    )


def _list_subfolders(
    folder: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            files = Folder(folder.system, path).files(recursive=True)
            yield from _build_listing_table(folder, files).to_batches()


def _build_listing_table(folder: Folder, files: Sequence[FileInfo]) -> pa.Table:
    paths = [file.path.removeprefix(f"{folder.path}/") for file in files]
    return pa.table(
        {
            "path": pa.array(paths, pa.string()),
            "size": pa.array([file.size for file in files], pa.int64()),
            "modified_at": pa.array([file.mtime for file in files], pa.timestamp("us")),
        }
    )


def read_files(
    files_df: DataFrame, location: str, splitting: SplitSpec | None = None
) -> DataFrame:
    """Read the files in a (path, size) listing, adding ``block`` and ``content`` columns.

    Without ``splitting``, each file is read as a single block.
    """
    blocks_df = split_into_blocks(files_df, splitting and splitting.block_bytes)
    return with_content(blocks_df, location, partial(read_block, splitting=splitting))


def split_into_blocks(files_df: DataFrame, block_bytes: int | None) -> DataFrame:
    """Return one row per zero-based file ``block``, or one row per file without ``block_bytes``."""
    last_block_expr = (
        f"int(greatest(size - 1, 0) DIV {block_bytes})" if block_bytes else "0"
    )
    return files_df.selectExpr("*", f"explode(sequence(0, {last_block_expr})) AS block")


def with_content(
    blocks_df: DataFrame,
    location: str,
    read: Callable[..., bytes | None],
    *columns: str,
) -> DataFrame:
    """Add ``content`` by calling ``read`` with the open file, block index and ``columns`` values.

    Blocks for which ``read`` returns ``None`` are dropped. Invalid UTF-8 is replaced with U+FFFD.
    """
    spark = blocks_df.sparkSession
    return blocks_df.repartition(get_task_count(spark), "path", "block").mapInArrow(
        partial(_read_blocks, open_folder(spark, location), read, columns),
        StructType([*blocks_df.schema, StructField("content", StringType())]),
    )


def _read_blocks(
    folder: Folder,
    read: Callable[..., bytes | None],
    columns: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, row in enumerate(
            batch.select(["path", "block", *columns]).to_pylist()
        ):
            with folder.system.open_input_file(
                f"{folder.path}/{row.pop('path')}"
            ) as file:
                content = read(file, **row)
            if content is not None:
                text = pa.array([content.decode(errors="replace")])
                yield batch.slice(row_index, 1).append_column("content", text)


def read_block(
    file: pa.NativeFile, block: int, splitting: SplitSpec | None
) -> bytes | None:
    """Read one block of a file, aligned to record boundaries.

    Return ``None`` if no starting boundary is found; the preceding block then includes its bytes.
    """
    size = file.size()
    should_split = splitting is not None and size > splitting.block_bytes
    header_match = should_split and splitting.opening.match(
        file.read_at(_SEARCH_BYTES, 0)
    )
    if not header_match:
        return file.read_at(size, 0) if block == 0 else None

    def find_block_start(block_index: int) -> int | None:
        offset = block_index * splitting.block_bytes
        window = file.read_at(min(_SEARCH_BYTES, splitting.block_bytes), offset)
        boundary_match = splitting.boundary.search(window)
        return offset + boundary_match.end() if boundary_match else None

    start = find_block_start(block) if block else 0
    if start is None:
        return None
    later_starts = map(
        find_block_start, range(block + 1, (size - 1) // splitting.block_bytes + 1)
    )
    end = next(filter(None, later_starts), size)
    return splitting.complete(
        header_match[0], file.read_at(end - start, start), start == 0, end == size
    )
