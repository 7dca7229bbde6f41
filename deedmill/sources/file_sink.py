"""Write text files with exact file names, which Spark's built-in writers do not support.

Rows for all files are range-partitioned together, so a large file is sorted, formatted and written
by many tasks, while small files share a task. Single-part files are then renamed into place;
multi-part files are first concatenated with a plain byte copy.
"""

import errno
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql.pandas.types import from_arrow_schema

from deedmill.functions.sql import exprs
from deedmill.session import SMALL_BATCH_SETTINGS, session_defaults
from deedmill.sources.storage import Folder, open_folder
from deedmill.workspace import materialize, get_task_count

logger = logging.getLogger(__name__)

_COPY_BUFFER_BYTES = 8 * 1024 * 1024
_SPANS_TYPE = pa.list_(pa.list_(pa.int64()))
_PART_TYPE = pa.struct(
    {"number": pa.int32(), "name": pa.string(), "spans": _SPANS_TYPE}
)
_PARTS_SCHEMA = pa.schema({"path": pa.string(), "part": _PART_TYPE})
_RESULTS_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "error": pa.string()}
)

# Non-retryable errors that affect a single path. Any other error fails the task.
_PATH_ERRORS = {
    errno.EACCES,
    errno.EEXIST,
    errno.EISDIR,
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.EPERM,
}


@dataclass(frozen=True)
class FileLayout:
    """Framing and separators for a file whose rows are grouped into consecutive sections.

    ``frame`` returns the text to write before each section and after the last, given the file path
    and the row counts of the preceding sections. ``separator`` delimits rows within a section.
    """

    frame: Callable[[str, Sequence[int]], str] = lambda path, counts: ""
    sections: int = 1
    separator: str = ""


class WriteResult(NamedTuple):
    """The (path, size, error) of each attempted file write, and the number of failures."""

    files: DataFrame
    failed: int

    def failures(self) -> DataFrame:
        """Return the files that could not be written."""
        return self.files.where("error IS NOT NULL")

    def all_or_raise(self) -> DataFrame:
        """Return all files, or raise ``OSError`` if any failed. For jobs that need every file."""
        if self.failed:
            path, _, error = self.failures().first()
            raise OSError(
                f"{self.failed} file(s) could not be written, such as {path}: {error}"
            )
        return self.files


def write_files(
    rows: DataFrame,
    location: str,
    order: Sequence[str],
    text: str,
    layout: FileLayout = FileLayout(),
    section: str = "0",
) -> WriteResult:
    """Write each row's ``text`` as UTF-8 to its ``path`` under ``location``, sorted by ``order``.

    Each file is written atomically and overwrites any existing file at that path. Other files are
    left unchanged, and an unwritable path does not block the rest. A row with a negative
    ``section`` writes no text and only ensures that its file is created.
    """
    spark = rows.sparkSession
    target = open_folder(spark, location)
    staging = Folder(target.system, f"{target.path}/_staging-{uuid.uuid4().hex}")
    writer = FileWriter(staging, target, layout)
    observation = Observation()
    results_df = (
        rows.selectExpr("*", f"{section} AS section")
        .repartitionByRange("path", "section", *order)
        .sortWithinPartitions("path", "section", *order)
        .selectExpr("path", "section", f"{text} AS text")
        .mapInArrow(writer.write_parts, from_arrow_schema(_PARTS_SCHEMA))
        .repartition(get_task_count(spark), "path")
        .groupBy("path")
        .agg(*exprs("sort_array(collect_list(part)) AS parts"))
        .mapInArrow(writer.publish_files, from_arrow_schema(_RESULTS_SCHEMA))
        .observe(observation, *exprs("count(error) AS failed"))
    )
    logger.info("writing files to %s", location)
    staging.system.create_dir(staging.path)
    try:
        with session_defaults(spark, SMALL_BATCH_SETTINGS):
            return WriteResult(
                materialize(results_df), observation.get.get("failed", 0)
            )
    finally:
        staging.system.delete_dir(staging.path)


class _Chunk(NamedTuple):
    """Consecutive rows of one section, already joined by the separator."""

    path: str
    section: int
    rows: int
    chunks: Iterable[bytes]


@dataclass(frozen=True)
class FileWriter:
    """Executor-side implementation of ``write_files``.

    Each attempt writes uniquely named part files and publishing is idempotent, so a task can
    safely fail or run twice at any point.
    """

    staging: Folder
    target: Folder
    layout: FileLayout

    def write_parts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Write this partition's rows as one part file per path, each a valid standalone file."""
        partition_id = TaskContext.get().partitionId()
        parts = [
            {
                "path": path,
                "part": {"number": partition_id, **self._write_part(path, chunks)},
            }
            for path, chunks in groupby(
                self._pieces_of_rows(batches), attrgetter("path")
            )
        ]
        yield pa.RecordBatch.from_pylist(parts, _PARTS_SCHEMA)

    def publish_files(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Publish each (path, parts) row and yield its file size or error."""
        for batch in batches:
            results = [file | self.publish(**file) for file in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(results, _RESULTS_SCHEMA)

    def publish(self, path: str, parts: Sequence[dict]) -> dict:
        """Merge the part files if needed and move the result to its target path."""
        if "\0" in path or {"", ".", ".."} & set(path.split("/")):
            return {"error": "not a path inside the folder"}
        staged_file = parts[0]
        if len(parts) > 1:
            staged_file = self._write_part(path, self._pieces_of_parts(path, parts))
        filesystem = self.target.system
        destination = f"{self.target.path}/{path}"
        try:
            filesystem.create_dir(destination.rpartition("/")[0])
            filesystem.move(f"{self.staging.path}/{staged_file['name']}", destination)
        except OSError as error:
            if error.errno in _PATH_ERRORS:
                return {"error": errno.errorcode[error.errno]}
            already_published = not self.staging.holds(
                staged_file["name"]
            ) and self.target.holds(path)
            if not already_published:
                raise
        return {"size": filesystem.get_file_info(destination).size}

    def _write_part(self, path: str, chunks: Iterable[_Chunk]) -> dict:
        """Write a staged file and return its name and each section's (start, end, row count)."""
        name, spans = uuid.uuid4().hex, []
        chunks = (chunk for chunk in chunks if chunk.section >= 0 and chunk.rows)
        chunk = next(chunks, None)
        with self.staging.system.open_output_stream(
            f"{self.staging.path}/{name}"
        ) as stream:
            for section in range(self.layout.sections):
                stream.write(
                    self.layout.frame(path, [span[2] for span in spans]).encode()
                )
                start, row_count = stream.tell(), 0
                while chunk and chunk.section == section:
                    stream.write(self.layout.separator.encode() if row_count else b"")
                    stream.writelines(chunk.chunks)
                    row_count, chunk = row_count + chunk.rows, next(chunks, None)
                spans.append([start, stream.tell(), row_count])
            stream.write(self.layout.frame(path, [span[2] for span in spans]).encode())
        return {"name": name, "spans": spans}

    def _pieces_of_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
        for paths, sections, texts in (batch.columns for batch in batches):
            run_ends = (
                pc.run_end_encode(column).run_ends.to_pylist()
                for column in (paths, sections)
            )
            offsets = sorted({0}.union(*run_ends))
            separator = pa.scalar(self.layout.separator, texts.type)
            joined_texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, texts), separator
            )
            for start, end, text in zip(offsets, offsets[1:], joined_texts):
                path = paths[start].as_py()
                section = sections[start].as_py()
                yield _Chunk(path, section, end - start, [text.as_buffer()])

    def _pieces_of_parts(self, path: str, parts: Sequence[dict]) -> Iterator[_Chunk]:
        for section in range(self.layout.sections):
            for part in parts:
                start, end, row_count = part["spans"][section]
                yield _Chunk(
                    path, section, row_count, self._read_span(part["name"], start, end)
                )

    def _read_span(self, name: str, start: int, end: int) -> Iterator[bytes]:
        with self.staging.system.open_input_file(f"{self.staging.path}/{name}") as file:
            for offset in range(start, end, _COPY_BUFFER_BYTES):
                yield file.read_at(min(_COPY_BUFFER_BYTES, end - offset), offset)
