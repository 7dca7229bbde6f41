"""Output tables with atomic commits, so interrupted or retried jobs cannot corrupt them."""

import logging
import uuid
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from deedmill.sources.storage import open_folder

logger = logging.getLogger(__name__)


class Commit(NamedTuple):
    """A completed write. Its fields, joined by underscores, form its directory name."""

    number: str
    mode: str
    attempt: str
    tag: str


class Table:
    """A Parquet table stored as one immutable directory per commit.

    Each write goes to a new directory and becomes visible once its marker exists in ``_commits``.
    Readers therefore never see partial writes, and a job can read the version it is replacing.
    Nothing is deleted. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str | None = None
    ) -> None:
        self._spark = spark
        self._location = location.rstrip("/")
        self._schema = schema
        self._markers = open_folder(spark, f"{self._location}/_commits")

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return sorted(
            Commit(*entry.base_name.split("_", 3)) for entry in self._markers.files()
        )

    @cached_property
    def last_commit(self) -> Commit | None:
        """The latest commit, for the writer's use. Cached on first access and updated on write."""
        return max(self.history(), default=None)

    def current(self) -> list[Commit]:
        """Return the current snapshot's commits: the last replace and all subsequent appends."""
        commits = self.history()
        replace_indices = [
            index for index, commit in enumerate(commits) if commit.mode == "replace"
        ]
        return commits[max(replace_indices, default=0) :]

    def folders(self) -> list[str]:
        """Return the current snapshot's Parquet directories, for other tools to read."""
        return [self._folder_of(commit) for commit in self.current()]

    def read(self) -> DataFrame:
        """Read the current snapshot. A table with no commits reads as empty if it has a schema."""
        folders = self.folders()
        if self._schema is None:
            if not folders:
                raise FileNotFoundError(f"no table at {self._location}")
            return self._spark.read.parquet(*folders)
        if not folders:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)

    def replace(self, df: DataFrame, tag: str = "batch") -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._write(df, "replace", tag)

    def append(self, df: DataFrame, tag: str = "batch") -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        return self._write(df, "append", tag)

    def _write(self, df: DataFrame, mode: str, tag: str) -> DataFrame:
        commit_number = int(self.last_commit.number) + 1 if self.last_commit else 1
        commit = Commit(f"{commit_number:010d}", mode, uuid.uuid4().hex[:8], tag)
        df.write.parquet(self._folder_of(commit))
        filesystem, markers_dir = self._markers
        filesystem.create_dir(markers_dir)
        filesystem.open_output_stream(
            f"{markers_dir}/{'_'.join(commit)}", compression=None
        ).close()
        self.last_commit = commit
        logger.info("wrote %s", self._folder_of(commit))
        return self._spark.read.schema(df.schema).parquet(self._folder_of(commit))

    def _folder_of(self, commit: Commit) -> str:
        return f"{self._location}/{'_'.join(commit)}"


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any query plan."""
    return spark.createDataFrame([], schema).limit(0)
