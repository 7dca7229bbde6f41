"""Access storage locations through Arrow file systems, which can be serialized to executors."""

from typing import NamedTuple
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Folder(NamedTuple):
    """A directory on a file system accessible to all executors."""

    system: fs.FileSystem
    path: str

    @property
    def is_file(self) -> bool:
        """Whether the path points to a single file."""
        return self.system.get_file_info(self.path).is_file

    def entries(self, recursive: bool = False) -> list[fs.FileInfo]:
        """List files and subdirectories, or return an empty list if the directory is missing."""
        selector = fs.FileSelector(self.path, allow_not_found=True, recursive=recursive)
        return self.system.get_file_info(selector)

    def files(self, recursive: bool = False) -> list[fs.FileInfo]:
        """List only the ``entries`` that are files."""
        return [entry for entry in self.entries(recursive) if entry.is_file]

    def holds(self, name: str) -> bool:
        """Return whether a file or subdirectory with the given name exists."""
        return (
            self.system.get_file_info(f"{self.path}/{name}").type
            != fs.FileType.NotFound
        )


def open_folder(spark: SparkSession, location: str) -> Folder:
    """Resolve ``location`` the same way as Spark's built-in readers and writers."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    )
    scheme = uri.getScheme()
    if scheme == "file":
        return Folder(fs.LocalFileSystem(), uri.getPath())
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{uri.getAuthority()}"
    return Folder(*fs.FileSystem.from_uri(root_uri + quote(uri.getPath())))
