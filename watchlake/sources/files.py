"""Hadoop file system operations that Spark's DataFrame API does not provide."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_COMMITTED = "_SUCCESS"


def _get_hadoop_class(spark: SparkSession, name: str):
    """Look up a Hadoop class with a single JVM call instead of one per name segment."""
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return sorted entry names starting with ``prefix``, or an empty list if ``folder`` is absent.

    ``prefix`` must not contain glob characters.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, _get_hadoop_class(spark, "fs.GlobFilter")(f"{prefix}*")
    )
    return sorted(status.getPath().getName() for status in statuses)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(
            _get_hadoop_class(spark, "io.IOUtils").readFullyToByteArray(stream)
        ).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically by renaming a temporary file."""
    fs, temp_path = _get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    replace_file(spark, temp_path.toString(), path)


def replace_file(spark: SparkSession, draft: str, path: str) -> None:
    """Overwrite ``path`` with the fully written file ``draft`` in a single rename."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs_package = _get_hadoop_class(spark, "fs")
    rename_options = spark.sparkContext._gateway.new_array(fs_package.Options.Rename, 1)
    rename_options[0] = fs_package.Options.Rename.OVERWRITE
    context = fs_package.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(fs_package.Path(draft), hadoop_path, rename_options)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/{_COMMITTED}")


class OwnedFolder:
    """A directory created by this run. Existing paths are rejected so they cannot be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        if exists(spark, path):
            raise FileExistsError(path)
        make_folder(spark, path)
        self._spark, self.path = spark, path

    def remove(self) -> None:
        """Delete the directory, ``_SUCCESS`` first so a partial delete never appears committed."""
        for path in (f"{self.path}/{_COMMITTED}", self.path):
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def staging_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a uniquely named staging directory that is deleted on success and kept on failure."""
    folder = OwnedFolder(spark, f"{prefix}{uuid.uuid4().hex}")
    yield folder.path
    folder.remove()
