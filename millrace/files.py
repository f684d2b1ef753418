"""Helpers for directory listings and small control files on any Hadoop-compatible file system."""

from collections.abc import Callable
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only for folders the caller created in this run."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.delete(hadoop_path, True):
        raise OSError(f"could not remove {path}")


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, or concatenate the part files of a Spark output folder in name order."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return "".join(
            read_text(spark, f"{path}/{name}") for name in children(spark, path)
        )
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not already exist."""

    def write_file(staging_path: str) -> None:
        fs, hadoop_path = _resolve(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    if exists(spark, path):
        raise FileExistsError(path)
    write_once(spark, path, write_file)


def write_once(
    spark: SparkSession, path: str, write_fn: Callable[[str], int | None]
) -> int | None:
    """Call ``write_fn`` with a hidden staging path, rename its output to ``path`` and return its result.

    Does nothing if ``path`` already exists. Readers never see partial output, and retrying a
    completed write is a no-op. Requires a file system with atomic rename.
    """
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        return None
    staging_path = (
        f"{fs.makeQualified(hadoop_path).getParent().toString()}/_draft-{uuid4().hex}"
    )
    result = write_fn(staging_path)
    if not fs.rename(_resolve(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not rename {staging_path} to {path}")
    return result


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
