"""File utilities built on the Hadoop FileSystem API, so they work with any cluster path."""

from __future__ import annotations

import re
import secrets
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join(root: str, *segments: str) -> str:
    """Join path segments onto ``root``, which may be a URI."""
    return "/".join([str(root).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files and directories directly inside ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the full paths under ``folder`` that match a glob, most recently modified first."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, join(re.sub(r"([*?\[\]{}\\])", r"\\\1", folder), pattern)
    )
    statuses = sorted(
        fs.globStatus(hadoop_path) or [],
        key=lambda status: -status.getModificationTime(),
    )
    return [status.getPath().toString() for status in statuses]


def ensure_directory(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def unique_attempt_options() -> dict[str, int]:
    """Return append options that stop Hadoop from committing a killed append's leftover files."""
    return {"mapreduce.job.application.attempt.id": secrets.randbits(31)}


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    staging_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, staging_path, path)


def rename(spark: SparkSession, draft: str, path: str) -> None:
    """Move a staged file or directory to its final path. Fail if the destination exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(path)


@contextmanager
def drafted(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``folder`` if the block succeeds."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    parent = fs.makeQualified(hadoop_path).getParent().toString()
    staging_dir = ensure_directory(
        spark, join(parent, f".{hadoop_path.getName()}-{uuid.uuid4().hex}")
    )
    try:
        yield staging_dir
        rename(spark, staging_dir, folder)
    finally:
        remove_work_dir(spark, staging_dir)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified, escaped URI for readers unaware of Spark's default file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def remove_work_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a working directory. Use only on those this run named and created."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def require_disjoint_paths(
    spark: SparkSession, output: str, *others: str | None
) -> None:
    """Raise ``ValueError`` if overwriting ``output`` would delete or write into another path."""
    qualified_output = _qualify_path(spark, output)
    for other in filter(None, others):
        qualified_other = _qualify_path(spark, other)
        if qualified_other.startswith(qualified_output) or qualified_output.startswith(
            qualified_other
        ):
            raise ValueError(f"the output {output} overlaps {other}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return join(fs.makeQualified(hadoop_path).toString(), "")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
