"""File operations used by the stores, on any Hadoop-compatible file system."""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from volspark.runtime import get_shared_dir


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def rename(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Move a staged file or directory to ``target_path``, which must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, target_path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(
            f"could not commit {target_path}; is there a second writer?"
        )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    staging_path = f"{path}.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def count_numbered_paths(spark: SparkSession, build_path: Callable[[int], str]) -> int:
    """Count paths numbered from 0 without gaps, using binary search to avoid a directory listing."""

    def is_missing(index: int) -> bool:
        return not exists(spark, build_path(index))

    upper_bound = 1
    while not is_missing(upper_bound - 1):
        upper_bound *= 2
    return bisect_left(range(upper_bound - 1), True, upper_bound // 2, key=is_missing)


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path and commit it as the next version in ``folder`` on success."""
    staging_path = f"{folder}/draft-{uuid.uuid4().hex}"
    yield staging_path
    rename(spark, staging_path, _version(folder, _count_versions(spark, folder)))


def get_latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version in ``folder``, or None if there is none."""
    count = _count_versions(spark, folder)
    return _version(folder, count - 1) if count else None


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it recursively on exit."""
    path = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def _version(folder: str, version: int) -> str:
    return f"{folder}/v{version:08d}"


def _count_versions(spark: SparkSession, folder: str) -> int:
    return count_numbered_paths(spark, lambda version: _version(folder, version))
