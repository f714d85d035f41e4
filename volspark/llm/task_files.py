"""Direct file I/O from tasks, for formats that Spark has no writer for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from volspark.sources.storage import resolve_hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so tasks resolve it the same way as Spark."""
    return resolve_hadoop_path(spark, path)[1].toUri().toASCIIString()


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a directory and return its URI. Raise ``FileExistsError`` if it is not empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext():
        raise FileExistsError(f"{path} is not empty")
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def part_file_name(file_index: int, suffix: str) -> str:
    """Return a part file name for the current task. Names sort by partition, then ``file_index``."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}{suffix}"


@contextmanager
def publishing(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success.

    A failed task therefore leaves no visible partial file, and a retry overwrites completed files.
    """
    fs, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)
