"""Whole files of a folder tree, whatever their names.

Spark's own file listing skips names that start with ``_`` or ``.``; mail archives have such files.
Here tasks list the folders and then read the files, which are dealt out anew in between, so that
one folder with most of the files is read by all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters read before a task passes files on.
BATCH_BYTES = 8_000_000


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _entries(root: str, folder: str = "") -> list[fs.FileInfo]:
    system, path = file_system(root)
    return system.get_file_info(fs.FileSelector(f"{path.rstrip('/')}/{folder}"))


def _listed(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch["folder"].to_pylist():
                files = [f for f in _entries(root, folder) if f.type == fs.FileType.File]
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([f"{folder}/{f.base_name}" for f in files], pa.string()),
                    "modified": pa.array([f.mtime for f in files], pa.timestamp("us", "UTC"))})

    return run


def _read(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(root)
        for batch in batches:
            start, size, contents = 0, 0, []
            for path in batch["path"].to_pylist():
                with system.open_input_stream(f"{base.rstrip('/')}/{path}") as file:
                    contents.append(file.read())
                size += len(contents[-1])
                if size > BATCH_BYTES or start + len(contents) == batch.num_rows:
                    part = batch.slice(start, len(contents))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(contents, pa.binary())], ["path", "modified", "content"])
                    start, size, contents = start + len(contents), 0, []

    return run


def read_file_tree(spark: SparkSession, root: str, tasks: int | None = None) -> DataFrame:
    """One row per file in the folders of ``root``: ``path`` (``folder/file``), ``modified`` (write time
    in the session's time zone) and ``content``.

    ``root`` is a path or URI that all executors can read. Files beside the folders and folders
    within them are left out. ``tasks`` read the files, by default as many as a shuffle has.
    """
    folders = [(f.base_name,) for f in _entries(root) if f.type == fs.FileType.Directory]
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = spark.createDataFrame(folders, "folder string").repartition(tasks, "folder").mapInArrow(
        _listed(root), "path string, modified timestamp")
    return names.repartition(tasks, "path").mapInArrow(_read(root), "path string, modified timestamp, content binary").select(
        "path", F.col("modified").cast("timestamp_ntz").alias("modified"), F.col("content").cast("string").alias("content"))
