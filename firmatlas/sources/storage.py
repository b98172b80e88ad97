"""Utilities for small files and scratch folders on the cluster's shared file system."""

import re
import tempfile
import uuid
from collections.abc import Collection, Mapping
from functools import cache
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from firmatlas.operators.joins import coalesce_if_small

# Parquet options for multi-megabyte rows: by default the writer first checks its buffer size after 100 rows.
WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(8 << 20),
}


class FileEntry(NamedTuple):
    name: str
    size: int
    modified: float
    uri: str


class Location:
    """A path on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def absolute(self) -> "Location":
        """Return the absolute location. The catalog would resolve a relative path against its own folder."""
        fs, path = self._resolve()
        return (
            self
            if path.isAbsolute()
            else Location(self.spark, fs.makeQualified(path).toString())
        )

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not know Spark's default file system."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        fs, path = self._resolve()
        return (
            sorted(status.getPath().getName() for status in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        fs, path = self._resolve()
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", path.toString())
        matches = (
            fs.globStatus(
                Location(self.spark, f"{escaped_path}/{pattern}")._resolve()[1]
            )
            or []
        )
        return sorted(
            "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])
            for status in matches
        )

    def files(self) -> list[FileEntry]:
        """List the files directly in the folder, including empty ones, sorted by name."""
        fs, path = self._resolve()
        entries = (
            (status, status.getPath())
            for status in fs.listStatus(path)
            if status.isFile()
        )
        return sorted(
            FileEntry(
                file_path.getName(),
                status.getLen(),
                status.getModificationTime() / 1000,
                file_path.toUri().toASCIIString(),
            )
            for status, file_path in entries
        )

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create the file atomically. An existing file is never overwritten."""
        fs, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path} already exists")

    def _resolve(self):
        path_class, hadoop_conf = _get_hadoop_classes(self.spark.sparkContext)
        path = path_class(self.path)
        return path.getFileSystem(hadoop_conf), path


@cache
def _get_hadoop_classes(context: SparkContext):
    """Return Hadoop's Path class and configuration. Cached because each part of a class name costs a JVM call."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


class ScratchFolder(Location):
    """A randomly named folder. It is private to this run, which makes it the only location that can be deleted."""

    def __init__(self, parent: Location, prefix: str):
        self.name = prefix + uuid.uuid4().hex
        super().__init__(parent.spark, f"{parent}/{self.name}")

    def remove(self, except_for: Collection[str] = ()) -> None:
        """Delete the folder recursively, preserving any relative paths listed in ``except_for``."""

        def prune(location: Location, retained_paths: Collection[str]) -> None:
            if not retained_paths:
                fs, path = location._resolve()
                fs.delete(path, True)
            elif "" not in retained_paths:
                split_paths = [path.partition("/") for path in retained_paths]
                for name in location.names():
                    prune(
                        location / name,
                        [rest for first, _, rest in split_paths if first == name],
                    )

        prune(self, except_for)

    def remove_at_exit(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the ``spark.checkpoint.dir`` folder. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="firmatlas-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return Location(spark, folder)


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = ScratchFolder(get_shared_folder(spark), "firmatlas-")
    folder.remove_at_exit()
    return folder


class Scratch:
    """Temporary storage for a job's intermediate tables. As a context manager, it deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self.folder = create_scratch_folder(spark)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.folder.remove()

    def store(
        self, frame: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize the DataFrame as Parquet on shared storage, to reuse it or truncate its lineage.

        The copy survives executor loss, supports column pruning, and gives Spark accurate size statistics.
        """
        path = str(self.folder / uuid.uuid4().hex)
        frame.write.options(**(options or {})).parquet(path)
        return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Return a Parquet-backed copy of the DataFrame that lasts until the application exits."""
    return coalesce_if_small(Scratch(frame.sparkSession).store(frame))
