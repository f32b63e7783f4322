"""Shared storage for checkpoints, working folders and atomically committed outputs."""

import atexit
import json
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_COMPLETE_MARKER = "_COMPLETE"

# In wide tables, Parquet dictionaries compete for CPU cache, which slows down reads and writes.
# Cap the dictionary size so that columns exceeding it fall back to plain encoding.
_MIN_WIDE_COLUMNS = 20
_WIDE_DICTIONARY_BYTES = 64 * 1024


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary folder that is
    deleted when Python exits.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and context.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        if folder is None:
            folder = tempfile.mkdtemp(prefix="riskframe-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write compressed Parquet for column pruning and filter pushdown."""
    folder = new_shared_path(df.sparkSession, "table")
    writer = df.write
    if len(df.columns) >= _MIN_WIDE_COLUMNS:
        writer = writer.option("parquet.dictionary.page.size", _WIDE_DICTIONARY_BYTES)
    writer.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def release_shuffles(df: DataFrame) -> None:
    """Delete the shuffle files of an action on `df` without waiting for JVM garbage collection."""
    rdd = df.rdd
    # Resolve the dependencies first, because unresolved ones are not cleaned up.
    rdd.getNumPartitions()
    rdd.cleanShuffleDependencies()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern on any Hadoop file system."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def write_json(
    spark: SparkSession, path: str, value: Any, replace: bool = False
) -> None:
    """Write a small JSON file to any Hadoop file system, overwriting only if `replace` is set."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, replace)) as stream:
        stream.write(json.dumps(value).encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file from any Hadoop file system."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by `write_json`."""
    return json.loads(read_bytes(spark, path))


@dataclass(frozen=True)
class VersionedFolder:
    """Numbered, write-once subfolders of `root`. Concurrent writers are not supported.

    A version is visible only once it is marked complete, so an interrupted job leaves earlier
    versions readable and can safely be rerun. Nothing is ever deleted.
    """

    spark: SparkSession
    root: str

    def complete(self) -> dict[int, str]:
        """Return the path of each complete version, keyed by version in ascending order."""
        return self._find("*")

    def has(self, version: int) -> bool:
        """Return whether `version` is complete, without inspecting other versions."""
        return bool(self._find(f"{version:08d}-*"))

    def folder(self, version: int) -> str:
        """Return the path of a complete version."""
        return self._find(f"{version:08d}-*")[version]

    def latest(self) -> str:
        """Return the path of the latest complete version."""
        versions = self.complete()
        if not versions:
            raise FileNotFoundError(f"No complete version in {self.root}")
        return versions[max(versions)]

    def next_number(self) -> int:
        """Return the latest complete version number plus one, or 0 if there is none."""
        return max(self.complete(), default=-1) + 1

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version path to write to, and mark it complete if the block succeeds."""
        version = self.next_number() if version is None else version
        folder = f"{self.root}/v{version:08d}-{uuid4().hex[:8]}"
        yield folder
        write_json(self.spark, f"{folder}/{_COMPLETE_MARKER}", {"version": version})

    def _find(self, pattern: str) -> dict[int, str]:
        escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.root)
        markers = glob_paths(
            self.spark, f"{escaped_root}/v{pattern}/{_COMPLETE_MARKER}"
        )
        matches = [
            re.fullmatch(rf"(.*/v(\d+)-\w+)/{_COMPLETE_MARKER}", marker)
            for marker in markers
        ]
        return dict(sorted((int(match[2]), match[1]) for match in matches if match))


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
