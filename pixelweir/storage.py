"""Utilities for folders and small files on the session's configured file system."""

import json
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_CLAIM_FILE = "_settings.json"

_staged_in_scope: ContextVar[list | None] = ContextVar("staged_in_scope", default=None)


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in hadoop_fs.globStatus(hadoop_path) or []
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, target)
    if hadoop_fs.exists(hadoop_path):
        raise FileExistsError(target)
    hadoop_fs.mkdirs(hadoop_path.getParent())
    if not hadoop_fs.rename(_get_hadoop_fs_and_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {target}")


def hidden_sibling_path(path: str, prefix: str) -> str:
    """Return a unique sibling of ``path`` that Spark's readers ignore."""
    parent, slash, _ = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}_{prefix}-{uuid.uuid4().hex}"


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically."""
    temp_path = hidden_sibling_path(path, "unfinished")
    hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, temp_path)
    stream = hadoop_fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Spark path to a PyArrow file system and path for use in tasks."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3a:", "s3:", uri), safe=":/@"))


@contextmanager
def new_file(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing and rename it to ``path`` on success."""
    folder, name = posixpath.split(path)
    system.create_dir(folder)
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    system.move(temp_path, path)


def read_claim_settings(spark: SparkSession, folder: str) -> dict:
    """Return the settings recorded by ``claim``, or an empty dict if there are none."""
    hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, f"{folder}/{_CLAIM_FILE}")
    if not hadoop_fs.exists(hadoop_path):
        return {}
    stream = hadoop_fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def claim(spark: SparkSession, folder: str, settings: dict) -> None:
    """Record a job's settings in its output folder, or verify on restart that they match."""
    if not is_claimed(spark, folder):
        write_bytes(spark, f"{folder}/{_CLAIM_FILE}", json.dumps(settings).encode())
        return
    recorded = read_claim_settings(spark, folder)
    if changed := [
        key for key in recorded | settings if recorded.get(key) != settings.get(key)
    ]:
        old, new = (
            {key: config.get(key) for key in changed} for config in (recorded, settings)
        )
        raise ValueError(f"{folder} was started with {old} and cannot go on with {new}")


def is_claimed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{_CLAIM_FILE}")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pixelweir-"))
    return spark.sparkContext.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return qualify_path(
        spark, f"{get_shared_folder(spark)}/pixelweir/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def work_folder(spark: SparkSession, beside: str) -> Iterator[str]:
    """Yield a hidden temporary folder path for in-progress files, and delete it on exit."""
    folder = hidden_sibling_path(beside, "unfinished")
    try:
        yield folder
    finally:
        hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
        hadoop_fs.delete(hadoop_path, True)


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique shared path that is deleted when the current ``staging_scope`` exits."""
    folder = new_shared_path(spark, "stage")
    if (staged_paths := _staged_in_scope.get()) is not None:
        staged_paths.append(_get_hadoop_fs_and_path(spark, folder))
    return folder


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder and read it back.

    Unlike a cache, this survives executor loss. Unlike a checkpoint, it supports column pruning,
    so later steps can read the keys without reading the images.
    """
    folder = new_staging_path(df.sparkSession)
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, delete the tables that ``stage`` created within this context."""
    staged_paths = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for hadoop_fs, hadoop_path in staged_paths:
            hadoop_fs.delete(hadoop_path, True)
