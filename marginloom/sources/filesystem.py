"""Helpers for small metadata files, such as commit records and run summaries, on any file system Spark can write to."""

import json
import posixpath
import re
import uuid
from typing import Any

from pyarrow import fs
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it for input files."""
    filesystem, path = _locate(spark, location)
    return filesystem.makeQualified(path).toString()


def get_arrow_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified location. Used in tasks, which cannot call Hadoop APIs."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    base_uri, path = re.fullmatch(
        r"(\w+:(?://[^/]*)?)(.*)", re.sub(r"^s3[an]:", "s3:", location), re.DOTALL
    ).groups()
    filesystem, root = fs.FileSystem.from_uri(base_uri + "/")
    return filesystem, root.rstrip("/") + path


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether a folder exists at this location."""
    filesystem, path = _locate(spark, location)
    return filesystem.exists(path) and filesystem.getFileStatus(path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a small folder, or an empty list if it does not exist."""
    filesystem, path = _locate(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, creating the target's parent folders if needed."""
    filesystem, path = _locate(spark, target)
    if not filesystem.mkdirs(path.getParent()) or not filesystem.rename(
        _locate(spark, source)[1], path
    ):
        raise OSError(f"{source} could not be moved to {target}")


def move_to_backup(spark: SparkSession, location: str) -> None:
    """Move any existing data at ``location`` into a sibling ``_replaced`` folder, which readers ignore."""
    filesystem, path = _locate(spark, location)
    if filesystem.exists(path):
        parent, name = posixpath.split(location.rstrip("/"))
        move(
            spark,
            location,
            posixpath.join(parent, "_replaced", f"{name}-{uuid.uuid4().hex}"),
        )


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a JSON metadata file. Return None if it is missing or invalid, such as after an interrupted write."""
    filesystem, path = _locate(spark, location)
    if not filesystem.exists(path):
        return None
    stream = filesystem.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file in place."""
    filesystem, path = _locate(spark, location)
    stream = filesystem.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, content: Any) -> None:
    """Write a JSON metadata file in place."""
    write_bytes(spark, location, json.dumps(content, indent=2, default=str).encode())


def publish_json(spark: SparkSession, location: str, content: Any) -> None:
    """Atomically create a JSON metadata file by renaming a temporary file. Fail if the target already exists."""
    temp_path = posixpath.join(
        posixpath.dirname(location), f"_draft-{uuid.uuid4().hex}"
    )
    write_json(spark, temp_path, content)
    filesystem, path = _locate(spark, location)
    if filesystem.exists(path) or not filesystem.rename(
        _locate(spark, temp_path)[1], path
    ):
        raise FileExistsError(f"{location} was published by another writer")
