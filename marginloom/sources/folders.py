"""List and read drop folders: directory trees of small files submitted by the sales desks.

Spark's file listing skips empty files and names starting with ``_`` or ``.``, and Hadoop cannot open names containing
a colon. All of these occur in the input, so tasks list and read the files directly. A folder is archived as a file
table, with one row of ``file_path`` (relative), ``modified_at`` and ``content`` per file.
"""

import posixpath
import re
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    timestamp_micros,
    upper,
    url_decode,
    when,
    xxhash64,
)

from marginloom.functions.text import any_of, basename_matches
from marginloom.operators.frames import union_by_name, use_all_cores
from marginloom.session import scoped_settings
from marginloom.sources.filesystem import is_folder, qualify_path, get_arrow_filesystem
from marginloom.workspace import (
    materialize_with_metrics,
    new_scratch_path,
    ship_library,
)

# After listing this many entries, a task opens no more folders; the remaining ones are redistributed to other tasks.
ENTRIES_PER_TASK = 5_000
FOLDERS_PER_TASK = 200
BYTES_PER_TASK = 32 << 20

Files = Iterator[tuple[str, bytes | None]]

_LISTING_SCHEMA = "file_path string, is_folder boolean, size long, modified_us long"
_UNSUPPORTED_PATH_PATTERN = r"(?<![^/])[._]|:|\.(?=_COPYING_)"


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune Spark's scans for many small files. By default it starts a task per folder and per 32 files."""
    listing_parallelism = 2 * spark.sparkContext.defaultParallelism
    return scoped_settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "128k",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                listing_parallelism
            ),
        },
    )


def file_name_matches(*patterns: str, any_case: bool = False) -> Column:
    """Check whether the base name of ``file_path`` matches any of the patterns, where ``*`` is a wildcard."""
    path = upper("file_path") if any_case else col("file_path")
    return any_of(
        basename_matches(path, pattern.upper() if any_case else pattern)
        for pattern in patterns
    )


def is_unsupported_path(path: Column) -> Column:
    """Check whether Spark's file sources would skip or fail on a relative path."""
    return path.rlike(_UNSUPPORTED_PATH_PATTERN)


def unescape_path(path: Column) -> Column:
    """Decode a percent-encoded path."""
    return url_decode(F.replace(path, lit("+"), lit("%2B")))


def _file_stats_aggregates(is_file: Column) -> dict[str, Column]:
    file_size = when(is_file, col("size"))
    return {
        "files": count(file_size),
        "size": coalesce(F.sum(file_size), lit(0)),
        "largest": coalesce(F.max(file_size), lit(0)),
        "awkward": count_if(is_file & is_unsupported_path(col("file_path"))),
    }


@dataclass(frozen=True)
class DropFolder:
    """A folder with a materialized ``listing`` (``file_path``, ``size``, ``modified_at``) and file statistics."""

    location: str
    listing: DataFrame
    files: int
    size: int
    largest: int
    awkward: int

    @classmethod
    def walk(cls, spark: SparkSession, folder: str) -> "DropFolder":
        """List all files recursively, redistributing unvisited folders across tasks until none remain."""
        if not is_folder(spark, folder):
            raise FileNotFoundError(f"{folder} is not a folder")
        ship_library(spark)
        location = qualify_path(spark, folder)
        is_file = ~col("is_folder")
        pending_folders = spark.sql(
            "SELECT '' AS file_path, true AS is_folder, 0L AS size, 0L AS modified_us"
        )
        partial_listings, partial_stats = [], []
        while True:
            listed = pending_folders.mapInArrow(
                partial(_list_folders, location, ENTRIES_PER_TASK), _LISTING_SCHEMA
            )
            entries, stats = materialize_with_metrics(
                listed, folders=count_if("is_folder"), **_file_stats_aggregates(is_file)
            )
            partial_listings.append(entries.filter(is_file))
            partial_stats.append(stats)
            if not stats["folders"]:
                break
            num_partitions = max(
                spark.sparkContext.defaultParallelism,
                stats["folders"] // FOLDERS_PER_TASK,
            )
            pending_folders = entries.filter("is_folder").repartition(
                num_partitions, "file_path"
            )
        modified_at = (
            timestamp_micros("modified_us").cast("timestamp_ntz").alias("modified_at")
        )
        totals = {
            name: sum(stats[name] for stats in partial_stats)
            for name in ("files", "size", "awkward")
        }
        listing = union_by_name(partial_listings).select(
            "file_path", "size", modified_at
        )
        return cls(
            location,
            listing,
            largest=max(stats["largest"] for stats in partial_stats),
            **totals,
        )

    @classmethod
    def restore(cls, archive: DataFrame) -> "DropFolder":
        """Extract a file table into a new folder in the shared workspace. Task retries are idempotent."""
        spark = archive.sparkSession
        ship_library(spark)
        location = qualify_path(spark, new_scratch_path(spark, "restored"))

        def extract_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _write_files(location, iter_archived_files([batch]))
                yield batch.drop_columns("content")

        files = archive.select(
            "file_path",
            length("content").cast("long").alias("size"),
            "modified_at",
            "content",
        )
        extracted = use_all_cores(files).mapInArrow(
            extract_files, files.drop("content").schema
        )
        listing, stats = materialize_with_metrics(
            extracted, **_file_stats_aggregates(lit(True))
        )
        return cls(location, listing, **stats)

    def only(self, condition: Column) -> "DropFolder":
        """Return a copy with a filtered listing. File statistics are not recomputed, so they become upper bounds."""
        return replace(self, listing=self.listing.filter(condition))

    def map_files(
        self, func: Callable[[Files], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each partition's (path, content) pairs. Content is None for missing or unreadable files."""
        location = self.location
        parallelism = self.listing.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, self.size // BYTES_PER_TASK, self.files // ENTRIES_PER_TASK
        )
        paths = self.listing.select("file_path").repartition(
            num_partitions, "file_path"
        )
        return paths.mapInArrow(
            lambda batches: func(_read_files(location, batches)), schema
        )

    def stage_awkward_files(self) -> str | None:
        """Copy files with unsupported paths to a staging folder and return its location, or None if there are none.

        Staged paths are percent-encoded; ``unescape_path`` restores the originals.
        """
        if not self.awkward:
            return None
        spark = self.listing.sparkSession
        location = qualify_path(spark, new_scratch_path(spark, "staged"))

        def copy_files(files: Files) -> Iterator[pa.RecordBatch]:
            _write_files(
                location, ((_escape_path(path), content) for path, content in files)
            )
            return iter(())

        self.only(is_unsupported_path(col("file_path"))).map_files(
            copy_files, "none int"
        ).write.format("noop").mode("append").save()
        return location if is_folder(spark, location) else None

    def fingerprint(self) -> str:
        """Return a digest that changes when a listed file is added, removed or rewritten. No content is read."""
        return _hash_listing(self.listing)


def table_fingerprint(spark: SparkSession, location: str) -> str:
    """Compute the equivalent of ``DropFolder.fingerprint`` over the data files that Spark reads for a table."""
    return _hash_listing(
        spark.read.format("binaryFile")
        .load(location, recursiveFileLookup=True)
        .drop("content")
    )


def _hash_listing(listing: DataFrame) -> str:
    file_count, digest = listing.agg(
        count("*"), bit_xor(xxhash64(*listing.columns))
    ).first()
    return f"{file_count}:{digest}"


def iter_archived_files(batches: Iterator[pa.RecordBatch]) -> Files:
    """Yield a (path, content) pair for each row of a file table."""
    for batch in batches:
        for path, content in zip(batch["file_path"], batch["content"]):
            yield path.as_py(), content.as_py()


def _escape_path(path: str) -> str:
    return re.sub(
        f"%|{_UNSUPPORTED_PATH_PATTERN}", lambda match: f"%{ord(match[0]):02X}", path
    )


def _list_folders(
    location: str, allowance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = get_arrow_filesystem(location)
    for batch in batches:
        pending_folders, rows = deque(batch["file_path"].to_pylist()), []
        while pending_folders and allowance > 0:
            folder = pending_folders.popleft()
            for entry in filesystem.get_file_info(
                fs.FileSelector(posixpath.join(root, folder))
            ):
                allowance -= 1
                path = posixpath.join(folder, entry.base_name)
                if entry.type == fs.FileType.Directory:
                    pending_folders.append(path)
                elif entry.is_file:
                    rows.append(
                        (path, False, entry.size, (entry.mtime_ns or 0) // 1000)
                    )
        rows += [(folder, True, 0, 0) for folder in pending_folders]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(batch.schema)))


def _read_files(location: str, batches: Iterator[pa.RecordBatch]) -> Files:
    filesystem, root = get_arrow_filesystem(location)
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        try:
            with filesystem.open_input_file(posixpath.join(root, path)) as stream:
                content = stream.read()
        except (FileNotFoundError, PermissionError):
            content = None
        yield path, content


def _write_files(location: str, files: Files) -> None:
    filesystem, root = get_arrow_filesystem(location)
    for path, content in files:
        target = posixpath.normpath(posixpath.join(root, path))
        if not target.startswith(root + "/"):
            raise ValueError(f"the archived path {path!r} points outside its folder")
        if content is None:
            raise OSError(f"{path} cannot be read")
        filesystem.create_dir(posixpath.dirname(target))
        with filesystem.open_output_stream(target, compression=None) as stream:
            stream.write(content)
