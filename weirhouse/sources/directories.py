"""Distributed directory listing and file fetching, with file system calls running on the executors.

Spark's built-in listing collects every path on the driver and skips folders, empty files and names that start
with ``_`` or ``.``, all of which an inventory must include. A location is a path or a URI such as ``gs://``,
``s3://`` or ``hdfs://``; see ``locations``.
"""

import math
import os
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial, reduce
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    lit,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from weirhouse.functions.paths import (
    SUCCESS_MARKER,
    has_normalised_segments,
    last_segment,
)
from weirhouse.session import task_count
from weirhouse.sources.locations import (
    ANY_LOCATION,
    PathResolver,
    resolve_location,
    make_relative_resolver,
)
from weirhouse.sources.storage import Schema, as_struct
from weirhouse.sources.workspace import checkpoint

# A pending entry has been discovered but not yet processed; the next job picks it up.
_ENTRY_SCHEMA = """folder string, entry_name string, is_folder boolean, size_bytes bigint,
    updated_at timestamp_ntz, is_pending boolean"""
_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 * 1024**2
_SUBFOLDERS_PER_TASK = 200
_FILES_PER_TASK = 2_000
_BYTES_PER_TASK = 1024**3


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: Schema
) -> DataFrame:
    """Apply ``func`` to each row on the executors, emitting the rows it yields in size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(as_struct(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for output_row in chain.from_iterable(
            func(row) for batch in batches for row in batch.to_pylist()
        ):
            buffer.append(output_row)
            n_bytes += sum(
                len(value)
                for value in output_row.values()
                if isinstance(value, bytes | str)
            )
            if len(buffer) >= _ROWS_PER_BATCH or n_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _get_file_metadata(info: fs.FileInfo) -> dict:
    updated_at = None if info.mtime_ns is None else info.mtime_ns // 1000
    return {"size_bytes": info.size if info.is_file else None, "updated_at": updated_at}


def _entries(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, fs.FileInfo | None]]:
    """Yield the entry names in a folder, with their metadata when it is cheap to get.

    Object stores return metadata with the listing. A mounted file system needs one stat call per entry, so names
    are streamed and metadata lookups beyond the per-task limit are deferred to other tasks.
    """
    if filesystem.type_name != "local":
        file_infos = filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        yield from ((info.base_name, info) for info in file_infos)
        return
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        for index, entry in enumerate(entries):
            yield entry.name, (
                filesystem.get_file_info(entry.path)
                if index < _FILES_PER_TASK
                else None
            )


def _walk(find: PathResolver, recursive: bool, start: dict) -> Iterator[dict]:
    """Walk breadth-first from a pending entry, up to the per-task folder limit. The root entry has an empty name."""
    filesystem, root = find(start["location"])
    start_info = filesystem.get_file_info(
        f"{root}/{start['folder']}{start['entry_name']}".rstrip("/") or "/"
    )
    queue = deque([(start["folder"], [(start["entry_name"], start_info)])])
    folder_budget = _SUBFOLDERS_PER_TASK
    while queue:
        folder, entries = queue.popleft()
        for name, info in entries:
            entry = {**start, "folder": folder, "entry_name": name}
            entry["is_folder"] = info is not None and info.type == fs.FileType.Directory
            should_descend = entry["is_folder"] and (recursive or not name)
            if info is None or should_descend and not folder_budget:
                yield {**entry, "is_pending": True}
                continue
            if name:
                yield {**entry, **_get_file_metadata(info), "is_pending": False}
            if should_descend:
                subfolder = f"{folder}{name}/" if name else ""
                queue.append((subfolder, _entries(filesystem, f"{root}/{subfolder}")))
                folder_budget -= 1


def _list_trees(roots_df: DataFrame, recursive: bool) -> tuple[DataFrame, Counter[str]]:
    """Expand each root into the entries under its ``location``; also return the ``files`` and ``bytes`` totals."""
    walk = partial(
        _walk, make_relative_resolver(roots_df.sparkSession, ANY_LOCATION), recursive
    )
    schema = f"{roots_df.schema.toDDL()}, {_ENTRY_SCHEMA}"
    workload = when(col("is_folder"), 1 / _SUBFOLDERS_PER_TASK).otherwise(
        1 / _FILES_PER_TASK
    )
    metrics = {
        "pending": count_if("is_pending"),
        "work": coalesce(F.sum(when(col("is_pending"), workload)), lit(0)),
        "files": count("size_bytes"),
        "bytes": coalesce(F.sum("size_bytes"), lit(0)),
    }
    completed_dfs, totals = [], Counter()
    pending_df = roots_df.selectExpr("*", "'' AS folder", "'' AS entry_name")
    while True:
        entries_df, counts = checkpoint(
            flat_map_rows(pending_df, walk, schema), **metrics
        )
        completed_dfs.append(entries_df.where("NOT is_pending").drop("is_pending"))
        totals.update(counts)
        if not counts["pending"]:
            return reduce(DataFrame.unionByName, completed_dfs), totals
        pending_df = _repartition_by_workload(
            entries_df.where("is_pending").select(*pending_df.columns),
            counts["pending"],
            counts["work"],
        )


def _list_tree(
    spark: SparkSession, location: str, recursive: bool
) -> tuple[DataFrame, Counter[str]]:
    filesystem, root = resolve_location(spark, location)
    if filesystem.get_file_info(root or "/").type != fs.FileType.Directory:
        raise ValueError(f"Not a directory: {location}")
    root_df = spark.range(1, numPartitions=1).select(lit(location).alias("location"))
    entries_df, totals = _list_trees(root_df, recursive)
    return entries_df.drop("location"), totals


def _select_files(entries_df: DataFrame) -> DataFrame:
    files_df = entries_df.where("size_bytes IS NOT NULL").withColumn(
        "folder", concat("folder", "entry_name")
    )
    return files_df.withColumnRenamed("folder", "file_path").drop(
        "entry_name", "is_folder"
    )


def _repartition_by_workload(
    df: DataFrame, n_rows: int, estimated_tasks: float
) -> DataFrame:
    """Repartition to the larger of ``estimated_tasks`` and the core count, capped at the number of rows."""
    n_tasks = max(
        math.ceil(estimated_tasks), df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(min(n_tasks, n_rows) or 1)


def _repartition_files(files_df: DataFrame, n_files: int, n_bytes: int) -> DataFrame:
    return _repartition_by_workload(
        files_df, n_files, n_files / _FILES_PER_TASK + n_bytes / _BYTES_PER_TASK
    )


def list_directory(
    spark: SparkSession, location: str, recursive: bool = True
) -> DataFrame:
    """List files and folders as ``(folder, entry_name, is_folder, size_bytes, updated_at)``.

    ``folder`` is the parent path relative to ``location`` with a trailing slash, or empty at the root. Each task
    walks a limited number of folders, and unvisited entries are redistributed across the tasks of the next job.
    The result is checkpointed, so it is a snapshot of the tree during this call. Raises ValueError if
    ``location`` is not a directory.
    """
    return _list_tree(spark, location, recursive)[0]


def list_files(spark: SparkSession, location: str, recursive: bool = True) -> DataFrame:
    """List the files under a directory as ``(file_path, size_bytes, updated_at)``, with relative paths.

    The result is partitioned for reading the files: by their count and total size, not by the size of the listing.
    """
    entries_df, totals = _list_tree(spark, location, recursive)
    return _repartition_files(
        _select_files(entries_df), totals["files"], totals["bytes"]
    )


def list_data_files(spark: SparkSession, location: str) -> DataFrame:
    """Like ``list_files``, but exclude the success markers and checksum files written alongside the data."""
    file_name = last_segment(col("file_path"))
    return list_files(spark, location).where(
        (file_name != SUCCESS_MARKER) & ~file_name.like(".%.crc")
    )


def list_locations(locations_df: DataFrame, **labels: Column) -> DataFrame:
    """List the files under each ``location`` in a DataFrame as ``(location, file_path, size_bytes, updated_at)``.

    Locations are treated literally, as in object stores. A location that is not a folder yields no files.
    ``labels`` are computed once per location, either from the location itself or as aggregates over its rows.
    They are added to its files as extra columns during the listing, which avoids a join.
    """
    valid_df = locations_df.where(has_normalised_segments(col("location")))
    partitioned_df = valid_df.repartition(
        task_count(locations_df.sparkSession), "location"
    )
    aggregates = [label.alias(name) for name, label in labels.items()]
    roots_df = (
        partitioned_df.groupBy("location").agg(*aggregates)
        if labels
        else partitioned_df.select("location").distinct()
    )
    return _select_files(_list_trees(roots_df, recursive=True)[0])


def describe_files(paths_df: DataFrame) -> DataFrame:
    """Look up metadata for each distinct ``file_path`` (a full path or URI), returning an ``ANY_LOCATION`` listing.

    Paths are treated literally, as in object stores. Size and modification time are null if a path is not a file.
    """
    resolve_path = make_relative_resolver(paths_df.sparkSession, ANY_LOCATION)

    def stat_file(row: dict) -> Iterator[dict]:
        filesystem, path = resolve_path(row["file_path"])
        info = filesystem.get_file_info(path) if row["is_plain"] else None
        yield {**row, **_get_file_metadata(info)} if info and info.is_file else row

    distinct_df = (
        paths_df.select("file_path")
        .dropna()
        .repartition(task_count(paths_df.sparkSession), "file_path")
        .distinct()
    )
    flagged_df = distinct_df.withColumn(
        "is_plain", has_normalised_segments(col("file_path"))
    )
    return checkpoint(
        flat_map_rows(
            flagged_df,
            stat_file,
            "file_path string, size_bytes bigint, updated_at timestamp_ntz",
        )
    )[0]


def split_files(listing_df: DataFrame, part_bytes: int | None) -> DataFrame:
    """Explode each listed file into one row per split (``part`` of ``n_parts``), and repartition the splits.

    If ``part_bytes`` is None, each file is a single split.
    """
    files_df = listing_df.withColumn(
        "n_parts", greatest(ceil(col("size_bytes") / lit(part_bytes)), lit(1))
    )
    n_splits, n_bytes = files_df.agg(F.sum("n_parts"), F.sum("size_bytes")).first()
    splits_df = files_df.withColumn("part", expr("explode(sequence(0, n_parts - 1))"))
    return _repartition_files(splits_df, n_splits or 0, n_bytes or 0)


def fetch_files(listing_df: DataFrame, location: str) -> DataFrame:
    """Read the listed files as landed files, ``(file_path, updated_at, file_bytes)``, ready for validation.

    Filter the listing first, as every file in it is fetched. A file deleted since it was listed gets null
    bytes. Any other error fails the task, so that Spark retries it rather than the file being marked invalid.
    """
    resolve_path = make_relative_resolver(listing_df.sparkSession, location)

    def fetch_file(row: dict) -> Iterator[dict]:
        filesystem, path = resolve_path(row["file_path"])
        if row["size_bytes"] is not None:
            with suppress(FileNotFoundError), filesystem.open_input_stream(
                path, compression=None
            ) as stream:
                row["file_bytes"] = stream.read()
        yield row

    files_df = listing_df.select("file_path", "size_bytes", "updated_at")
    return flat_map_rows(
        files_df,
        fetch_file,
        "file_path string, updated_at timestamp_ntz, file_bytes binary",
    )
