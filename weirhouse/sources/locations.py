"""Resolve paths and URIs to pyarrow file systems, so that tasks can list and open files directly.

As in Spark, a path without a scheme refers to the cluster's default file system, and URIs are not percent-decoded.
"""

import posixpath
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

from weirhouse.sources.storage import hadoop_location

# Sentinel used instead of a base folder when files are identified by full paths or URIs, under any root.
ANY_LOCATION = "*"

# A file system and a path within it, without a trailing slash.
ResolvedPath = tuple[fs.FileSystem, str]
PathResolver = Callable[[str], ResolvedPath]

_URI_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*):(?=/)(?://([^/]*))?(.*)", re.DOTALL
)
_filesystems: dict[str, fs.FileSystem] = {}


@contextmanager
def mounted(scheme: str, filesystem: fs.FileSystem) -> Iterator[None]:
    """Resolve ``scheme://bucket/key`` to ``bucket/key`` on ``filesystem`` for plans built within this context.

    Use this for stores that need custom settings, such as credentials, or whose URIs pyarrow does not support.
    """
    if scheme in _filesystems:
        raise ValueError(f"The scheme {scheme} is already mounted")
    _filesystems[scheme] = filesystem
    try:
        yield
    finally:
        del _filesystems[scheme]


def resolve_location(spark: SparkSession, location: str) -> ResolvedPath:
    """Resolve a path or URI to a file system and a path within it."""
    return _make_resolver(spark)(location)


def make_relative_resolver(spark: SparkSession, location: str) -> PathResolver:
    """Return a function for tasks to resolve paths relative to ``location``, which may be ``ANY_LOCATION``."""
    if location == ANY_LOCATION:
        return _make_resolver(spark)
    filesystem, root = resolve_location(spark, location)
    return lambda path: (filesystem, f"{root}/{path}")


def _make_resolver(spark: SparkSession) -> PathResolver:
    hadoop_fs, current_path = hadoop_location(spark, ".")
    *default_store, working_dir = _URI_PATTERN.fullmatch(
        hadoop_fs.makeQualified(current_path).toString()
    ).groups("")
    mounts, filesystem_cache = dict(_filesystems), {}

    def resolve_path(location: str) -> ResolvedPath:
        match = _URI_PATTERN.fullmatch(location)
        scheme, authority, path = (
            match.groups("")
            if match
            else (*default_store, posixpath.join(working_dir, location))
        )
        if scheme in mounts:
            return mounts[scheme], (authority + path).rstrip("/")
        store_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        if store_uri not in filesystem_cache:
            filesystem_cache[store_uri] = fs.FileSystem.from_uri(store_uri)
        filesystem, root = filesystem_cache[store_uri]
        return filesystem, (root.rstrip("/") + path).rstrip("/")

    return resolve_path
