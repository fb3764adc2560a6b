"""Column expressions for file paths and storage URIs. Comparisons are case-sensitive and do not trim whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    substring_index,
    transform,
    when,
)

SUCCESS_MARKER = "_SUCCESS"
URI_SCHEME = "gs://"
# A storage URI consists of the scheme, a bucket and a non-empty key.
URI_PATTERN = r"(?s)\Ags://([a-z0-9_\-.]+)/(.+)"


def is_marker(path: Column) -> Column:
    """Return whether a path is a folder placeholder or a folder's ``_SUCCESS`` marker rather than a data file."""
    return path.endswith("/") | path.endswith(f"/{SUCCESS_MARKER}")


def has_extension(path: Column, extension: Column | str) -> Column:
    """Return whether a path ends with a dot followed by ``extension``, which can be a column or a literal."""
    return path.endswith(concat(lit("."), lit(extension)))


def has_normalised_segments(path: Column) -> Column:
    """Return whether a path or URI is portable across file systems, with no empty, ``.`` or ``..`` segments."""
    relative_path = regexp_replace(
        path, r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:(?=/)(?://)?)?/?", ""
    )
    return ~relative_path.rlike(r"(?:\A|/)\.{0,2}(?:/|\z)|\x00")


def last_segment(path: Column) -> Column:
    """Return the substring after the last slash, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the path up to and including its last slash; the root is the empty string."""
    return left(path, length(path) - length(last_segment(path)))


def folder_depth(path: Column) -> Column:
    """Return the number of slashes in a path."""
    return octet_length(path) - octet_length(replace(path, lit("/")))


def ancestor_folders(path: Column) -> Column:
    """Return the root and every path prefix that ends with a slash, shortest first."""
    return transform(
        sequence(lit(0), folder_depth(path)),
        lambda depth: when(depth == 0, "").otherwise(
            concat(call_function("substring_index", path, lit("/"), depth), lit("/"))
        ),
    )


def object_uri(bucket: Column, name: Column) -> Column:
    """Build a storage URI from a bucket and an object name."""
    return concat(lit(URI_SCHEME), bucket, lit("/"), name)


def is_storage_uri(uri: Column) -> Column:
    """Return whether a string is a valid storage URI; false for null."""
    return uri.isNotNull() & uri.rlike(URI_PATTERN)


def uri_bucket(uri: Column) -> Column:
    """Return the bucket of a storage URI, or null if the URI is invalid."""
    return when(is_storage_uri(uri), regexp_extract(uri, URI_PATTERN, 1))


def uri_key(uri: Column) -> Column:
    """Return the object key of a storage URI, or null if the URI is invalid."""
    return when(is_storage_uri(uri), regexp_extract(uri, URI_PATTERN, 2))
