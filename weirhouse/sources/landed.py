"""Interfaces and helpers shared by all landed file formats.

Landed files are a DataFrame of ``(file_path, updated_at, file_bytes)``, with null bytes for files that could not be
fetched. ``directories.fetch_files`` builds one from a directory. Files too large to fit in a row are read in
place: a format with a ``location`` takes their listing, ``(file_path, size_bytes, updated_at)``, instead.
"""

from collections.abc import Sequence
from typing import ClassVar, NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from weirhouse import session

# Record lineage columns. line_no is 1-based: the line number for text files, or the row number for other formats.
# It is null when a file is split across tasks.
ORIGIN = (
    StructType()
    .add("file_path", "string")
    .add("file_updated_at", "timestamp_ntz")
    .add("line_no", "long")
)


class ValidationResult(NamedTuple):
    """The result of one validation pass over landed files. It is materialized, so using it does not re-read them.

    ``verdicts`` has one row per file with ``file_path``, ``updated_at``, ``message`` and either ``size_bytes`` or,
    if invalid, ``file_bytes``. ``records`` holds the records from valid files, with the ``ORIGIN`` columns first.
    """

    verdicts: DataFrame
    records: DataFrame


class FileFormat(Protocol):
    """Validates and reads landed files. ``name`` is also the required file extension."""

    name: ClassVar[str]
    schema: StructType
    location: str | None

    def check(self, files_df: DataFrame) -> DataFrame:
        """Validate each file, adding an error ``message`` (null if valid) and ``n_records``."""

    def read_valid(self, files_df: DataFrame) -> DataFrame:
        """Return records from the valid files only, with the ``ORIGIN`` columns first."""

    def sift(self, files_df: DataFrame) -> ValidationResult:
        """Combine ``check`` and ``read_valid`` in a single pass."""


def loaded_schema(
    file_format: FileFormat, origin: Sequence[str] = ("file_path",)
) -> StructType:
    """Return the schema of loaded records: the given ``ORIGIN`` columns followed by the format's schema."""
    return StructType([*(ORIGIN[name] for name in origin), *file_format.schema])


def exclude_files(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join a DataFrame of files or records against the files in ``excluded_df``.

    The join key is the path and modification time, so a file redelivered to the same path counts as a new file.
    The keys are measured and broadcast if they are small enough.
    """
    keys_df = excluded_df.select(
        col("file_path").alias("_path"), col("updated_at").alias("_time")
    )
    n_bytes = keys_df.agg(session.estimate_broadcast_size(keys_df.columns)).first()[0]
    if not n_bytes:
        return df
    updated_at = col(
        "file_updated_at" if "file_updated_at" in df.columns else "updated_at"
    )
    join_condition = (col("file_path") == col("_path")) & updated_at.eqNullSafe(
        col("_time")
    )
    return df.join(
        broadcast(keys_df) if n_bytes <= session.BROADCAST_BYTES else keys_df,
        join_condition,
        "left_anti",
    )
