"""Quarantine storage for invalid files, so they can be inspected and excluded from later loads."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length

from weirhouse.functions.times import timestamp_ntz_literal, utc_now
from weirhouse.sources.landed import exclude_files
from weirhouse.sources.storage import exists, read_folder, write_folder

_SCHEMA = """file_path string, updated_at timestamp_ntz, reason string, checked_at timestamp_ntz, size_bytes bigint,
    file_bytes binary, file_format string"""

# A file redelivered to the same path has a new modification time, so it is validated again.
_FILE_KEY = ["file_path", "updated_at"]


@dataclass(frozen=True)
class Quarantine:
    """A Parquet table at ``path`` that stores each quarantined file's content alongside its manifest entry.

    With a single table, content and manifest are committed together, files with the same name cannot overwrite each
    other, and millions of small files are compacted into far fewer large ones. Source files are never modified.
    Files validated in place get only a manifest entry; use ``moves.move_files`` to relocate them.
    """

    spark: SparkSession
    path: str

    def files(self) -> DataFrame:
        """Return the quarantined files as landed files, with ``file_format``, ``reason`` and ``checked_at``."""
        return read_folder(self.spark, self.path, _SCHEMA)

    def manifest(self) -> DataFrame:
        """Return the metadata and rejection reason of each quarantined file, without reading its content."""
        return self.files().drop("file_bytes")

    def is_used(self, file_format: str) -> bool:
        """Return whether this quarantine has ever been written to for ``file_format``."""
        return exists(self.spark, self._folder(file_format))

    def leave_out(self, files_df: DataFrame, file_format: str) -> DataFrame:
        """Exclude quarantined files from validation results, or from a listing before its files are fetched."""
        return (
            exclude_files(files_df, self._entries(file_format))
            if self.is_used(file_format)
            else files_df
        )

    def among(self, listing_df: DataFrame, file_format: str) -> DataFrame:
        """Filter a listing to the files that are quarantined."""
        return listing_df.join(self._entries(file_format), _FILE_KEY, "left_semi")

    def keep(self, validation_df: DataFrame, file_format: str) -> dict[str, int]:
        """Quarantine the files whose validation ``message`` is not null. Call ``leave_out`` first to avoid duplicates.

        Returns the ``filesChecked`` and ``filesRejected`` counts.
        """
        content_columns = ["size_bytes"]
        if "file_bytes" in validation_df.columns:
            content_columns = [
                length("file_bytes").cast("bigint").alias("size_bytes"),
                "file_bytes",
            ]
        audit_columns = [
            col("message").alias("reason"),
            timestamp_ntz_literal(utc_now()).alias("checked_at"),
        ]
        # Use a new folder per validation run, so partial output from a crashed run is never committed by the next.
        folder = f"{self._folder(file_format)}/check=c{uuid.uuid4().hex}"
        write_metrics = write_folder(
            validation_df.select(*_FILE_KEY, *audit_columns, *content_columns),
            folder,
            mode="error",
            measures={"checked": count("file_path")},
            keep=col("reason").isNotNull(),
        )
        return {
            "filesChecked": write_metrics["checked"],
            "filesRejected": write_metrics["rows"],
        }

    def _entries(self, file_format: str) -> DataFrame:
        return self.manifest().where(col("file_format") == file_format)

    def _folder(self, file_format: str) -> str:
        return f"{self.path}/file_format={file_format}"
