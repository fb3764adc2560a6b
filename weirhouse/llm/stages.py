"""Run pipeline stages over a corpus, resuming an interrupted run after its last completed stage.

Each stage attempt writes to a new directory, then commits a manifest pointing to it once the write is complete.
Nothing is overwritten or renamed, and partial output from a failed attempt is never read.
"""

import hashlib
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from weirhouse.functions.times import utc_now
from weirhouse.llm.tables import read_corpus
from weirhouse.sources.storage import (
    exists,
    read_folder,
    read_record,
    write_folder,
    write_record,
)
from weirhouse.sources.tables import table_path
from weirhouse.sources.workspace import new_scratch_path, scratch

# A stage takes the previous stage's output documents and the corpus directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_MANIFEST_SCHEMA = "stage string, input string, output string, n_rows bigint, duration_s double, finished_at timestamp_ntz"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the named stages on the documents in ``data_dir``, write each result as Parquet and return the last one.

    Results go under ``output_dir`` (by default a new shared directory), and a stage's temporary tables are deleted as
    soon as it ends. A stage already completed there for the same input path is skipped. Only names and paths are
    compared, so use a new ``output_dir`` after changing a stage or the tables in ``data_dir``.
    """
    root = (output_dir or new_scratch_path(spark, "corpus")).rstrip("/")
    docs = read_corpus(spark, data_dir, "documents")
    docs_path = table_path(data_dir, "documents")
    for name, stage in stages:
        manifest_path = f"{_stage_records_path(root)}/{hashlib.sha256(f'{name} {docs_path}'.encode()).hexdigest()}.parquet"
        if not exists(spark, manifest_path):
            manifest = {
                "stage": name,
                "input": docs_path,
                "output": f"{root}/{name}-{uuid.uuid4().hex}",
            }
            start_time = time.monotonic()
            with scratch(spark):
                metrics = write_folder(
                    stage(spark, docs, data_dir), manifest["output"], mode="error"
                )
            manifest |= {
                "n_rows": metrics["rows"],
                "duration_s": time.monotonic() - start_time,
                "finished_at": utc_now(),
            }
            write_record(
                spark, manifest_path, _MANIFEST_SCHEMA, manifest, replace=False
            )
        docs_path = read_record(spark, manifest_path)["output"]
        docs = spark.read.parquet(docs_path)
    return docs


def finished_stages(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return ``(stage, input, output, n_rows, duration_s, finished_at)`` for each stage completed in ``output_dir``."""
    return read_folder(
        spark, _stage_records_path(output_dir.rstrip("/")), _MANIFEST_SCHEMA
    )


def _stage_records_path(root: str) -> str:
    return f"{root}/finished"
