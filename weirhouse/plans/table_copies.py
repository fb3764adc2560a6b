"""Flows, selectable by name, that each copy one lake table to its own trusted folder."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, when

from weirhouse.operators.flows import Flow
from weirhouse.operators.loads import write_to
from weirhouse.plans.job import Job
from weirhouse.runner import run_environment
from weirhouse.settings import Settings, get_environment_settings
from weirhouse.sources.storage import read_folder
from weirhouse.sources.tables import SCHEMAS, read_table, stream_table
from weirhouse.streaming.loads import append_stream

STREAMED_TABLES = ("messages",)
BATCH_TABLES = ("table_rows", "trusted_messages", "object_listing")

# Selects messages and table_rows: names are case-sensitive, duplicates run once, and unknown names are ignored.
DEFAULT_SELECTION = "table_rows,messages,Object_listing,table_rows,refunds"


def copy_flows(settings: Settings) -> list[Flow]:
    """Build the table copy flows from the ``raw_path``, ``trusted_path`` and ``checkpoint_path`` settings."""
    raw_path = settings["raw_path"]
    trusted_path = settings["trusted_path"]
    checkpoint_path = settings["checkpoint_path"]

    def build_streaming_flow(name: str) -> Flow:
        load = append_stream(f"{trusted_path}/{name}", f"{checkpoint_path}/{name}")
        return Flow(
            name, partial(stream_table, data_dir=raw_path, name=name), load=load
        )

    def build_batch_flow(name: str) -> Flow:
        return Flow(
            name,
            partial(read_table, data_dir=raw_path, name=name),
            load=write_to(f"{trusted_path}/{name}"),
        )

    return [
        *map(build_streaming_flow, STREAMED_TABLES),
        *map(build_batch_flow, BATCH_TABLES),
    ]


def run_selected_flows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    entities: str | None = DEFAULT_SELECTION,
    environment: str = "development",
    environments: Mapping[str, Settings] | None = None,
) -> DataFrame:
    """Run the copy flows in the comma-separated ``entities`` (all if empty or None) and return each flow's status.

    ``num_rows`` is the total row count of the target folder after the run, including rows from earlier runs.
    ``environments`` defaults to a single ``development`` environment that copies from ``data_dir`` to ``output_dir``.
    """
    if environments is None:
        job = Job(spark, data_dir, output_dir)
        output_paths = {"trusted_path": job.trusted, "checkpoint_path": job.checkpoint}
        environments = {
            "development": {
                "raw_path": data_dir,
                "run_log_path": job.log.path,
                **output_paths,
            }
        }
    summary_df = run_environment(spark, copy_flows, environments, environment, entities)
    trusted_path = get_environment_settings(environment, environments)["trusted_path"]

    def count_rows_if_copied(name: str) -> Column:
        n_rows = (
            read_folder(spark, f"{trusted_path}/{name}", SCHEMAS[name])
            .agg(count("*"))
            .scalar()
        )
        return when((col("entity") == name) & (col("status") == "ok"), n_rows)

    num_rows = coalesce(*map(count_rows_if_copied, (*STREAMED_TABLES, *BATCH_TABLES)))
    return summary_df.select(
        "entity", "status", "is_stream", num_rows.alias("num_rows"), "duration_s"
    )
