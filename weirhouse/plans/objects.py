"""Jobs that analyze the object store listing and the flows' configured paths."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weirhouse.operators import flow_inputs, listings
from weirhouse.operators.loads import format_rejection_report
from weirhouse.plans.defaults import DAYS_BACK, TODAY
from weirhouse.plans.job import Job
from weirhouse.sources.run_log import Outcome
from weirhouse.sources.storage import write_folder
from weirhouse.sources.tables import read_table, read_tables


def recent_objects(
    spark: SparkSession, data_dir: str, today: date = TODAY, days_back: int = DAYS_BACK
) -> DataFrame:
    """Return a daily run's input: objects modified within the lookback window, excluding folder and success markers."""
    return listings.get_recent_objects(
        read_table(spark, data_dir, "object_listing"), today, days_back
    )


def folder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage usage under each folder: object count, total bytes and latest modification time."""
    return listings.compute_usage_by_folder(
        read_table(spark, data_dir, "object_listing")
    )


def unmarked_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return folders with a missing or stale ``_SUCCESS`` marker, which may be incomplete and are unsafe to load."""
    return listings.find_incomplete_folders(
        read_table(spark, data_dir, "object_listing")
    )


def redelivered_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return objects that duplicate an earlier object under another name and would load the same data twice."""
    return listings.find_duplicate_objects(
        read_table(spark, data_dir, "object_listing")
    )


def storage_uri_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each flow's raw, trusted and error paths, and parse the valid ones into bucket, key and last segment."""
    return flow_inputs.parse_flow_paths(read_table(spark, data_dir, "flows"))


def prefix_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object count and total size of each flow's input folder, or an error if its path is invalid."""
    return flow_inputs.compute_input_sizes(
        *read_tables(spark, data_dir, "flows", "object_listing")
    )


def scan_flow_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each flow's input folder directly from the object store, then write and return the listing.

    Missing folders count as empty. Flows with invalid paths are written to the error folder and noted in the run log.
    """
    job = Job(spark, data_dir, output_dir)

    def scan_inputs(flows_df: DataFrame) -> Outcome:
        n_objects = write_folder(flow_inputs.list_stored_inputs(flows_df), job.report)[
            "rows"
        ]
        n_invalid = write_folder(
            flow_inputs.find_unreadable_flows(flows_df), job.errors
        )["rows"]
        return Outcome(
            {"rowsWritten": n_objects},
            format_rejection_report(
                n_invalid, "flows with an invalid path", job.errors
            ),
        )

    job.run("flows", [], scan_inputs)
    schema = "entity string, bucket_name string, object_name string, size_bytes bigint, updated_at timestamp_ntz"
    return job.read(job.report, schema)


def unclaimed_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned folders that no flow reads or writes, such as misrouted deliveries or leftover data."""
    return flow_inputs.find_orphaned_folders(
        *read_tables(spark, data_dir, "flows", "object_listing")
    )


def flow_input_selection(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the objects that each flow has to process today, flagging those with the wrong extension."""
    return flow_inputs.select_inputs(
        *read_tables(spark, data_dir, "flows", "object_listing"), today
    )


def quarantine_move_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantine destinations and path collisions for objects with the wrong extension, without moving them."""
    return flow_inputs.plan_moves(
        *read_tables(spark, data_dir, "flows", "object_listing")
    )


def pending_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's backlog: the count, size and age of inputs that arrived after its last successful run."""
    return flow_inputs.compute_backlog(
        *read_tables(spark, data_dir, "flows", "object_listing", "run_log")
    )
