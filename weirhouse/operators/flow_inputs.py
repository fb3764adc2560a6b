"""Match the configured flow paths to the objects in a storage listing.

Spark cannot hash-join on a "name starts with prefix" condition. Each object is therefore exploded into its ancestor
prefixes, only at the depths that flows read from, which turns the prefix match into an equi-join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    datediff,
    every,
    explode,
    expr,
    lit,
    rtrim,
    when,
)

from weirhouse.functions import paths
from weirhouse.functions.errors import INVALID_SOURCE, has_failed
from weirhouse.operators.groups import join_aggregate, with_group_totals
from weirhouse.operators.listings import (
    get_current_objects,
    get_data_objects,
    object_uri,
    compute_usage_by_parent,
)
from weirhouse.operators.timelines import Timeline, next_non_null, sum_after
from weirhouse.sources.directories import list_locations
from weirhouse.sources.workspace import checkpoint

DEFAULT_DAYS_BACK = 5
PATH_ROLES = ("raw", "trusted", "error")

_INPUT_KEY = ["bucket_name", "prefix"]


def _with_input_location(flows: DataFrame) -> DataFrame:
    """Add each flow's input bucket and prefix; both are null if its ``raw_path`` is invalid."""
    raw_path = col("raw_path")
    return flows.withColumns(
        {"bucket_name": paths.uri_bucket(raw_path), "prefix": paths.uri_key(raw_path)}
    )


def _invalid_source_message() -> Column:
    return concat_ws("", lit(INVALID_SOURCE), "raw_path")


def _get_readable_flows(flows: DataFrame) -> DataFrame:
    return _with_input_location(flows.where(paths.is_storage_uri(col("raw_path"))))


def _explode_input_prefixes(objects: DataFrame, flows: DataFrame) -> DataFrame:
    """Explode each object into one row per ``prefix`` of its name that could be a flow's input folder."""
    # The number of distinct depths is bounded by the longest path, so the collected set stays small.
    depths = (
        _get_readable_flows(flows)
        .agg(collect_set(paths.folder_depth(col("prefix")) + 1))
        .scalar()
    )
    return (
        objects.withColumn("_depths", depths)
        .withColumn("_depth", explode("_depths"))
        .withColumn("prefix", expr("substring_index(object_name, '/', _depth)"))
        .where(col("prefix") != col("object_name"))
        .drop("_depths", "_depth")
    )


def join_flow_objects(flows: DataFrame, objects: DataFrame) -> DataFrame:
    """Join each flow that has a valid ``raw_path`` to the objects under that path, at any depth."""
    return _explode_input_prefixes(objects, flows).join(
        _get_readable_flows(flows), _INPUT_KEY
    )


def parse_flow_paths(flows: DataFrame) -> DataFrame:
    """Return one row per flow and configured path, with a storage URI validity flag and the URI components."""
    paths_by_role = flows.select(
        "entity", *(col(f"{role}_path").alias(role) for role in PATH_ROLES)
    )
    path = col("path")
    return paths_by_role.unpivot(
        "entity", list(PATH_ROLES), "path_role", "path"
    ).select(
        "entity",
        "path_role",
        paths.is_storage_uri(path).alias("is_valid"),
        paths.uri_bucket(path).alias("bucket_name"),
        paths.uri_key(path).alias("object_key"),
        when(paths.is_storage_uri(path), paths.last_segment(path)).alias(
            "last_segment"
        ),
    )


def compute_input_sizes(flows: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the total size of the objects under each flow's input folder, or an error if its path is invalid."""
    sizes = (
        _explode_input_prefixes(get_current_objects(listing), flows)
        .groupBy(*_INPUT_KEY)
        .agg(
            count("*").alias("n_objects"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("updated_at").alias("newest_at"),
        )
    )
    is_valid = col("prefix").isNotNull()
    return join_aggregate(
        _with_input_location(flows), sizes, _INPUT_KEY, "left"
    ).select(
        "entity",
        when(~is_valid, _invalid_source_message()).alias("error"),
        *(
            when(is_valid, coalesce(name, lit(0))).alias(name)
            for name in ("n_objects", "total_bytes")
        ),
        "newest_at",
    )


def list_stored_inputs(flows: DataFrame) -> DataFrame:
    """List the objects under each valid ``raw_path`` directly from storage, once per distinct path.

    Objects in a folder read by a single flow are tagged with its entity during the listing. Only objects in shared
    folders are shuffled, for the join with their flows.
    """
    flow_locations = _get_readable_flows(flows).select(
        "entity", col("raw_path").alias("location")
    )
    location = col("location")
    single_entity = when(count("*") == 1, F.min("entity"))
    listing = list_locations(
        flow_locations,
        entity=single_entity,
        bucket_name=paths.uri_bucket(location),
        prefix=paths.uri_key(location),
    )
    shared_objects = (
        listing.where("entity IS NULL").drop("entity").join(flow_locations, "location")
    )
    flow_objects = listing.where("entity IS NOT NULL").unionByName(shared_objects)
    object_name = concat_ws("/", "prefix", "file_path").alias("object_name")
    return flow_objects.select(
        "entity", "bucket_name", object_name, "size_bytes", "updated_at"
    )


def find_unreadable_flows(flows: DataFrame) -> DataFrame:
    """Return the flows whose ``raw_path`` is not a storage URI, with an ``error`` message."""
    return flows.where(~paths.is_storage_uri(col("raw_path"))).select(
        "entity", _invalid_source_message().alias("error")
    )


def find_orphaned_folders(flows: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the folders that contain data but are not under any flow's input, output or error folder."""
    folder_key = ["bucket_name", "parent"]
    # Input prefixes are matched verbatim, while trailing slashes are ignored for output and error folders.
    prefix = when(col("path_role") == "raw", col("object_key")).otherwise(
        rtrim("object_key", lit("/"))
    )
    flow_folders = (
        parse_flow_paths(flows)
        .where("is_valid")
        .select("bucket_name", concat(prefix, lit("/")).alias("enclosing"))
    )
    folders, _ = checkpoint(compute_usage_by_parent(listing))
    ancestors = folders.select(
        *folder_key, explode(paths.ancestor_folders(col("parent"))).alias("enclosing")
    )
    matched_folders = join_aggregate(
        ancestors, flow_folders.distinct(), ["bucket_name", "enclosing"], "left_semi"
    )
    return folders.join(matched_folders, folder_key, "left_anti").select(
        "bucket_name",
        col("parent").alias("folder"),
        "n_objects",
        "total_bytes",
        "newest_at",
    )


def select_inputs(flows: DataFrame, listing: DataFrame, today: date) -> DataFrame:
    """Return the data objects within each flow's lookback window, flagging those with the wrong extension."""
    age_days = datediff(lit(today), col("updated_at").cast("date"))
    wrong_extension = ~paths.has_extension(col("object_name"), col("file_format"))
    return (
        join_flow_objects(flows, get_data_objects(listing))
        .where(age_days <= coalesce("days_back", lit(DEFAULT_DAYS_BACK)))
        .select(
            "entity",
            "bucket_name",
            "object_name",
            "size_bytes",
            wrong_extension.alias("wrong_extension"),
        )
    )


def plan_moves(flows: DataFrame, listing: DataFrame) -> DataFrame:
    """Plan moves of objects with the wrong extension to each flow's ``error_path``, keeping only their base names.

    ``n_sharing`` counts the distinct objects with the same destination URI; above 1, the moves would collide.
    """
    object_name = col("object_name")
    error_path = col("error_path")
    destination = concat(
        rtrim(error_path, lit("/")), lit("/"), paths.last_segment(object_name)
    )
    moves, _ = checkpoint(
        join_flow_objects(
            flows.where(paths.is_storage_uri(error_path)), get_data_objects(listing)
        )
        .where(~paths.has_extension(object_name, col("file_format")))
        .select(
            "entity",
            object_uri().alias("source_uri"),
            destination.alias("destination_uri"),
        )
    )
    aggregates = {"n_sharing": count_distinct("source_uri")}
    return with_group_totals(
        moves, ["destination_uri"], aggregates, spread_by=["entity", "source_uri"]
    )


def compute_backlog(
    flows: DataFrame, listing: DataFrame, run_log: DataFrame
) -> DataFrame:
    """Summarize the data objects that arrived after each flow's last successful run, omitting flows with none.

    Any number of flows may read one folder, so flows are not joined to objects. Both are unioned into a timeline per
    folder, where a flow's backlog is every arrival after its last success. Objects pending for all of a folder's
    flows are pre-aggregated, and those pending for none are filtered out.
    """
    last_successes = (
        run_log.where(~has_failed(col("errors")))
        .groupBy("entity")
        .agg(F.max("finished_at").alias("at"))
    )
    flow_cutoffs = (
        _get_readable_flows(flows)
        .join(last_successes, "entity", "left")
        .select(*_INPUT_KEY, "entity", "at")
    )

    event_time = col("at")
    updated_at = col("updated_at")
    cutoff_ranges = flow_cutoffs.groupBy(*_INPUT_KEY).agg(
        when(every(event_time.isNotNull()), F.min(event_time)).alias("earliest"),
        F.max(event_time).alias("latest"),
    )
    arrivals = (
        join_aggregate(
            _explode_input_prefixes(get_data_objects(listing), flows),
            cutoff_ranges,
            _INPUT_KEY,
        )
        .where(col("earliest").isNull() | (updated_at > col("earliest")))
        .groupBy(
            *_INPUT_KEY, when(updated_at <= col("latest"), updated_at).alias("moment")
        )
        .agg(
            F.min(updated_at).alias("at"),
            count("*").alias("n_objects"),
            F.sum("size_bytes").alias("n_bytes"),
        )
        .drop("moment")
    )
    events, _ = checkpoint(arrivals.unionByName(flow_cutoffs, allowMissingColumns=True))

    # Arrivals have a null entity, so they sort before a run that finished at the same timestamp.
    timeline = Timeline.of(events, _INPUT_KEY, ["at", "entity"]).scan(
        n_pending=sum_after(col("n_objects")),
        pending_bytes=sum_after(col("n_bytes")),
        oldest_pending_at=next_non_null(when(col("entity").isNull(), event_time)),
    )
    backlog = timeline.rows().where(col("entity").isNotNull() & (col("n_pending") > 0))
    return backlog.select(
        "entity",
        event_time.alias("last_success_at"),
        "n_pending",
        "pending_bytes",
        "oldest_pending_at",
    )
