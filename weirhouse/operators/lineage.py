"""Flow lineage: a flow depends on another if its ``raw_path`` is the other's ``trusted_path``."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from weirhouse.functions.errors import latest_run_failed
from weirhouse.operators.chains import fold_chains
from weirhouse.operators.groups import join_aggregate
from weirhouse.sources.workspace import checkpoint, store

# Repeat path compression only while it prunes one flow per this many unresolved, keeping the pass count logarithmic.
_LIVE_PER_DEAD_FLOW = 10
# Number of passes after which the improved routes are merged into one table.
_PASSES_PER_MATERIALIZATION = 8


def with_failure_flag(flows: DataFrame, run_log: DataFrame) -> DataFrame:
    """Add ``is_failing``, which is true if the flow's latest run failed and false if it succeeded or never ran."""
    latest_status = run_log.groupBy("entity").agg(
        latest_run_failed().alias("is_failing")
    )
    return flows.join(latest_status, "entity", "left").fillna(False, "is_failing")


def find_downstream_flows(flows: DataFrame, is_cause: Column) -> DataFrame:
    """Return the flows that satisfy ``is_cause`` and all their transitive dependents.

    ``distance`` is the number of hops from the nearest cause, and ``cause_entity`` is that cause (ties broken by name).

    A breadth-first search would need one job per hop of the longest chain. However, most folders have a single
    upstream folder, and path compression collapses such chains in a few joins. Each flow is then a known number of
    hops downstream of a cause, a dead end, or a junction (a folder with several upstream folders). Flows downstream
    of dead ends are pruned, which can turn the junctions they wrote to into simple links, and the chains are
    compressed again. Only the remaining junctions are searched.
    """
    own_cause = when(is_cause, col("entity")).alias("own_cause")
    traced, counts = _trace_flows(
        store(flows.select("entity", "raw_path", "trusted_path", own_cause))[0]
    )
    should_compress = counts["dead"] and counts["behind_junctions"]
    while should_compress:
        traced, counts = _trace_flows(traced.where(~_is_dead_end()))
        should_compress = (
            0 < counts["behind_junctions"] <= _LIVE_PER_DEAD_FLOW * counts["dead"]
        )
    resolved = traced.where(col("cause").isNotNull()).withColumn(
        "route", _route(col("steps"), col("cause"))
    )
    if counts["behind_junctions"]:
        unresolved = traced.where(col("junction").isNotNull())
        resolved = resolved.unionByName(
            _extend_routes(unresolved, _find_junction_routes(resolved, unresolved))
        )
    return resolved.select("entity", "route.*")


def _is_dead_end() -> Column:
    return col("cause").isNull() & col("junction").isNull()


def _trace_flows(flows: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Find each flow's upstream ``cause`` or ``junction`` (both null at a dead end) and its distance in ``steps``."""
    upstream = _trace_folders(flows).select(col("node").alias("raw_path"), "value")
    is_cause = col("own_cause").isNotNull()
    traced = flows.join(upstream, "raw_path", "left").select(
        "entity",
        "raw_path",
        "trusted_path",
        "own_cause",
        when(is_cause, 0).otherwise(col("value.steps") + 1).alias("steps"),
        coalesce("own_cause", "value.cause").alias("cause"),
        when(~is_cause, col("value.junction")).alias("junction"),
    )
    return store(
        traced, behind_junctions=count("junction"), dead=count_if(_is_dead_end())
    )


def _route(distance: Column, cause: Column) -> Column:
    """Build a route struct that sorts by distance, then cause, so the minimum is the best route."""
    return struct(distance.alias("distance"), cause.alias("cause_entity"))


def _trace_folders(flows: DataFrame) -> DataFrame:
    """Trace each output folder upstream to the first that is written by a cause, is a junction or has no input."""
    folders = (
        flows.where(col("trusted_path").isNotNull())
        .groupBy(col("trusted_path").alias("node"))
        .agg(
            F.min("own_cause").alias("cause"),
            F.min("raw_path").alias("feed"),
            F.max("raw_path").alias("other_feed"),
        )
    )
    has_no_cause = col("cause").isNull()
    has_single_input = col("feed") == col("other_feed")
    junction = when(has_no_cause & ~has_single_input, col("node"))
    links = folders.select(
        "node",
        when(has_no_cause & has_single_input, col("feed")).alias("next"),
        struct(lit(0).alias("steps"), "cause", junction.alias("junction")).alias(
            "value"
        ),
    )
    return fold_chains(
        links,
        lambda current, upstream: upstream.withField(
            "steps", current["steps"] + 1 + upstream["steps"]
        ),
    )


def _extend_routes(unresolved: DataFrame, routes: DataFrame) -> DataFrame:
    """Extend each junction's route to the flows downstream of it."""
    extended_route = _route(
        col("route.distance") + col("steps"), col("route.cause_entity")
    )
    return unresolved.join(routes.select("junction", "route"), "junction").withColumn(
        "route", extended_route
    )


def _find_junction_routes(resolved: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Find the shortest route to each junction by relaxing edges until convergence (Bellman-Ford)."""
    junctions = unresolved.select(col("junction").alias("trusted_path")).distinct()

    def get_candidate_routes(upstream_flows: DataFrame) -> DataFrame:
        return upstream_flows.select(
            col("trusted_path").alias("junction"), "route", lit(True).alias("is_new")
        )

    junction_edges, _ = checkpoint(
        join_aggregate(unresolved, junctions, ["trusted_path"], "left_semi")
    )
    candidates = get_candidate_routes(
        join_aggregate(resolved, junctions, ["trusted_path"], "left_semi")
    )
    known_routes = []
    while True:
        all_routes = reduce(
            DataFrame.unionByName,
            (df.withColumn("is_new", lit(False)) for df in known_routes),
            candidates,
        )
        best_routes = all_routes.groupBy("junction").agg(
            F.min(struct("route", "is_new")).alias("best")
        )
        improved_routes, counts = store(
            best_routes.where("best.is_new").select("junction", "best.route")
        )
        known_routes.append(improved_routes)
        if not counts["rows"]:
            return _select_shortest_routes(known_routes)
        if len(known_routes) > _PASSES_PER_MATERIALIZATION:
            known_routes = [store(_select_shortest_routes(known_routes))[0]]
        candidates = get_candidate_routes(
            _extend_routes(junction_edges, improved_routes)
        )


def _select_shortest_routes(route_dfs: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, route_dfs)
        .groupBy("junction")
        .agg(F.min("route").alias("route"))
    )
