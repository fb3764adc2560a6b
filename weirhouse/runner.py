"""Run a project's flows in a given environment, from code or from the command line."""

import argparse
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from weirhouse.operators.flows import Flow, run_flows
from weirhouse.operators.run_reports import build_run_summary
from weirhouse.session import build_session
from weirhouse.settings import Settings, read_environments, get_environment_settings
from weirhouse.sources.run_log import RunLog

# A factory that takes an environment's settings and returns the project's flows in execution order.
DefineFlows = Callable[[Settings], Sequence[Flow]]

RUN_LOG_SETTING = "run_log_path"


def _get_run_settings(
    environment: str, environments: Mapping[str, Settings]
) -> Settings:
    settings = get_environment_settings(environment, environments)
    if RUN_LOG_SETTING not in settings:
        raise ValueError(f"The environment {environment!r} has no {RUN_LOG_SETTING}")
    return settings


def run_environment(
    spark: SparkSession,
    define_flows: DefineFlows,
    environments: Mapping[str, Settings],
    environment: str,
    entities: str | None = None,
) -> DataFrame:
    """Run the flows in the comma-separated ``entities`` (all by default) and return the run summary.

    Raises ValueError before any flow runs if the environment has no settings.
    """
    settings = _get_run_settings(environment, environments)
    run_log = RunLog(spark, settings[RUN_LOG_SETTING])
    return build_run_summary(
        run_flows(
            define_flows(settings),
            run_log,
            only=entities.split(",") if entities else None,
        )
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run flows, print one line of JSON for each, and return 1 if any of them failed."""
    parser = argparse.ArgumentParser(
        prog="weirhouse", description="Run the flows of a project."
    )
    parser.add_argument(
        "flows", help="the function that defines the flows, as package.module:function"
    )
    parser.add_argument(
        "--env", required=True, help="the section of the settings to use"
    )
    parser.add_argument(
        "--entity", help="comma-separated names of the flows to run; by default all"
    )
    parser.add_argument(
        "--settings",
        nargs="+",
        metavar="FILE",
        help="by default all *.toml in the working folder",
    )
    args = parser.parse_args(argv)
    try:
        environments = read_environments(args.settings or sorted(Path().glob("*.toml")))
        settings = _get_run_settings(args.env, environments)
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("weirhouse").setLevel(logging.INFO)
    spark = build_session(settings=settings.get("spark"))
    summary_df = run_environment(
        spark, resolve_name(args.flows), environments, args.env, args.entity
    )
    entries = summary_df.orderBy("finished_at", "entity").collect()
    for entry in entries:
        print(json.dumps(entry.asDict()))
    return int(any(entry.status != "ok" for entry in entries))
