"""Run batch and streaming ETL flows and record each one in the run log."""

import json
import logging
import time
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weirhouse.functions.errors import NO_ERRORS, STAGE_MESSAGES
from weirhouse.sources.run_log import Outcome, RunLog, new_run_id
from weirhouse.streaming.queries import await_completion

logger = logging.getLogger(__name__)

Extract = Callable[[SparkSession], DataFrame]
Transform = Callable[[DataFrame], DataFrame]
# A load writes the DataFrame and may return an Outcome. A streaming load may return a writer or a query instead.
Load = Callable[[DataFrame], Outcome | DataStreamWriter | StreamingQuery | None]


@dataclass(frozen=True)
class Flow:
    """The ETL stages for one entity. The flow is streaming if ``extract`` returns a streaming DataFrame.

    ``labels`` are added to its run log entry whether the run succeeds or fails.
    """

    entity: str
    extract: Extract | None = None
    transforms: Sequence[Transform] = ()
    load: Load | None = None
    labels: Mapping[str, str] = field(default_factory=dict)


class FlowError(Exception):
    """A flow failure at ``source``. Its string form is JSON, with the chained causes nested inside."""

    def __init__(self, message: str, source: str) -> None:
        super().__init__(message, source)
        self.message, self.source = message, source

    def describe(self) -> dict:
        """Return the error in the format stored in the run log."""
        cause = self.__cause__
        return {
            "message": f"Error at '{self.source}': {self.message}",
            "source": self.source,
            "original_error": (
                cause.describe() if isinstance(cause, FlowError) else str(cause)
            ),
        }

    def __str__(self) -> str:
        return json.dumps(self.describe())


def run_flow(flow: Flow, run_log: RunLog, run_id: int | None = None) -> Outcome:
    """Run a flow to completion and write a run log entry, even on failure. Failures are raised as FlowError.

    The entry's data error covers every invalid file the run reported, across micro-batches and up to any failure.
    """
    run_id = new_run_id() if run_id is None else run_id
    start_time = time.monotonic()
    outcome = Outcome()
    is_stream = False
    execution_error = "Interrupted"
    with run_log.reporting(run_id, flow.entity) as report:
        try:
            if flow.extract is None or flow.load is None:
                raise FlowError("A flow needs an extract and a load", flow.entity)
            with _wrap_stage_errors(flow, "extract"):
                df = _require_dataframe(flow.extract(run_log.spark))
                is_stream = df.isStreaming
            with _wrap_stage_errors(flow, "transform"):
                df = apply_transforms(df, flow.transforms)
            with _wrap_stage_errors(flow, "load"):
                load_result = flow.load(df)
            with _wrap_stage_errors(flow, "stream"):
                outcome = _await_outcome(load_result)
            execution_error = NO_ERRORS
        except FlowError as error:
            execution_error = str(error)
            raise
        finally:
            data_error = report.data_error() or outcome.data_error
            labels = {**flow.labels, **outcome.labels}
            outcome = replace(outcome, data_error=data_error, labels=labels)
            completion_fields = {
                "duration_s": time.monotonic() - start_time,
                "execution_error": execution_error,
            }
            run_log.record(
                run_id, flow.entity, outcome, is_stream=is_stream, **completion_fields
            )
    return outcome


def run_flows(
    flows: Sequence[Flow],
    run_log: RunLog,
    only: Collection[str] | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Run the flows sequentially, continuing after failures, and return this run's log entries.

    ``only`` selects flows by exact name and ignores unknown names. By default, all flows run.
    """
    if len({flow.entity for flow in flows}) < len(flows):
        raise ValueError("Two flows have the same name")
    run_id = new_run_id() if run_id is None else run_id
    for flow in flows:
        if only is not None and flow.entity not in only:
            continue
        logger.info("Run %d: starting %s", run_id, flow.entity)
        try:
            outcome = run_flow(flow, run_log, run_id)
            logger.info(
                "Run %d: finished %s with %s", run_id, flow.entity, dict(outcome.counts)
            )
        except FlowError as error:
            logger.error("Run %d: %s failed: %s", run_id, flow.entity, error)
    return run_log.read(run_id)


def resume_flows(
    flows: Sequence[Flow],
    run_log: RunLog,
    since_run_id: int = 0,
    run_id: int | None = None,
) -> DataFrame:
    """Run only the flows that have no run log entry or whose latest entry is a failure.

    To resume an interrupted run, pass its ID as ``since_run_id``. Flows it never reached then run as well, even if
    their previous run succeeded.
    """
    entities = {flow.entity for flow in flows}
    return run_flows(
        flows, run_log, entities - run_log.finished(entities, since_run_id), run_id
    )


def apply_transforms(df: DataFrame, transforms: Sequence[Transform]) -> DataFrame:
    """Apply the transforms in order, passing each result to the next."""
    for transform in transforms:
        df = _require_dataframe(transform(df))
    return df


def _await_outcome(load_result: object) -> Outcome:
    """Convert a load's return value to an Outcome, waiting for a streaming load to finish."""
    if isinstance(load_result, DataStreamWriter):
        load_result = load_result.start()
    if isinstance(load_result, StreamingQuery):
        return await_completion(load_result)
    return load_result if isinstance(load_result, Outcome) else Outcome()


def _require_dataframe(result: object) -> DataFrame:
    if not isinstance(result, DataFrame):
        raise TypeError(
            f"The stage must return a DataFrame, not {type(result).__name__}"
        )
    return result


@contextmanager
def _wrap_stage_errors(flow: Flow, name: str) -> Iterator[None]:
    try:
        yield
    except Exception as cause:
        stage = "stream" if isinstance(cause, StreamingQueryException) else name
        raise FlowError(STAGE_MESSAGES[stage], flow.entity) from cause
