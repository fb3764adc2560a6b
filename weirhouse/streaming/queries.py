"""Wait for a streaming query to terminate and collect its metrics."""

from collections import Counter

from pyspark.sql.streaming import StreamingQuery

from weirhouse.sources.run_log import Outcome

# Metrics observed under this name are summed for the stream's run log entry.
OBSERVED_COUNTS = "counts"

# Spark retains progress for only the last 100 micro-batches, so poll it while the query runs.
_PROGRESS_INTERVAL_S = 2


def await_completion(query: StreamingQuery) -> Outcome:
    """Wait for the query to terminate; return its last batch ID and the totals of its observed counts."""
    counts = Counter()
    last_batch_id = None
    terminated = False
    try:
        while not terminated:
            terminated = query.awaitTermination(_PROGRESS_INTERVAL_S)
            for progress in query.recentProgress:
                if "addBatch" in progress.durationMs and (
                    last_batch_id is None or progress.batchId > last_batch_id
                ):
                    last_batch_id = progress.batchId
                    if OBSERVED_COUNTS in progress.observedMetrics:
                        counts.update(
                            progress.observedMetrics[OBSERVED_COUNTS].asDict()
                        )
    finally:
        query.stop()
    return Outcome(dict(counts), batch_id=last_batch_id)
