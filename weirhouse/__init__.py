"""Load, validate and monitor data lake flows with PySpark."""

import sys

from pyspark import cloudpickle

from weirhouse.operators.flows import Flow, FlowError, resume_flows, run_flow, run_flows
from weirhouse.operators.ingestion import Ingestion, Validation
from weirhouse.operators.quarantine import Quarantine
from weirhouse.operators.stored_tables import StoredTable
from weirhouse.sources.csv_folders import CsvFolderFormat
from weirhouse.sources.run_log import Outcome, RunLog

__all__ = [
    "CsvFolderFormat",
    "Flow",
    "FlowError",
    "Ingestion",
    "Outcome",
    "Quarantine",
    "RunLog",
    "StoredTable",
    "Validation",
    "resume_flows",
    "run_flow",
    "run_flows",
]

# Pickle executor-side helpers by value, so executors need pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
