"""Furrowlake: a bronze, silver and gold lakehouse on plain Apache Spark."""

from furrowlake.ingest.ingestor import Ingestor, ingest_spec_file
from furrowlake.ingest.spec import FlowSpec, SpecError, load_spec, parse_spec
from furrowlake.operators.changes import ChangeLog
from furrowlake.session import build_session
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.streaming.change_tables import CurrentTable, HistoryTable
from furrowlake.streaming.flows import FlowsFailed, run_flows
from furrowlake.streaming.keyed_tables import KeyedTable

__all__ = [
    "ChangeLog",
    "CurrentTable",
    "FlowSpec",
    "FlowsFailed",
    "HistoryTable",
    "Ingestor",
    "KeyedTable",
    "Lakehouse",
    "SpecError",
    "build_session",
    "ingest_spec_file",
    "load_spec",
    "parse_spec",
    "run_flows",
]
