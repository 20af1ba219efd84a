"""Driftline: load and analyse trip feeds with schema drift on Apache Spark."""

from driftline.errors import DriftlineError, MissingColumnsError, UnreadableBatchError
from driftline.operators.conform import cast_expected, conform, select_expected
from driftline.operators.features import (
    enrich_trips,
    with_calendar,
    with_duration,
    with_rate_code_name,
)
from driftline.operators.ingest import load_csv, load_csv_batches
from driftline.session import build_session
from driftline.sources.collection import Collection
from driftline.sources.csv_files import read_csv

__all__ = [
    "Collection",
    "DriftlineError",
    "MissingColumnsError",
    "UnreadableBatchError",
    "build_session",
    "cast_expected",
    "conform",
    "enrich_trips",
    "load_csv",
    "load_csv_batches",
    "read_csv",
    "select_expected",
    "with_calendar",
    "with_duration",
    "with_rate_code_name",
]
