"""Ingestion of CSV batches into a collection of enriched trip documents.

A load scans its input twice, once to infer types and once to write, without shuffling records. Each task
writes its own documents, and they become visible atomically when the load is published.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    lit,
    map_from_arrays,
    row_number,
    to_variant_object,
    transform,
    zeroifnull,
)
from pyspark.sql.types import DateType, StringType

from driftline.errors import MissingColumnsError, UnreadableBatchError
from driftline.functions.cells import cell_at
from driftline.functions.names import column
from driftline.functions.text_types import (
    VALID_TIME_TYPE,
    narrowest_type_column,
    to_typed_variant,
)
from driftline.joins import lookup_join
from driftline.operators.conform import find_columns
from driftline.operators.deliveries import (
    Delivery,
    finished_deliveries,
    ids,
    list_deliveries,
    filter_loadable,
    plan_replacements,
    build_delivery_properties,
)
from driftline.operators.features import (
    DERIVED_TYPES,
    DROPOFF,
    PICKUP,
    REQUIRED_COLUMNS,
    enrich_trips,
    with_features,
)
from driftline.operators.inference import types_by_position
from driftline.sources.batch_files import (
    find_failed_batches,
    open_batches,
    scan_batches,
)
from driftline.sources.batches import Batches, BatchId
from driftline.sources.collection import Collection
from driftline.sources.csv_files import read_csv
from driftline.sources.scratch import collect_metadata, create_metadata_df

RAW_VIEW = "raw_trips"
BATCHES_PER_STEP = 1_000
BATCHES_PER_RESUMABLE_STEP = 4


@dataclass(frozen=True)
class LoadReport:
    """Result of a multi-batch load: the stored document count, loaded batch ids and per-batch errors."""

    n_stored: int
    loaded: list[BatchId]
    failed: dict[BatchId, Exception]

    def __add__(self, other: LoadReport) -> LoadReport:
        return LoadReport(
            self.n_stored + other.n_stored,
            self.loaded + other.loaded,
            self.failed | other.failed,
        )


def load_csv(
    path: str,
    collection: Collection,
    batch_id: BatchId,
    *,
    view: str = RAW_VIEW,
    replace: bool = False,
    strict: bool = False,
    zone: str | None = None,
    **read_options: Any,
) -> int:
    """Load one trip CSV with inferred types, and return the number of documents stored.

    The raw batch is registered as the temp view `view`. Any failure is raised and stores nothing; missing
    columns raise `MissingColumnsError`. Reloading a `batch_id` appends to it, unless `replace` is
    set. `strict` and `zone` are passed to `with_features`, and the other options to `read_csv`.

    No source timestamp is lost: drop-offs and unparseable pickups are stored unchanged.
    """
    raw_df = read_csv(collection.spark, path, **read_options)
    raw_df.createOrReplaceTempView(view)
    trips = with_features(raw_df, strict=strict, zone=zone)
    (pickup_field,) = find_columns(raw_df, [PICKUP])
    if isinstance(pickup_field.dataType, StringType):
        trips = trips.withColumn(
            pickup_field.name,
            to_typed_variant(column(pickup_field.name), lit(VALID_TIME_TYPE)),
        )
    elif isinstance(pickup_field.dataType, DateType):
        trips = trips.withColumn(
            pickup_field.name, column(pickup_field.name).cast("timestamp_ntz")
        )
    return collection.append_rows(trips, batch_id, replace=replace)


def load_csv_batches(
    paths: Mapping[BatchId, str], collection: Collection
) -> LoadReport:
    """Load CSV batches with varying schemas. An unreadable batch or missing column does not stop the rest.

    Batches are loaded together. If a corrupt file fails the job mid-read, nothing has been published,
    so its batch is rejected and the rest are retried. Failures that are not caused by an input file,
    such as a full disk, are raised.
    """
    batch_files, open_errors = open_batches(collection.spark, paths)
    report = LoadReport(0, [], open_errors)
    for chunk in map(dict, batched(batch_files.items(), BATCHES_PER_STEP)):
        while chunk:
            try:
                report += load_batches(
                    scan_batches(collection.spark, chunk), collection
                )
                break
            except (PySparkException, Py4JJavaError) as error:
                corrupt_ids = find_failed_batches(error, chunk)
                if not corrupt_ids:
                    raise
                report += LoadReport(
                    0, [], dict.fromkeys(corrupt_ids, UnreadableBatchError(str(error)))
                )
                chunk = {
                    batch_id: files
                    for batch_id, files in chunk.items()
                    if batch_id not in corrupt_ids
                }
    return report


def load_batches(batches: Batches, collection: Collection) -> LoadReport:
    """Append every batch that has the required columns. Not idempotent: a rerun appends duplicates."""
    deliveries = list_deliveries(batches)
    loadable = filter_loadable(deliveries)
    n_stored = sum(
        store_deliveries(batches, chunk, collection)
        for chunk in chunk_deliveries(loadable)
    )
    failed = {
        d.batch_id: MissingColumnsError(d.missing_columns)
        for d in deliveries
        if d.missing_columns
    }
    return LoadReport(n_stored, ids(loadable), failed)


def resume_load(
    batches: Batches,
    collection: Collection,
    batches_per_step: int = BATCHES_PER_RESUMABLE_STEP,
) -> list[BatchId]:
    """Load the batches that are not yet in the collection, in chunks, and return their ids.

    Each chunk's documents are published atomically with its completion record, so an interruption
    costs at most one chunk's work and never loses or duplicates a document. A concurrent write
    raises `TableError`, after which the load can be resumed.
    """
    start_version = collection.table.version().number
    finished_ids = set(ids(finished_deliveries(collection.table)))
    pending = [
        d
        for d in filter_loadable(list_deliveries(batches))
        if d.batch_id not in finished_ids
    ]
    for base_version, chunk in enumerate(
        chunk_deliveries(pending, batches_per_step), start_version
    ):
        store_deliveries(batches, chunk, collection, after=base_version)
    return ids(pending)


def apply_deliveries(
    batches: Batches,
    collection: Collection,
    batches_per_step: int = BATCHES_PER_RESUMABLE_STEP,
) -> list[BatchId]:
    """Upsert the latest loadable delivery of each file, and return the loaded batch ids.

    Deliveries that are missing a column, already stored or older than the stored one are skipped.
    Other files' documents are neither read nor rewritten. Like `resume_load`, it is safe to interrupt and retry.
    """
    start_version = collection.table.version().number
    added, withdrawn = plan_replacements(collection.table, list_deliveries(batches))
    for base_version, chunk in enumerate(
        chunk_deliveries(added, batches_per_step), start_version
    ):
        file_keys = {(d.feed, d.file_name) for d in chunk}
        store_deliveries(
            batches,
            chunk,
            collection,
            [d for d in withdrawn if (d.feed, d.file_name) in file_keys],
            base_version,
        )
    return ids(added)


def status_log(
    batches: Batches, report: LoadReport, collection: Collection
) -> DataFrame:
    """Return the status, record count and stored count per batch of a `load_batches` run, in arrival order."""
    entries = [
        {"batch_id": batch_id, "status": "loaded"} for batch_id in report.loaded
    ] + [
        {
            "batch_id": batch_id,
            "status": "failed",
            "missing_columns": ",".join(getattr(error, "columns", ())) or None,
        }
        for batch_id, error in report.failed.items()
    ]
    status_df = create_metadata_df(
        collection.spark,
        entries,
        f"{batches.key_schema}, status string, missing_columns string",
    )
    arrival_window = Window.orderBy("arrived_at", "batch_id")
    record_counts_df = batches.records.groupBy("batch_id").agg(
        count("*").alias("n_records")
    )
    batch_stats_df = batches.catalog.join(status_df, "batch_id").join(
        record_counts_df, "batch_id", "left"
    )
    return with_stored_counts(batch_stats_df, collection).select(
        "batch_id",
        row_number().over(arrival_window).alias("run_no"),
        "status",
        "missing_columns",
        zeroifnull("n_records").alias("n_records"),
        "n_stored",
        F.sum("n_stored").over(arrival_window).alias("n_total"),
    )


def with_stored_counts(df: DataFrame, collection: Collection) -> DataFrame:
    """Add `n_stored`, the number of documents in the collection for each batch."""
    batch_id = (
        col("batch_id").try_cast(df.schema["batch_id"].dataType).alias("batch_id")
    )
    stored_counts_df = (
        collection.documents().groupBy(batch_id).agg(count("*").alias("n_stored"))
    )
    return df.join(stored_counts_df, "batch_id", "left").fillna(0, "n_stored")


def chunk_deliveries(
    deliveries: Sequence[Delivery], size: int = BATCHES_PER_STEP
) -> Iterator[Sequence[Delivery]]:
    """Split `deliveries` into chunks to limit the number of field mappings a write sends to its tasks."""
    return (
        deliveries[start : start + size] for start in range(0, len(deliveries), size)
    )


def store_deliveries(
    batches: Batches,
    deliveries: Sequence[Delivery],
    collection: Collection,
    withdrawn: Sequence[Delivery] = (),
    after: int | None = None,
) -> int:
    """Atomically publish the documents of loadable `deliveries`, replacing those of `withdrawn`."""
    after = collection.table.version().number if after is None else after
    return collection.append(
        trip_documents(batches, deliveries),
        field_names(deliveries),
        replacing=ids(withdrawn),
        properties=build_delivery_properties(collection.table, deliveries, withdrawn),
        after=after,
    )


def trip_documents(
    batches: Batches, deliveries: Sequence[Delivery], infer_types: bool = True
) -> DataFrame:
    """Build one enriched `doc` per record of loadable `deliveries`, with `batch_id` and, if present, `line_id`.

    Fields keep their source column names and use the types inferred for their batch, defaulting to
    string. An unparseable pickup or drop-off keeps its original text. Derived fields overwrite source
    columns with the same name.
    """
    batches = batches.only(ids(deliveries))
    column_types = _infer_column_types(batches, deliveries) if infer_types else {}
    mappings_df = create_metadata_df(
        batches.records.sparkSession,
        [_build_field_mapping(delivery, column_types) for delivery in deliveries],
        f"{batches.key_schema}, names array<string>, copied array<struct<index: int, type: string>>",
    )
    trips = lookup_join(
        enrich_trips(batches.with_columns(REQUIRED_COLUMNS)), mappings_df, "batch_id"
    )

    def extract_value(field_spec: Column) -> Column:
        return to_typed_variant(
            cell_at(col("cells"), field_spec["index"]), field_spec["type"]
        )

    derived_values = array(*(col(name).cast("variant") for name in DERIVED_TYPES))
    fields = map_from_arrays(
        "names", concat(transform("copied", extract_value), derived_values)
    )
    lineage_cols = [
        name for name in ("batch_id", "line_id") if name in batches.records.columns
    ]
    return trips.select(*lineage_cols, to_variant_object(fields).alias("doc"))


def field_names(deliveries: Iterable[Delivery]) -> set[str]:
    """Return all field names in the documents of loadable `deliveries`."""
    return {
        name
        for delivery in deliveries
        for name in _build_field_mapping(delivery, {})["names"]
    }


def _infer_column_types(
    batches: Batches, deliveries: Sequence[Delivery]
) -> dict[tuple[BatchId, int], str]:
    max_columns = max((len(delivery.header) for delivery in deliveries), default=0)
    types_df = (
        types_by_position(batches)
        .filter(col("column_no") <= max_columns)
        .select("batch_id", "column_no", narrowest_type_column(col("types")))
    )
    rows = collect_metadata(
        types_df, "columns in one step", max_rows=max_columns * len(deliveries)
    )
    return {
        (batch_id, column_no - 1): type_name for batch_id, column_no, type_name in rows
    }


def _build_field_mapping(
    delivery: Delivery, column_types: Mapping[tuple[BatchId, int], str]
) -> dict[str, Any]:
    """Map a batch's columns to document fields: source fields by position, followed by derived fields."""

    def resolve_type(index: int) -> str:
        key = delivery.keys[index]
        inferred_type = column_types.get((delivery.batch_id, index)) or "string"
        return (
            VALID_TIME_TYPE
            if key == PICKUP or (key == DROPOFF and inferred_type == "timestamp")
            else inferred_type
        )

    source_indices = [
        index
        for index, key in enumerate(delivery.keys)
        if key is not None and key not in DERIVED_TYPES
    ]
    return {
        "batch_id": delivery.batch_id,
        "names": [
            *(delivery.header[index] for index in source_indices),
            *DERIVED_TYPES,
        ],
        "copied": [
            {"index": index, "type": resolve_type(index)} for index in source_indices
        ],
    }
