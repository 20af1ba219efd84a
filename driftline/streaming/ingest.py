"""Streaming ingestion: load raw CSV lines into a collection and deduplicate typed trips."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, struct, timestamp_seconds, unhex
from pyspark.sql.streaming import StreamingQuery

from driftline.functions.names import column
from driftline.functions.times import epoch_seconds
from driftline.operators.deliveries import ids, list_deliveries, filter_loadable
from driftline.operators.features import enrich_trips
from driftline.operators.ingest import field_names, trip_documents
from driftline.sources.batches import Batches
from driftline.sources.collection import Collection
from driftline.sources.files import escape_glob
from driftline.sources.json_lines import to_json_text
from driftline.sources.scratch import distinct_values, create_metadata_df
from driftline.sources.tables import SCHEMAS
from driftline.streaming.sinks import use_rocksdb_state_store, write_once

ARRIVAL = "_arrival"

_PENDING_LINES_KEY = "waiting_lines"


def start_line_ingest(
    lines: DataFrame,
    read_catalog: Callable[[], DataFrame],
    collection: Collection,
    checkpoint: str,
) -> StreamingQuery:
    """Write each incoming record of a loadable batch as an enriched document, exactly once.

    The catalog is reloaded for every micro-batch, so schema changes need no restart. Lines whose batch is not yet
    in the catalog are buffered alongside the collection, then loaded by the first micro-batch or startup that
    finds it there. Source values remain strings, since column types are known only once a batch is complete.
    """

    def write_batch(batch_df: DataFrame, progress: Mapping[str, Any]) -> None:
        _store_lines(batch_df, read_catalog(), collection, progress)

    load_pending_lines(read_catalog, collection)
    return write_once(lines, collection.table, checkpoint, write_batch)


def pending_batches(collection: Collection) -> list[int]:
    """Return the ids of batches that have buffered lines but no header yet."""
    return sorted(
        {
            batch_id
            for batch_id, _ in collection.table.properties().get(_PENDING_LINES_KEY, [])
        }
    )


def load_pending_lines(
    read_catalog: Callable[[], DataFrame], collection: Collection
) -> None:
    """Load pending lines whose batches are now in the catalog. The stream must not be running."""
    if pending_batches(collection):
        _store_lines(
            create_metadata_df(collection.spark, [], SCHEMAS["csv_lines"]),
            read_catalog(),
            collection,
            {},
        )


def _store_lines(
    new_lines: DataFrame,
    catalog: DataFrame,
    collection: Collection,
    progress: Mapping[str, Any],
) -> None:
    """Commit documents and the list of pending folders atomically, so a line is always in one or the other."""
    version = collection.table.version()
    pending = version.properties.get(_PENDING_LINES_KEY, [])
    new_ids = set(distinct_values(new_lines, "batch_id")) - {None}
    candidate_ids = new_ids.union(batch_id for batch_id, _ in pending)
    deliveries = list_deliveries(
        Batches.from_lines(catalog, new_lines).only(candidate_ids)
    )
    cataloged_ids = set(ids(deliveries))

    still_pending = [
        [batch_id, folder]
        for batch_id, folder in pending
        if batch_id not in cataloged_ids
    ]
    if uncataloged_ids := sorted(new_ids - cataloged_ids):
        folder = f"waiting/{uuid.uuid4().hex}"
        new_lines.filter(col("batch_id").isin(uncataloged_ids)).write.parquet(
            f"{collection.table.path}/{folder}"
        )
        still_pending += [[batch_id, folder] for batch_id in uncataloged_ids]

    lines = new_lines
    if ready := [entry for entry in pending if entry[0] in cataloged_ids]:
        folders = {
            escape_glob(f"{collection.table.path}/{folder}") for _, folder in ready
        }
        pending_lines = new_lines.sparkSession.read.schema(new_lines.schema).parquet(
            *folders
        )
        lines = lines.union(
            pending_lines.filter(
                col("batch_id").isin({batch_id for batch_id, _ in ready})
            )
        )

    loadable = filter_loadable(deliveries)
    documents = trip_documents(
        Batches.from_lines(catalog, lines), loadable, infer_types=False
    )
    properties = {**progress, _PENDING_LINES_KEY: still_pending}
    collection.append(
        documents, field_names(loadable), properties=properties, after=version.number
    )


def deduplicate_deliveries(
    trips: DataFrame, key_columns: Sequence[str], horizon: timedelta | None = None
) -> DataFrame:
    """Deduplicate on `key_columns` and add `ARRIVAL`, an event-time column derived from `received_at`.

    State is one 32-byte digest per distinct key, so it is evenly partitioned regardless of the data. By default
    it never expires. If the feed is out of order by at most `horizon`, pass that as the watermark delay: duplicates
    further apart may then both be emitted, and rows that far behind the latest `received_at` are dropped.
    """
    # Adding zero normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    values = (
        (
            column(name) + 0.0 if data_type in ("float", "double") else column(name)
        ).alias(name)
        for name, data_type in trips.select(*map(column, key_columns)).dtypes
    )
    digest = unhex(sha2(to_json_text(struct(*values)), 256))
    keyed_df = trips.withColumns(
        {
            "_digest": digest,
            ARRIVAL: timestamp_seconds(epoch_seconds(col("received_at"))),
        }
    )
    if horizon is None:
        return keyed_df.dropDuplicates(["_digest"]).drop("_digest")
    watermarked_df = keyed_df.withWatermark(
        ARRIVAL, f"{int(horizon.total_seconds())} seconds"
    )
    return watermarked_df.dropDuplicatesWithinWatermark(["_digest"]).drop("_digest")


def start_trip_dedup(
    trips: DataFrame,
    collection: Collection,
    checkpoint: str,
    *,
    batch_id: str = "stream",
    horizon: timedelta | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Deduplicate, enrich and store trips. A resent trip with any changed value is also stored."""

    def write_batch(batch_df: DataFrame, progress: Mapping[str, Any]) -> None:
        collection.append_rows(batch_df, batch_id, properties=progress)

    deduplicated_df = deduplicate_deliveries(
        trips, trips.drop("received_at").columns, horizon
    ).drop(ARRIVAL)
    with use_rocksdb_state_store(trips.sparkSession, state_partitions):
        return write_once(
            enrich_trips(deduplicated_df), collection.table, checkpoint, write_batch
        )
