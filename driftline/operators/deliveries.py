"""Delivery state tracking: which deliveries are loadable, fully loaded or superseded."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.functions import col

from driftline.operators.features import REQUIRED_COLUMNS
from driftline.sources.batches import Batches, BatchId
from driftline.sources.scratch import collect_metadata
from driftline.sources.versioned_table import VersionedTable

_FINISHED_DELIVERIES_PROPERTY = "finished_deliveries"


@dataclass(frozen=True)
class Delivery:
    """Batch metadata available without reading its lines. `header` and `keys` come from the catalog."""

    batch_id: BatchId
    feed: str | None
    file_name: str
    arrived_at: str | None
    header: Sequence[str] = field(default=(), compare=False)
    keys: Sequence[str | None] = field(default=(), compare=False)

    @property
    def missing_columns(self) -> list[str]:
        return [name for name in REQUIRED_COLUMNS if name.lower() not in self.keys]


def list_deliveries(batches: Batches) -> list[Delivery]:
    """Collect the catalog's deliveries in arrival order."""
    arrived_at = col("arrived_at").cast("string")
    catalog = batches.catalog.select(
        "batch_id", "feed", "file_name", arrived_at, "header", "keys"
    )
    return _sort_by_arrival(
        Delivery(*row) for row in collect_metadata(catalog, "batches in one run")
    )


def filter_loadable(deliveries: Iterable[Delivery]) -> list[Delivery]:
    """Return the deliveries that have all required columns."""
    return [delivery for delivery in deliveries if not delivery.missing_columns]


def finished_deliveries(table: VersionedTable) -> list[Delivery]:
    """Return the deliveries recorded as fully loaded in the table properties."""
    return [
        Delivery(*entry)
        for entry in table.properties().get(_FINISHED_DELIVERIES_PROPERTY, [])
    ]


def build_delivery_properties(
    table: VersionedTable, added: Iterable[Delivery], removed: Iterable[Delivery] = ()
) -> Mapping[str, Any]:
    """Build table properties with the updated list of finished deliveries, to be committed with the data."""
    removed = set(removed)
    retained = [
        delivery for delivery in finished_deliveries(table) if delivery not in removed
    ]
    return {
        _FINISHED_DELIVERIES_PROPERTY: [
            [d.batch_id, d.feed, d.file_name, d.arrived_at]
            for d in dict.fromkeys([*retained, *added])
        ]
    }


def plan_replacements(
    table: VersionedTable, incoming: Iterable[Delivery]
) -> tuple[list[Delivery], list[Delivery]]:
    """Return the deliveries to add and to remove so that `table` has the latest loadable delivery of each file."""
    existing = finished_deliveries(table)
    latest_by_file = {
        (d.feed, d.file_name): d
        for d in _sort_by_arrival([*existing, *filter_loadable(incoming)])
    }
    latest = set(latest_by_file.values())
    return _sort_by_arrival(latest.difference(existing)), [
        delivery for delivery in existing if delivery not in latest
    ]


def ids(deliveries: Iterable[Delivery]) -> list[BatchId]:
    return [delivery.batch_id for delivery in deliveries]


def _sort_by_arrival(deliveries: Iterable[Delivery]) -> list[Delivery]:
    return sorted(
        deliveries, key=lambda delivery: (delivery.arrived_at or "", delivery.batch_id)
    )
