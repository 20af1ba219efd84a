"""Batch audits for data that a permissive load would silently drop, alter or duplicate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    conv,
    explode,
    get,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from driftline.functions.cells import cell_at, is_blank, split_cells
from driftline.functions.codes import decode
from driftline.functions.names import column, index_of
from driftline.functions.times import repair_time
from driftline.functions.values import (
    cast_text,
    is_cast_failure,
    valid_time,
    whole_number,
)
from driftline.joins import lookup_join
from driftline.operators.conform import CHECKED_TYPES, ExpectedColumn
from driftline.sources.batches import Batches, explode_cells
from driftline.sources.scratch import distinct_values, materialize

# One bit per type, since a column may be expected twice, in different case and with different types.
_TYPE_CHECK_BITS = {name: 1 << index for index, name in enumerate(CHECKED_TYPES)}


def count_cast_failures(
    batches: Batches, expected: Sequence[ExpectedColumn]
) -> DataFrame:
    """Report, per batch and expected column, whether the column is missing and how many values fail to cast."""
    names = lit([spec.name for spec in expected]).cast("array<string>")
    type_masks = lit(
        [_TYPE_CHECK_BITS.get(spec.data_type, 0) for spec in expected]
    ).cast("array<int>")
    required = lit([spec.is_required for spec in expected]).cast("array<boolean>")
    indexes = transform(
        names, lambda name: (array_position("keys", lower(name)) - 1).cast("int")
    )
    catalog = batches.catalog.select("batch_id", indexes.alias("indexes"))

    exploded_indexes = posexplode("indexes").alias("no", "index")
    position = col("no")
    cell = col("cell")
    count = col("count")
    # A min over strings cannot use hash aggregation and would sort every cell. Pre-aggregating by the
    # failed value means only those values are sorted.
    counts = (
        lookup_join(batches.records, catalog, "batch_id")
        .select("batch_id", "cells", exploded_indexes)
        .withColumn("cell", cell_at(col("cells"), col("index")))
        .groupBy(
            "batch_id",
            position,
            when(_fails_type_checks(cell, type_masks[position]), cell).alias("lost"),
        )
        .agg(F.count(cell).alias("count"))
        .groupBy("batch_id", position)
        .agg(
            F.sum(count).alias("n_values"),
            F.sum(when(col("lost").isNotNull(), count)).alias("n_lost"),
            F.min("lost").alias("example"),
        )
    )
    is_missing = col("index") < 0
    status = (
        when(is_missing & required[position], "missing_required")
        .when(is_missing, "missing_optional")
        .when(col("n_lost") > 0, "lossy")
        .otherwise("ok")
    )
    return (
        catalog.select("batch_id", exploded_indexes)
        .join(counts, ["batch_id", "no"], "left")
        .withColumns({"column_name": names[position], "verdict": status})
        .select("batch_id", "column_name", "verdict", "n_values", "n_lost", "example")
        .fillna(0, ["n_values", "n_lost"])
    )


def find_dropped_values(
    batches: Batches, expected: Sequence[ExpectedColumn]
) -> DataFrame:
    """Return each non-null cell that conforming to `expected` would drop, with its location and reason.

    The first matching reason is reported: `surplus_cell` (beyond the header width), `ignored_column` (empty or
    duplicate name), `unexpected_column` (not in `expected`) or `bad_value` (cast failure). Empty names become null.
    """
    masks: dict[str, int] = {}
    for spec in expected:
        masks[spec.name.lower()] = masks.get(
            spec.name.lower(), 0
        ) | _TYPE_CHECK_BITS.get(spec.data_type, 0)
    # The mask is null for columns that are dropped entirely.
    masks_by_position = transform("keys", lambda key: decode(key, masks).cast("int"))
    catalog = batches.catalog.select(
        "batch_id", "header", "keys", masks_by_position.alias("checks")
    )

    cell = col("cell")
    index = col("column_no") - 1
    type_mask = get("checks", index)
    reason = (
        when(index >= size("header"), "surplus_cell")
        .when(get("keys", index).isNull(), "ignored_column")
        .when(type_mask.isNull(), "unexpected_column")
        .otherwise("bad_value")
    )
    return (
        explode_cells(lookup_join(batches.records, catalog, "batch_id"))
        .filter(
            cell.isNotNull()
            & (type_mask.isNull() | _fails_type_checks(cell, type_mask))
        )
        .select(
            "line_id",
            "column_no",
            "batch_id",
            cell_at(col("header"), index),
            reason,
            cell,
        )
        .toDF("line_id", "cell_no", "batch_id", "column_name", "reason", "raw_text")
    )


def repair_times(batches: Batches, names: Sequence[str]) -> DataFrame:
    """Find invalid timestamps in the columns `names` and try to parse them with alternative formats."""
    cells_by_name = map_from_arrays(
        lit([name.lower() for name in names]), array(*map(column, names))
    )
    text, repair = col("raw_text"), col("repair")
    return (
        batches.with_columns(names)
        .select(
            "line_id",
            "batch_id",
            explode(cells_by_name).alias("column_name", "raw_text"),
        )
        .filter(is_cast_failure(text, valid_time(text)))
        .withColumn("repair", repair_time(text))
        .select(
            "line_id",
            "column_name",
            "batch_id",
            "raw_text",
            when(repair["repaired"].isNotNull(), repair["found_format"])
            .otherwise("none")
            .alias("found_format"),
            repair["repaired"].alias("repaired"),
        )
    )


def profile_lines(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Count blank, short, long and duplicate lines per batch. Lines are shuffled as SHA-256 digests."""
    widths = Batches.from_lines(catalog, lines).catalog.select(
        "batch_id", size("header").alias("n_header_cells")
    )
    text = col("line_text")
    count = col("count")
    width_diff = col("excess")
    metrics = {
        "n_lines": count,
        "n_blank": when(width_diff.isNull(), count),
        "n_short": when(width_diff < 0, count),
        "n_long": when(width_diff > 0, count),
        "n_repeated": when(width_diff.isNotNull(), count - 1),
    }
    line_counts = (
        lookup_join(lines, widths, "batch_id")
        .groupBy(
            "batch_id",
            when(
                ~is_blank(text), size(split_cells(text)) - col("n_header_cells")
            ).alias("excess"),
            unhex(sha2(text, 256)),
        )
        .count()
        .groupBy("batch_id")
        .agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
    )
    return widths.join(line_counts, "batch_id", "left").fillna(0, list(metrics))


def find_overlapping_batches(batches: Batches, key: str = "trip_id") -> DataFrame:
    """Find pairs of batches that share trips, and flag those where one is a replay of the other.

    Each trip is aggregated to the set of batches containing it, and identical sets are counted. Pairs
    are generated from those few distinct sets, never from individual trip rows.
    """
    key_indexes = batches.catalog.select(
        "batch_id", index_of(col("keys"), key).alias("index")
    )
    batch_sets = materialize(
        lookup_join(batches.records, key_indexes, "batch_id")
        .withColumn("cell", cell_at(col("cells"), col("index")))
        .groupBy(whole_number(col("cell")).alias("trip"))
        .agg(sort_array(collect_set("batch_id")).alias("members"))
        .groupBy("members")
        .agg(F.count("trip").alias("n"))
        .filter(col("n") > 0)
    )
    memberships = batch_sets.select(
        "*", posexplode("members").alias("index", "batch_a")
    )
    remaining_members = F.slice("members", col("index") + 2, size("members"))
    exploded_pairs = memberships.withColumn("batch_b", explode(remaining_members))
    pairs = exploded_pairs.groupBy("batch_a", "batch_b").agg(
        F.sum("n").alias("n_shared")
    )
    trip_counts = memberships.groupBy(col("batch_a").alias("batch_id")).agg(
        F.sum("n").alias("n_trips")
    )
    for side in "ab":
        pairs = pairs.join(
            trip_counts.toDF(f"batch_{side}", f"n_trips_{side}"), f"batch_{side}"
        )
    n_a = col("n_trips_a")
    n_b = col("n_trips_b")
    n_shared = col("n_shared")
    jaccard = (n_shared / (n_a + n_b - n_shared)).alias("similarity")
    return _flag_replays(
        batches,
        materialize(pairs.select("batch_a", "batch_b", n_a, n_b, n_shared, jaccard)),
    )


def _flag_replays(batches: Batches, pairs: DataFrame) -> DataFrame:
    """Add `is_replay`. Only batches in pairs with identical trip sets need to be rescanned."""
    candidates = pairs.filter(col("similarity") == 1).select(
        explode(array("batch_a", "batch_b")).alias("batch_id")
    )
    fingerprints = materialize(
        _compute_batch_fingerprints(
            batches.only(distinct_values(candidates, "batch_id"))
        )
    )
    joined = pairs
    for side in "ab":
        joined = lookup_join(
            joined,
            fingerprints.toDF(f"batch_{side}", f"content_{side}"),
            f"batch_{side}",
            "left",
        )
    is_replay = coalesce(col("content_a") == col("content_b"), lit(False))
    return joined.select(*pairs.columns, is_replay.alias("is_replay"))


def _compute_batch_fingerprints(batches: Batches) -> DataFrame:
    """Compute a `content` fingerprint of each batch's header and lines, independent of line order.

    Line digests are summed with map-side partial aggregation, so no lines are shuffled.
    """
    digest_parts = (
        conv(substring("digest", start, 15), 16, 10).cast("decimal(19,0)")
        for start in (1, 16)
    )
    return (
        batches.records.withColumn("digest", sha2("line_text", 256))
        .groupBy("batch_id")
        .agg(array(F.count("*"), *map(F.sum, digest_parts)).alias("sums"))
        .join(batches.catalog, "batch_id")
        .select("batch_id", struct("header_line", "sums").alias("content"))
    )


def _fails_type_checks(cell: Column, type_mask: Column) -> Column:
    """Check whether a non-null cell fails to cast to at least one type in the bitmask `type_mask`."""
    failed = lit(False)
    for name, bit in _TYPE_CHECK_BITS.items():
        failed |= when(
            type_mask.bitwiseAND(bit) != 0,
            cast_text(cell, CHECKED_TYPES[name]).isNull(),
        ).otherwise(False)
    return failed
