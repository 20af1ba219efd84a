"""Track schema drift between consecutive deliveries of each feed.

Window functions here sort the catalog, which has one row per delivered file. Data rows are only
scanned and aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    least,
    posexplode,
    regexp_replace,
    row_number,
    size,
    struct,
    when,
    zeroifnull,
)

from driftline.functions.cells import cell_at
from driftline.functions.values import valid_time
from driftline.joins import lookup_join
from driftline.operators.features import PICKUP
from driftline.operators.inference import observed_types
from driftline.sources.batches import Batches
from driftline.sources.scratch import distinct_values, materialize


def detect_schema_changes(batches: Batches) -> DataFrame:
    """Return one row per batch, column and kind of schema change since the feed's previous batch."""
    old, new = col("old"), col("new")
    in_both = old.isNotNull() & new.isNotNull()
    shared_columns_window = Window.partitionBy("batch_id", in_both)
    old_position, new_position = (
        row_number().over(shared_columns_window.orderBy(side["column_no"]))
        for side in (old, new)
    )
    change_conditions = {
        "added": old.isNull(),
        "removed": new.isNull(),
        "respelled": old["column_name"] != new["column_name"],
        "moved": col("is_moved"),
        "retyped": old["data_type"] != new["data_type"],
    }
    change_kinds = array_compact(
        array(*(when(condition, kind) for kind, condition in change_conditions.items()))
    )
    return (
        _pair_with_previous_batch(
            batches, observed_types(batches), "column_no", "column_name", "data_type"
        )
        .withColumn("is_moved", in_both & (old_position != new_position))
        .select(
            "batch_id",
            col("key").alias("column_name"),
            explode(change_kinds).alias("change_kind"),
            "previous_batch_id",
            old["data_type"].alias("old_type"),
            new["data_type"].alias("new_type"),
        )
    )


def header_versions(batches: Batches) -> DataFrame:
    """Group each feed's consecutive batches with the same columns into versions, with validity ranges and statistics."""
    pickup = valid_time(col(PICKUP))
    batch_stats = (
        batches.with_columns([PICKUP])
        .withColumn("pickup", pickup)
        .groupBy("batch_id")
        .agg(
            count("*").alias("n_records"),
            F.min("pickup").alias("first"),
            F.max("pickup").alias("last"),
        )
    )
    starts_version = ~col("names").eqNullSafe(lag("names").over(_feed_window()))
    versions = (
        _batches_with_columns(batches)
        .withColumn("starts_version", starts_version)
        .withColumn(
            "version_no", count_if("starts_version").over(_feed_window()).cast("int")
        )
        .join(batch_stats, "batch_id", "left")
        .groupBy("feed", "version_no", array_join("names", "|").alias("column_names"))
        .agg(
            F.min("arrived_at").alias("valid_from"),
            count("*").alias("n_batches"),
            F.sum(zeroifnull("n_records")).alias("n_records"),
            F.min("first").alias("first_pickup"),
            F.max("last").alias("last_pickup"),
        )
    )
    valid_to = lead("valid_from").over(Window.partitionBy("feed").orderBy("version_no"))
    return versions.select(
        *versions.columns[:4], valid_to.alias("valid_to"), *versions.columns[4:]
    )


def score_renames(batches: Batches) -> DataFrame:
    """Score rename candidates by comparing each removed column with each column added in the same batch.

    Each overlap is a histogram intersection: the smaller of the two relative frequencies, summed over
    all values or over their digit and letter patterns. Values are counted before the join, so each
    matches at most one row per column of the other header, regardless of its frequency.
    """
    counts = materialize(_count_unmatched_texts(batches))
    totals = (
        counts.filter("is_pattern")
        .groupBy("change_id", "is_old", "key")
        .agg(F.sum("count").alias("total"))
    )

    def select_side(
        df: DataFrame, side: str, count_col: str, *extra_cols: str
    ) -> DataFrame:
        decimal_count = (
            col(count_col).cast("decimal(18,0)").alias(f"{side}_{count_col}")
        )
        side_df = df.filter(col("is_old") == (side == "old"))
        return side_df.select(
            "change_id", *extra_cols, col("key").alias(f"{side}_name"), decimal_count
        )

    pair_keys = ["change_id", "old_name", "new_name"]
    value_keys = ["is_pattern", "text"]
    candidates = select_side(totals, "old", "total").join(
        select_side(totals, "new", "total"), "change_id"
    )
    common_values = select_side(counts, "old", "count", *value_keys).join(
        select_side(counts, "new", "count", *value_keys), ["change_id", *value_keys]
    )
    # Sum frequencies over a common denominator so that floating-point error cannot push an overlap above 1.
    numerator = least(
        col("old_count") * col("new_total"), col("new_count") * col("old_total")
    )
    denominator = F.max(col("old_total") * col("new_total")).cast("double")
    overlaps = (
        (
            zeroifnull(
                F.sum(when(col("is_pattern") == is_pattern, numerator)).cast("double")
            )
            / denominator
        ).alias(name)
        for name, is_pattern in (("value_overlap", False), ("pattern_overlap", True))
    )
    scores = (
        candidates.join(common_values, pair_keys, "left")
        .groupBy(*pair_keys)
        .agg(*overlaps)
    )
    return scores.withColumnRenamed("change_id", "batch_id")


def _unmatched_columns(batches: Batches) -> DataFrame:
    """Return the added and removed columns of each batch (`change_id`) that has both additions and removals."""
    is_old = col("new").isNull()
    batch_window = Window.partitionBy("batch_id")
    return (
        _pair_with_previous_batch(batches, batches.columns(), "column_no")
        .filter(col("old").isNull() | is_old)
        .withColumn(
            "has_counterpart",
            F.min(is_old).over(batch_window) != F.max(is_old).over(batch_window),
        )
        .filter("has_counterpart")
        .select(
            col("batch_id").alias("change_id"),
            when(is_old, col("previous_batch_id"))
            .otherwise(col("batch_id"))
            .alias("batch_id"),
            is_old.alias("is_old"),
            "key",
            (coalesce("old", "new")["column_no"] - 1).alias("index"),
        )
    )


def _count_unmatched_texts(batches: Batches) -> DataFrame:
    """Count each value and pattern in the unmatched columns, reading only the batches involved."""
    unmatched = materialize(_unmatched_columns(batches))
    records = batches.only(distinct_values(unmatched, "batch_id")).records
    pattern = regexp_replace(regexp_replace("cell", "[0-9]+", "9"), "[A-Za-z]+", "a")
    return (
        lookup_join(records, unmatched, "batch_id")
        .withColumn("cell", cell_at(col("cells"), col("index")))
        .select("*", posexplode(array("cell", pattern)).alias("is_pattern", "text"))
        .filter(col("text").isNotNull())
        .groupBy(
            "change_id",
            "is_old",
            "key",
            col("is_pattern").cast("boolean").alias("is_pattern"),
            "text",
        )
        .count()
    )


def _feed_window() -> WindowSpec:
    return Window.partitionBy("feed").orderBy("arrived_at", "batch_id")


def _batches_with_columns(batches: Batches) -> DataFrame:
    """Return the catalog rows with at least one column, adding the lowercase column names as `names`."""
    return batches.catalog.withColumn("names", array_compact("keys")).filter(
        size("names") > 0
    )


def _pair_with_previous_batch(
    batches: Batches, columns: DataFrame, *attributes: str
) -> DataFrame:
    """Pair `attributes` from the feed's previous batch (`old`) and the current one (`new`) per batch and column `key`.

    Each column is joined to both comparisons that it takes part in, so `columns` is computed only once.
    """
    batch_id = col("batch_id")
    previous_id = lag("batch_id")
    next_id = lead("batch_id")
    batch_pairs = array(
        struct(
            batch_id.alias("later"), previous_id.over(_feed_window()).alias("earlier")
        ),
        struct(next_id.over(_feed_window()).alias("later"), batch_id.alias("earlier")),
    )
    comparisons = (
        _batches_with_columns(batches)
        .select(batch_id, batch_pairs.alias("roles"))
        .select(batch_id, inline("roles"))
        .dropna()
    )
    return (
        columns.join(comparisons, "batch_id")
        .groupBy("later", "earlier", "key")
        .agg(
            F.max(when(batch_id == col("earlier"), struct(*attributes))).alias("old"),
            F.max(when(batch_id == col("later"), struct(*attributes))).alias("new"),
        )
        .withColumnsRenamed({"later": "batch_id", "earlier": "previous_batch_id"})
    )
