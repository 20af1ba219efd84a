"""Maintenance for tables of JSON documents: compaction, retention and flat exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode_outer,
    length,
    lit,
    map_from_arrays,
    posexplode,
    to_variant_object,
    url_encode,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StringType, StructField, StructType

from driftline.errors import TableError
from driftline.functions.times import month_label
from driftline.functions.values import number
from driftline.operators.documents import (
    parse_documents,
    with_typed_fields,
    raw_json_values,
)
from driftline.operators.features import PICKUP
from driftline.sources.csv_files import read_csv, write_csv
from driftline.sources.scratch import (
    distinct_values,
    collect_metadata,
    create_metadata_df,
)
from driftline.sources.versioned_table import VersionedTable

# The default column limit of Spark's CSV reader.
MAX_FLAT_COLUMNS = 20_480

_COLUMN = "column_name string, column_no int"


def with_pickup(rows: DataFrame) -> DataFrame:
    """Add `pickup`, which is null unless the body is a document with a valid pickup timestamp."""
    parsed_df = with_typed_fields(
        parse_documents(rows, keep_invalid=True), f"{PICKUP} timestamp_ntz"
    )
    return parsed_df.select(*rows.columns, col(PICKUP).alias("pickup"))


def write_partitioned_by_load(rows: DataFrame, path: str) -> VersionedTable:
    """Append documents to a table partitioned by load. Any load name round-trips unchanged."""
    table = VersionedTable(rows.sparkSession, path, partition_by="load_folder")
    # The prefix prevents an empty name from being treated as a null partition value.
    table.append(
        rows.withColumn("load_folder", concat(lit("of-"), url_encode("load_name")))
    )
    return table


def compact_by_month(source: VersionedTable, path: str) -> VersionedTable:
    """Compact a table into a few large files per `pickup_month`, publishing only if the row counts match.

    Rebalancing coalesces small partitions into one task and splits large ones across several.
    """
    source_df = source.read().drop("load_folder")
    month = coalesce(month_label(col("pickup")), lit("unknown"))
    output_df = with_pickup(source_df).withColumn("pickup_month", month).drop("pickup")
    target = VersionedTable(source.spark, path, partition_by="pickup_month")
    base_version = target.version().number
    segment = target.stage(output_df.hint("rebalance", "pickup_month"))
    n_source_rows = source_df.count()
    if segment.n_rows != n_source_rows:
        raise TableError(
            f"compaction read {n_source_rows} rows but wrote {segment.n_rows}"
        )
    target.publish(segment, after=base_version, replace_all=True)
    return target


def describe_months(compacted_table: VersionedTable) -> DataFrame:
    """Return row, load and file counts, total body length and id range per month of a compacted table."""
    file_stats_df = (
        compacted_table.read()
        .groupBy("pickup_month", "load_name", col("_metadata.file_path").alias("file"))
        .agg(
            count("*").alias("n_rows"),
            F.sum(zeroifnull(length("body"))).alias("body_chars"),
            F.min("document_id").alias("min_document_id"),
            F.max("document_id").alias("max_document_id"),
        )
    )
    return file_stats_df.groupBy("pickup_month").agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct("load_name").alias("n_loads"),
        F.sum("body_chars").alias("body_chars"),
        F.min("min_document_id").alias("min_document_id"),
        F.max("max_document_id").alias("max_document_id"),
        count_distinct("file").alias("n_files"),
    )


def write_partitioned_by_date(rows: DataFrame, path: str) -> VersionedTable:
    """Append documents to a table partitioned by month of `dated_at` (pickup, falling back to `stored_at`)."""
    dated_df = (
        with_pickup(rows)
        .withColumn("dated_at", coalesce("pickup", "stored_at"))
        .drop("pickup")
    )
    table = VersionedTable(rows.sparkSession, path, partition_by="dated_month")
    table.append(dated_df.withColumn("dated_month", month_label(col("dated_at"))))
    return table


def archive_before(
    collection: VersionedTable, archive: VersionedTable, cutoff: datetime
) -> int:
    """Move rows dated before `cutoff` from a `write_partitioned_by_date` table to `archive`; return the count.

    Rows are deleted from the collection only after the archive is published, and already archived
    rows are skipped, so an interrupted run is safe to retry. Partitions without expired rows are
    not rewritten.
    """
    cutoff_ts = lit(cutoff.isoformat(" ")).cast("timestamp_ntz")
    base_version = collection.version().number
    df = collection.read()
    is_expired = col("dated_at") < cutoff_ts
    month = col("dated_month")
    expired_df = df.filter((month <= month_label(cutoff_ts)) & is_expired)
    affected_months = distinct_values(expired_df, "dated_month")
    if archive.exists():
        if not affected_months:
            return 0
        expired_df = expired_df.join(
            archive.read().filter(month.isin(affected_months)), "document_id", "anti"
        )
    n_archived = archive.append(expired_df)
    collection.replace_partitions(
        df.filter(month.isin(affected_months) & ~is_expired),
        affected_months,
        after=base_version,
    )
    return n_archived


def flatten(rows: DataFrame, source: str = "body") -> DataFrame:
    """Flatten each document into a row with one string column per distinct lowercased field name, sorted.

    Strings are unescaped, other values keep their original text, and null or missing fields become null.
    A document with two names that differ only in case fails the job, as one value would be lost.
    """
    documents = parse_documents(rows, source)
    keys_df = documents.select(explode_outer("keys").alias("key")).dropna().distinct()
    header = sorted(
        row.key
        for row in collect_metadata(keys_df, "distinct field names", MAX_FLAT_COLUMNS)
    )
    values = col("values")
    if isinstance(rows.schema[source].dataType, StringType):
        values = zip_with(
            raw_json_values(source),
            values,
            lambda text, value: coalesce(text.cast("variant"), value),
        )
    # The cast resolves each field with a hash lookup, so a wide schema adds little work per document.
    string_schema = StructType([StructField(name, StringType()) for name in header])
    cells = to_variant_object(map_from_arrays("keys", values)).cast(string_schema)
    return documents.select(cells.alias("cells")).select("cells.*")


def export_csv(rows: DataFrame, path: str, source: str = "body") -> DataFrame:
    """Write `flatten(rows)` as CSV to a new directory and return column statistics for the written files."""
    spark = rows.sparkSession
    flat_df = flatten(rows, source)
    if not flat_df.columns:
        return create_metadata_df(
            spark, [], f"{_COLUMN}, n_records bigint, n_filled bigint, n_numbers bigint"
        )
    write_csv(flat_df, path)

    # Read columns by position, because Spark would replace an empty name in the header.
    positional_schema = ", ".join(f"c{i} string" for i in range(len(flat_df.columns)))
    header = read_csv(
        spark, path, positional_schema, header=False, multiLine=True
    ).first()
    column_metadata = [
        {"column_name": name or "", "column_no": i} for i, name in enumerate(header, 1)
    ]
    counts_df = (
        read_csv(spark, path, positional_schema, multiLine=True, enforceSchema=True)
        .select(posexplode(array("*")).alias("index", "cell"))
        .groupBy((col("index") + 1).alias("column_no"))
        .agg(
            count("*").alias("n_records"),
            count("cell").alias("n_filled"),
            count(number(col("cell"))).alias("n_numbers"),
        )
    )
    stats_df = create_metadata_df(spark, column_metadata, _COLUMN).join(
        counts_df, "column_no", "left"
    )
    return stats_df.select("column_name", *counts_df.columns).fillna(0)
