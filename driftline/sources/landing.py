"""Load delivered files and collections into the landing tables that the jobs read."""

from __future__ import annotations

from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, to_json

from driftline.errors import UnreadableBatchError
from driftline.functions.times import instant_to_utc_ntz
from driftline.joins import lookup_join
from driftline.sources.collection import Collection
from driftline.sources.files import FileSystem, exact_paths, file_uris
from driftline.sources.scratch import materialize, create_metadata_df
from driftline.sources.tables import read_table, table_path


def land_csv_files(
    spark: SparkSession, pattern: str, feed: str, arrived_at: datetime, data_dir: str
) -> list[int]:
    """Append each file in a folder or glob, unparsed, to `csv_batches` and `csv_lines`; return the new batch ids.

    Lines are written before their batch records, and ids are never reused. If a run fails between the
    two writes, its lines are orphaned and every job ignores them.
    """
    uris = sorted(file_uris(spark, pattern), key=unquote)
    if not uris:
        raise UnreadableBatchError(f"no files at {pattern}")
    first_id = 1 + max(
        _max_column_value(spark, data_dir, table, "batch_id")
        for table in ("csv_batches", "csv_lines")
    )
    entries = [
        {"batch_id": batch_id, "file_name": unquote(uri.rsplit("/", 1)[1]), "uri": uri}
        for batch_id, uri in enumerate(uris, first_id)
    ]
    batches = create_metadata_df(
        spark, entries, "batch_id bigint, file_name string, uri string"
    )

    line_id = (
        monotonically_increasing_id()
        + _max_column_value(spark, data_dir, "csv_lines", "line_id")
        + 1
    )
    raw_df = spark.read.text(exact_paths(uris))
    numbered_df = raw_df.select(
        line_id, "value", "_metadata.file_path", "_metadata.file_block_start"
    )
    lines = materialize(
        lookup_join(
            numbered_df.toDF("line_id", "line_text", "uri", "offset"), batches, "uri"
        ).drop("uri")
    )
    headers = materialize(_first_lines(lines))

    records = lookup_join(lines, headers.select("line_id"), "line_id", "anti").select(
        "line_id", "batch_id", "line_text"
    )
    records.write.mode("append").parquet(table_path(data_dir, "csv_lines"))
    catalog = batches.join(headers, "batch_id", "left").select(
        "batch_id",
        lit(feed).alias("feed"),
        "file_name",
        lit(arrived_at.isoformat(" ")).cast("timestamp_ntz").alias("arrived_at"),
        col("line_text").alias("header_line"),
    )
    catalog.coalesce(1).write.mode("append").parquet(
        table_path(data_dir, "csv_batches")
    )
    return [entry["batch_id"] for entry in entries]


def land_collection(collection: Collection, data_dir: str) -> None:
    """Export a collection to a new `trip_documents` table, with one load per batch."""
    collection.table.read().select(
        monotonically_increasing_id().alias("document_id"),
        col("batch_id").alias("load_name"),
        instant_to_utc_ntz(col("_metadata.file_modification_time")).alias("stored_at"),
        to_json("doc").alias("body"),
    ).write.parquet(table_path(data_dir, "trip_documents"))


def _first_lines(lines: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("batch_id").orderBy("line_id"))
    first_lines = (
        lines.filter(col("offset") == 0)
        .withColumn("place", row_number)
        .filter(col("place") == 1)
    )
    return first_lines.select("batch_id", "line_id", "line_text")


def _max_column_value(
    spark: SparkSession, data_dir: str, table: str, column_name: str
) -> int:
    if not FileSystem(spark, data_dir).exists(table_path(data_dir, table)):
        return 0
    return read_table(spark, data_dir, table).agg(F.max(column_name)).first()[0] or 0
