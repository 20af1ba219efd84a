"""The landing tables: one Parquet file or folder per table, `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables with a fixed schema. The trip tables evolve, so their schemas are inferred from the Parquet files.
SCHEMAS = {
    "csv_batches": "batch_id bigint, feed string, file_name string, arrived_at timestamp_ntz, header_line string",
    "csv_lines": "line_id bigint, batch_id bigint, line_text string",
    "trip_documents": "document_id bigint, load_name string, stored_at timestamp_ntz, body string",
    "expected_columns": "column_name string, column_no int, data_type string, is_required boolean",
    "column_renames": "old_name string, new_name string",
    "payment_types": "payment_type bigint, payment_name string",
    "zones": "zone_id bigint, zone_name string, district string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
