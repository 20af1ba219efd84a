"""Jobs that read and query stored documents with mixed schemas. Bodies that are not valid documents are skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftline.operators import documents
from driftline.operators.features import PICKUP
from driftline.plans.inputs import read_raw_documents


def document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents with a fixed schema, so that schema changes do not break downstream readers."""
    schema = (
        f"trip_id bigint, {PICKUP} timestamp_ntz, ratecodeid int, passenger_count int, fare_amount double, "
        "surcharge double, channel string, is_shared boolean, `fare.currency` string"
    )
    typed_df = documents.with_typed_fields(
        documents.parse_documents(read_raw_documents(spark, data_dir)), schema
    )
    return _drop_source_columns(typed_df).withColumnRenamed(
        "fare.currency", "fare_currency"
    )


def document_find(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport trips with a fare of at least 50 and a surcharge field, regardless of how the fields are stored."""
    predicate = col("ratecodeid").isin(2, 3) & (col("fare_amount") >= 50)
    parsed_df = documents.parse_documents(read_raw_documents(spark, data_dir))
    schema = "ratecodeid int, fare_amount double, surcharge double"
    return _drop_source_columns(
        documents.find(parsed_df, schema, documents.has_field("surcharge") & predicate)
    )


def document_find_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of the first document in each load as a post-load spot check."""
    fields_df = documents.explode_field_types(
        documents.first_document_per_load(read_raw_documents(spark, data_dir))
    )
    return fields_df.select("load_name", "field_name", "document_id", "value_type")


def document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by load, field and value type, and flag fields with conflicting types."""
    return documents.count_fields(read_raw_documents(spark, data_dir))


def document_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by shape (set of field names), with the first and last time each shape was stored."""
    return documents.count_shapes(read_raw_documents(spark, data_dir))


def field_coverage_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated, null and missing values per field and load, and flag sudden shifts in coverage."""
    return documents.field_coverage(read_raw_documents(spark, data_dir))


def document_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 5% sample for inspection, stratified by load so that small loads are represented."""
    return documents.sample_by_load(read_raw_documents(spark, data_dir)).drop(
        "stored_at"
    )


def _drop_source_columns(df: DataFrame) -> DataFrame:
    return df.drop("stored_at", "body", *documents.PARSED_COLUMNS)
