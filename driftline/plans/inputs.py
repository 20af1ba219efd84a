"""Readers that turn the landing tables into job inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright

from driftline.operators.conform import union_layouts
from driftline.operators.features import REQUIRED_COLUMNS, TIME_COLUMNS, enrich_trips
from driftline.sources.batches import Batches
from driftline.sources.tables import read_table

# Spark cannot split a Parquet row group. If the landing tables have fewer row groups than there are cores, set this
# session config to a partition count to repartition CSV lines and JSON bodies before parsing.
PARSING_PARTITIONS = "spark.driftline.parsingPartitions"


def read_landed_batches(spark: SparkSession, data_dir: str) -> Batches:
    """Read all CSV batches from the landing tables."""
    lines_df = _repartition_for_parsing(
        read_table(spark, data_dir, "csv_lines"), "line_id"
    )
    return Batches.from_lines(read_table(spark, data_dir, "csv_batches"), lines_df)


def read_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported collection. Each row has one JSON `body`, which may be invalid."""
    return _repartition_for_parsing(
        read_table(spark, data_dir, "trip_documents"), "document_id"
    )


def read_trips_by_layout(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the typed trip tables from before and after the schema change, unmodified and keyed by layout."""
    return {
        layout: read_table(spark, data_dir, f"trips_{layout}")
        for layout in ("base", "changed")
    }


def read_enriched_trips(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Union and enrich the trips from both layouts, including `extra_columns` given as `name type` DDL strings."""
    schema = ", ".join(
        ["trip_id bigint", TIME_COLUMNS, "ratecodeid double", *extra_columns]
    )
    return enrich_trips(
        union_layouts(read_trips_by_layout(spark, data_dir), schema, REQUIRED_COLUMNS)
    )


def _repartition_for_parsing(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition if configured, co-locating adjacent IDs so that each task reads few batches and writes few files."""
    n_partitions = df.sparkSession.conf.get(PARSING_PARTITIONS, None)
    return (
        df.repartition(int(n_partitions), shiftright(id_column, 10))
        if n_partitions
        else df
    )
