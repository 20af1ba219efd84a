"""Read or write multiple CSV batches with different layouts in a single Spark job."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    when,
)

from driftline.errors import UnreadableBatchError
from driftline.functions.cells import is_blank
from driftline.joins import lookup_join
from driftline.sources.batches import Batches, BatchId
from driftline.sources.csv_files import CSV_OPTIONS
from driftline.sources.csv_headers import read_headers, list_batch_files, shared_header
from driftline.sources.files import FileSystem, escape_glob, exact_paths, short_uri
from driftline.sources.scratch import collect_metadata, create_metadata_df

_FAILED_FILE_PATTERN = re.compile(r"\[FAILED_READ_FILE\S*\] .*? file (\S+)\.\s")


@dataclass(frozen=True)
class BatchFiles:
    """The files found at a batch's `path` and their shared header."""

    path: str
    uris: list[str]
    header_line: str | None


def read_batches(
    spark: SparkSession, paths: Mapping[BatchId, str]
) -> tuple[Batches, dict[BatchId, Exception]]:
    """Read batches of any layout in a single scan, keeping every cell as a string.

    Returns the readable batches and the error for each batch that `open_batches` rejected.
    """
    files_by_batch, errors = open_batches(spark, paths)
    return scan_batches(spark, files_by_batch), errors


def open_batches(
    spark: SparkSession, paths: Mapping[BatchId, str]
) -> tuple[dict[BatchId, BatchFiles], dict[BatchId, Exception]]:
    """Return each batch's files, or an error if it has no files, an unreadable file or mismatched headers."""
    uris_by_batch, files_by_batch, errors = {}, {}, {}
    for batch_id, path in paths.items():
        with _capture_batch_error(errors, batch_id):
            uris_by_batch[batch_id] = list_batch_files(spark, path)
    headers = read_headers(
        spark, {uri for uris in uris_by_batch.values() for uri in uris}
    )
    for batch_id, uris in uris_by_batch.items():
        with _capture_batch_error(errors, batch_id):
            files_by_batch[batch_id] = BatchFiles(
                paths[batch_id], uris, shared_header(headers[uri] for uri in uris)
            )
    return files_by_batch, errors


def scan_batches(
    spark: SparkSession, files_by_batch: Mapping[BatchId, BatchFiles]
) -> Batches:
    key_schema = (
        "batch_id bigint"
        if all(isinstance(batch_id, int) for batch_id in files_by_batch)
        else "batch_id string"
    )
    catalog = create_metadata_df(
        spark,
        [
            {
                "batch_id": batch_id,
                "file_name": batch.path,
                "header_line": batch.header_line,
            }
            for batch_id, batch in files_by_batch.items()
        ],
        f"{key_schema}, feed string, file_name string, arrived_at timestamp_ntz, header_line string",
    )
    file_entries = [
        {"batch_id": batch_id, "uri": uri}
        for batch_id, batch in files_by_batch.items()
        for uri in batch.uris
    ]
    n_columns = 1 + max(
        ((batch.header_line or "").count(",") for batch in files_by_batch.values()),
        default=0,
    )
    cells = _read_cells(spark, [entry["uri"] for entry in file_entries], n_columns)
    joined_df = lookup_join(
        cells,
        create_metadata_df(spark, file_entries, f"{key_schema}, uri string"),
        "uri",
        "left",
    )
    unmatched_error = raise_error(concat(lit("file of no batch: "), "uri"))
    return Batches.from_records(
        catalog,
        joined_df.select(
            coalesce("batch_id", unmatched_error).alias("batch_id"), "cells"
        ),
    )


def find_failed_batches(
    error: Exception, files_by_batch: Mapping[BatchId, BatchFiles]
) -> list[BatchId]:
    """Return the ids of batches containing the file a job failed to read, or an empty list for other failures."""
    failed_uris = set(map(short_uri, _FAILED_FILE_PATTERN.findall(str(error))))
    return [
        batch_id
        for batch_id, batch in files_by_batch.items()
        if not failed_uris.isdisjoint(batch.uris)
    ]


def write_batches(
    catalog: DataFrame, lines: DataFrame, output_dir: str
) -> dict[int, str]:
    """Write landed batches to a new directory as CSV files with headers, and return each batch's path.

    Each task writes one file per batch in its partition, which avoids shuffling the lines.
    """
    text = col("line_text")
    # Readers skip whitespace-only lines, so append an empty cell to such headers and records.
    padded_line = (
        when(text.rlike(r"^[\x00-\x20]*+\z"), concat(text, lit(",")))
        .otherwise(text)
        .alias("line")
    )
    # Readers strip one byte order mark (BOM) from the start of a file, so double a header's leading BOM.
    header = when(
        ~is_blank(col("header_line")), regexp_replace("header_line", r"^\uFEFF", "$0$0")
    ).otherwise("")
    headers = dict(
        collect_metadata(
            catalog.withColumn("line_text", header).select("batch_id", padded_line),
            "batches",
        )
    )

    def add_headers(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_ids = set()
        for chunk in chunks:
            new_ids = list(set(chunk["batch_id"].unique().to_pylist()) - seen_ids)
            seen_ids.update(new_ids)
            yield pa.record_batch(
                [
                    new_ids,
                    [False] * len(new_ids),
                    [headers[new_id] for new_id in new_ids],
                ],
                schema=chunk.schema,
            )
            yield chunk

    records = lookup_join(
        lines.filter(~is_blank(text)), catalog.select("batch_id"), "batch_id", "semi"
    )
    records = records.select("batch_id", lit(True).alias("is_record"), padded_line)
    sorted_df = records.mapInArrow(add_headers, records.schema).sortWithinPartitions(
        "batch_id", "is_record"
    )
    sorted_df.drop("is_record").write.partitionBy("batch_id").text(output_dir)

    fs = FileSystem(catalog.sparkSession, output_dir)
    written_partitions = set(fs.folder_names(output_dir))
    for batch_id, line in headers.items():
        if f"batch_id={batch_id}" not in written_partitions:
            fs.publish_line(f"{output_dir}/batch_id={batch_id}/header.txt", line)
    return {
        batch_id: f"{escape_glob(output_dir)}/batch_id={batch_id}"
        for batch_id in headers
    }


@contextmanager
def _capture_batch_error(
    refused: dict[BatchId, Exception], batch_id: BatchId
) -> Iterator[None]:
    try:
        yield
    except UnreadableBatchError as error:
        refused[batch_id] = error


def _read_cells(
    spark: SparkSession, uris: Collection[str], n_columns: int
) -> DataFrame:
    """Read the first `n_columns` cells of each record by position, along with the source file URI."""
    if not uris:
        return create_metadata_df(spark, [], "uri string, cells array<string>")
    # With an extra column pruned, Spark pads short lines without taking its slow path for malformed records.
    *names, pruned_column = (f"c{index}" for index in range(n_columns + 1))
    schema = ", ".join(f"{name} string" for name in (*names, pruned_column))
    df = spark.read.options(**CSV_OPTIONS).csv(exact_paths(uris), schema)
    return df.select(
        col("_metadata.file_path").alias("uri"), array(*names).alias("cells")
    )
