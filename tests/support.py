"""Test helpers for comparing results against DuckDB and inspecting query plans."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from driftline.sources.batches import Batches
from driftline.sources.scratch import create_metadata_df
from tests.awkward_tables import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the landing tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted deterministically by value."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)),
        key=lambda row: [*map(_sort_key, row)],
    )


def assert_results_equal(result: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, with a small tolerance for doubles."""
    actual = result.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    mismatches = [
        (a, b)
        for a, b in zip(collect_sorted_rows(actual), collect_sorted_rows(expected))
        if not all(map(_values_match, a, b))
    ]
    assert not mismatches[:3]


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with multiple partitions so that tests exercise merging of partial results."""
    column_names = StructType.fromDDL(schema).names
    return create_metadata_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).repartition(3)


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: list,
    data_type: str = "string",
) -> list:
    """Apply a Spark column function to `values` and return the results in input order."""
    df = frame(spark, f"no int, value {data_type}", enumerate(values))
    return (
        df.select("no", function(col("value")))
        .toArrow()
        .sort_by("no")
        .column(1)
        .to_pylist()
    )


def create_batches(spark: SparkSession, files: dict[int, tuple]) -> Batches:
    """Create landed batches from a mapping of batch ID to `(file_name, header, *lines)`. Lower IDs arrive first."""
    catalog = [
        (batch_id, "feed", name, datetime(2024, 1, batch_id), header)
        for batch_id, (name, header, *_) in files.items()
    ]
    lines = [
        (batch_id * 100 + offset, batch_id, line)
        for batch_id, file in files.items()
        for offset, line in enumerate(file[2:])
    ]
    return Batches.from_lines(
        frame(spark, SCHEMAS["csv_batches"], catalog),
        frame(spark, SCHEMAS["csv_lines"], lines),
    )


def create_json_bodies_df(
    spark: SparkSession, bodies: Iterable[str | None]
) -> DataFrame:
    """Create a `trip_documents` DataFrame of JSON bodies for a single load, with IDs starting at 0."""
    rows = (
        (doc_id, "load", datetime(2024, 1, 1), body)
        for doc_id, body in enumerate(bodies)
    )
    return frame(spark, SCHEMAS["trip_documents"], rows)


def write_file(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def data_files(directory: Path | str) -> dict[Path, bytes]:
    """Return the contents of every Parquet file under `directory`, keyed by path."""
    return {path: path.read_bytes() for path in Path(directory).rglob("*.parquet")}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.6e}"))
    return (0, 0) if value is None else (1, value)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=1e-9, abs_tol=1e-12
        )
    return a == b
