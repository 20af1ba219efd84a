"""Read and write UTF-8 CSV with headers. A batch is a file, or a directory or glob of files sharing a header."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from operator import and_
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_csv, lit, posexplode_outer, when
from pyspark.sql.types import StructType

from driftline.errors import UnreadableBatchError
from driftline.functions.names import column
from driftline.functions.text_types import (
    ALL_TYPES_MASK,
    SQL_TYPES,
    compatible_type_mask,
    is_exact_as_double,
    narrowest_type,
)
from driftline.functions.times import instant_to_utc_ntz
from driftline.functions.values import TIME_OF_DAY_PATTERN, DATE
from driftline.sources.csv_headers import read_headers, list_batch_files, shared_header

# Use RFC 4180 quoting and preserve whitespace. By default Spark escapes with a backslash and trims on write.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_OFFSET_TIMESTAMP_PATTERN = (
    rf"^{DATE}[ T]{TIME_OF_DAY_PATTERN}(?:\.\d++)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    infer: bool = True,
    text_columns: Iterable[str] = (),
    **options: Any,
) -> DataFrame:
    """Read one batch under its own header. Reading fails if its files have different headers.

    Types come from `schema`, or else are inferred from all cells by the rules of `text_types`; with
    `infer=False` every cell stays text. So does a column of numbers that doubles would change, and any of
    `text_columns`, for values such as `007`. Times with an offset become clock readings in UTC. Without a
    `schema`, a column whose name is empty or repeats an earlier one is left out. `options` go to Spark's reader.
    """
    options = {**CSV_OPTIONS, "timeZone": "UTC", **options}
    if schema is not None:
        return spark.read.options(**{"enforceSchema": False, **options}).csv(
            path, schema
        )
    df = _read_as_text(spark, path, options)
    excluded_names = {name.lower() for name in text_columns}
    columns_to_infer = [
        name for name in df.columns if infer and name.lower() not in excluded_names
    ]
    casts = _infer_column_casts(df, columns_to_infer) if columns_to_infer else {}
    return df.withColumns(casts) if casts else df


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory, one file with a header per task, preserving whitespace and microseconds."""
    df.write.options(
        **CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        # A single unquoted empty cell would be a blank line, which readers skip.
        quoteAll=len(df.columns) == 1,
    ).csv(path)


def _read_as_text(spark: SparkSession, path: str, options: dict[str, Any]) -> DataFrame:
    try:
        schema = spark.read.options(**options).csv(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise UnreadableBatchError(f"no files at {path}") from error
        raise
    # Spark validates each file's header on read, but cannot once it has renamed an empty or
    # duplicate column name, which it does by appending the column position.
    may_be_renamed = any(
        name.endswith(str(position)) for position, name in enumerate(schema.names)
    )
    df = spark.read.options(**options).csv(path, schema, enforceSchema=may_be_renamed)
    if not (may_be_renamed and options["header"]):
        return df

    header_line = shared_header(
        read_headers(spark, list_batch_files(spark, path)).values()
    )
    parsed_header = from_csv(
        lit(header_line),
        schema.toDDL(),
        {key: str(value) for key, value in options.items()},
    )
    columns = {}
    for spark_name, source_name in zip(
        schema.names, spark.range(1).select(parsed_header).first()[0]
    ):
        if source_name:
            columns.setdefault(
                source_name.lower(), column(spark_name).alias(source_name)
            )
    return df.select(*columns.values())


def _infer_column_casts(df: DataFrame, names: list[str]) -> dict[str, Column]:
    """Infer types for the string columns `names` in one scan, and return casts for those that convert safely."""
    cell, type_mask = col("cell"), col("types")
    profiles_df = (
        df.select(posexplode_outer(array(*map(column, names))).alias("no", "cell"))
        .withColumn("types", compatible_type_mask(cell))
        .select(
            "no",
            "types",
            is_exact_as_double(cell),
            when(type_mask == 0, cell.rlike(_OFFSET_TIMESTAMP_PATTERN)),
        )
        .toDF("no", "types", "is_exact", "has_offset")
        .distinct()
    )
    profiles_by_column = defaultdict(list)
    for profile in profiles_df.collect():
        if profile.types != ALL_TYPES_MASK:
            profiles_by_column[names[profile.no]].append(profile)

    casts = {}
    for name, profiles in profiles_by_column.items():
        type_name = narrowest_type(
            reduce(and_, (profile.types for profile in profiles))
        )
        if all(profile.has_offset for profile in profiles):
            casts[name] = instant_to_utc_ntz(column(name).try_cast("timestamp"))
        elif type_name != "double" or all(profile.is_exact for profile in profiles):
            casts[name] = column(name).cast(SQL_TYPES[type_name])
    return casts
