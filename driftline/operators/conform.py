"""Conform typed batches to the schema that downstream consumers expect."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, raise_error, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from driftline.errors import MissingColumnsError
from driftline.functions.names import column
from driftline.functions.times import parse_time
from driftline.functions.values import safe_cast, is_cast_failure
from driftline.sources.scratch import collect_metadata

Schema = StructType | str

# Type names in the `expected_columns` table that are validated. Any other type accepts all strings.
CHECKED_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampNTZType(),
}

MAX_CONFIGURED_NAMES = 10_000


@dataclass(frozen=True)
class ExpectedColumn:
    """One column of the schema that downstream consumers expect."""

    name: str
    data_type: str
    is_required: bool = False


def expected_columns(config_df: DataFrame) -> list[ExpectedColumn]:
    """Collect the schema defined in the `expected_columns` table, ordered by `column_no`."""
    rows = collect_metadata(config_df, "expected columns", MAX_CONFIGURED_NAMES)
    rows.sort(key=lambda row: row.column_no)
    return [
        ExpectedColumn(row.column_name, row.data_type, row.is_required) for row in rows
    ]


def current_names(renames: DataFrame) -> dict[str, str]:
    """Map each old name in the `column_renames` table to its current name, following renames transitively.

    Names whose rename chain leads to a cycle cannot be resolved and are omitted.
    """
    rename_map = dict(
        collect_metadata(
            renames["old_name", "new_name"], "renames", MAX_CONFIGURED_NAMES
        )
    )
    resolved = {}
    for old_name in rename_map:
        name, seen = old_name, set()
        while name in rename_map and name not in seen:
            seen.add(name)
            name = rename_map[name]
        if name not in rename_map:
            resolved[old_name] = name
    return resolved


def find_columns(df: DataFrame, names: Iterable[str]) -> list[StructField]:
    """Look up fields by name, ignoring case. Raise `MissingColumnsError` listing any that are missing."""
    source_fields, names = _fields_by_lowercase_name(df), list(names)
    if missing := [name for name in names if name.lower() not in source_fields]:
        raise MissingColumnsError(missing)
    return [source_fields[name.lower()] for name in names]


def cast_column(
    source: StructField,
    target: DataType,
    strict: bool = False,
    pattern: str | None = None,
) -> Column:
    """Cast the column `source` to `target`. Invalid values become null, or raise an error if `strict`.

    If `pattern` is given, strings are parsed with that datetime pattern instead of the default format.
    """
    value = column(source.name)
    if pattern is not None and isinstance(source.dataType, StringType):
        result = parse_time(value, pattern).cast(target)
    else:
        result = safe_cast(value, source.dataType, target)
    if not strict or source.dataType == target:
        return result
    message = concat(
        lit(f"{source.name} is not a valid {target.simpleString()}: "),
        value.cast("string"),
    )
    return when(is_cast_failure(value, result), raise_error(message)).otherwise(result)


def select_expected(
    df: DataFrame,
    schema: Schema,
    required: Iterable[str] = (),
    keep_extra: bool = False,
) -> DataFrame:
    """Select columns in the order and casing of `schema`, filling missing optional ones with typed nulls."""
    find_columns(df, required)
    source_fields = _fields_by_lowercase_name(df)
    selected_cols = []
    for target in _to_struct_type(schema):
        source = source_fields.pop(target.name.lower(), None)
        value = (
            lit(None).cast(target.dataType) if source is None else column(source.name)
        )
        selected_cols.append(value.alias(target.name))
    extra_cols = (
        [column(field.name) for field in source_fields.values()] if keep_extra else []
    )
    return df.select(*selected_cols, *extra_cols)


def cast_expected(
    df: DataFrame,
    schema: Schema,
    strict: bool = False,
    formats: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast the columns named in `schema` to their expected types, leaving other columns unchanged.

    `formats` maps expected column names to datetime patterns that override the default format.
    """
    source_fields = _fields_by_lowercase_name(df)
    formats = formats or {}
    casts = {}
    for target in _to_struct_type(schema):
        source = source_fields.get(target.name.lower())
        if source is not None and source.dataType != target.dataType:
            casts[source.name] = cast_column(
                source, target.dataType, strict, formats.get(target.name)
            )
    return df.withColumns(casts) if casts else df


def conform(
    df: DataFrame, schema: Schema, required: Iterable[str] = (), strict: bool = False
) -> DataFrame:
    """Select and cast columns to match `schema` exactly. This operation is idempotent."""
    schema = _to_struct_type(schema)
    return cast_expected(select_expected(df, schema, required), schema, strict)


def union_layouts(
    layouts: Mapping[str, DataFrame], schema: Schema, required: Iterable[str] = ()
) -> DataFrame:
    """Conform and union batches with different layouts, recording each layout's name in `layout`."""
    schema, required = _to_struct_type(schema), list(required)
    dfs = (
        conform(df, schema, required).select(lit(name).alias("layout"), "*")
        for name, df in layouts.items()
    )
    return reduce(DataFrame.union, dfs)


def _to_struct_type(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _fields_by_lowercase_name(df: DataFrame) -> dict[str, StructField]:
    return {field.name.lower(): field for field in df.schema}
