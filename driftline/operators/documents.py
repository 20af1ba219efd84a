"""Parsing, querying and profiling of documents with heterogeneous schemas.

`parse_documents` parses each document once, whether it is JSON text or comes from a `Collection`, and
the other functions build on its output. Per-load functions expect the columns of `trip_documents`.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    from_json,
    get,
    inline,
    inline_outer,
    is_variant_null,
    lag,
    lit,
    map_keys,
    map_values,
    nullif,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, StringType, StructType

from driftline.functions.json_text import (
    has_inexact_numbers,
    parse_fields,
    shorten_long_numbers,
    split_members,
    stored_type,
    value_type,
    written_value,
)
from driftline.functions.names import column, index_of, lowercase_names
from driftline.functions.values import cast_text_columns
from driftline.joins import lookup_join
from driftline.operators.ordered import exact_quantiles, integer_blocks
from driftline.sources.scratch import collect_metadata, materialize

PARSED_COLUMNS = ("names", "keys", "values", "exact_texts")

# String and boolean columns require a matching JSON type. Numbers and timestamps are cast from their text.
_NATIVE_JSON_TYPES = {StringType(): "string", BooleanType(): "boolean"}


def parse_documents(
    df: DataFrame, source: str = "body", keep_invalid: bool = False
) -> DataFrame:
    """Parse top-level fields into the array columns `names`, `keys` (lowercased names) and `values`.

    `source` is a JSON string or VARIANT column. Rows where it is not a single object are dropped, or
    get null arrays if `keep_invalid` is set. The few documents that may have lost numeric precision
    during parsing also get `exact_texts`, which takes precedence in `field_value_as_text`.
    """
    is_text = isinstance(df.schema[source].dataType, StringType)
    fields = (
        parse_fields(column(source))
        if is_text
        else column(source).try_cast("map<string,variant>")
    )

    def to_arrays(field_map: Column) -> Column:
        names = map_keys(field_map)
        return struct(
            names.alias("names"),
            lowercase_names(names).alias("keys"),
            map_values(field_map).alias("values"),
        )

    # Unlike a projection, a generator is not inlined into downstream filters, so nothing is parsed twice.
    generator = inline_outer if keep_invalid else inline
    parsed_df = df.select(
        "*", generator(transform(array_compact(array(fields)), to_arrays))
    )
    exact_texts = (
        when(has_inexact_numbers(column(source)), raw_json_values(source))
        if is_text
        else lit(None)
    )
    return parsed_df.withColumn("exact_texts", exact_texts.cast("array<string>"))


def raw_json_values(source: str = "body") -> Column:
    """Return the `written_value` of each field in a document parsed from JSON text."""
    names = col("names")
    return when(
        names.isNotNull(),
        transform(split_members(column(source), F.size(names)), written_value),
    )


def field_value_as_text(index: Column) -> Column:
    """Return a parsed field's value as text, with strings unescaped and numbers at full precision."""
    return coalesce(get("exact_texts", index), get("values", index).cast("string"))


def field(name: str) -> Column:
    """Look up a parsed field's VARIANT value case-insensitively. Return SQL null if it is missing."""
    return get("values", index_of(col("keys"), name))


def has_field(name: str) -> Column:
    """Return whether a parsed document contains the field, even if its value is null."""
    return array_contains("keys", name.lower())


def with_typed_fields(documents: DataFrame, schema: str) -> DataFrame:
    """Add one typed column per field of `schema`, with null for missing or incompatible values.

    Numbers may be JSON numbers or strings, so 2, 2.0 and "2" all cast to the same integer.
    """
    target_types = {
        schema_field.name: schema_field.dataType
        for schema_field in StructType.fromDDL(schema)
    }
    text_cols = {}
    for name, target_type in target_types.items():
        if json_type := _NATIVE_JSON_TYPES.get(target_type):
            text_cols[name] = when(
                value_type(field(name)) == json_type, field(name).cast("string")
            )
        else:
            text_cols[name] = field_value_as_text(index_of(col("keys"), name))
    return cast_text_columns(documents.withColumns(text_cols), target_types)


def find(documents: DataFrame, schema: str, condition: Column) -> DataFrame:
    """Filter parsed documents by a `condition` on the typed fields of `schema`."""
    return with_typed_fields(documents, schema).filter(condition)


def explode_field_types(df: DataFrame, source: str = "body") -> DataFrame:
    """Explode documents into one row per top-level field, with `field_name`, `value_type` and the other columns."""
    is_text = isinstance(df.schema[source].dataType, StringType)
    if is_text:
        df = df.withColumn(source, shorten_long_numbers(column(source)))
    pairs = arrays_zip(
        col("names").alias("field_name"), col("values").alias("value_type")
    )
    fields_df = (
        parse_documents(df, source)
        .select("*", inline(pairs))
        .drop(source, *PARSED_COLUMNS)
    )
    return fields_df.withColumn(
        "value_type", (value_type if is_text else stored_type)(col("value_type"))
    )


def count_fields(
    df: DataFrame, group: str = "load_name", source: str = "body"
) -> DataFrame:
    """Count documents by group, field and value type, flagging type conflicts across the whole dataset."""
    counts_df = (
        explode_field_types(df, source)
        .groupBy(group, "field_name", "value_type")
        .agg(count("*").alias("n_documents"))
    )
    non_null_type = nullif("value_type", lit("null"))
    field_window = Window.partitionBy("field_name")
    is_consistent = (
        F.min(non_null_type)
        .over(field_window)
        .eqNullSafe(F.max(non_null_type).over(field_window))
    )
    return counts_df.withColumn("has_conflict", ~is_consistent)


def first_document_per_load(df: DataFrame) -> DataFrame:
    """Return the `document_id` and `body` of the earliest stored valid document in each load."""
    row_number = F.row_number().over(
        Window.partitionBy("load_name").orderBy("stored_at", "document_id")
    )
    # Spark applies the row number limit before the shuffle, so each task emits one row per load.
    earliest_df = (
        parse_documents(df).withColumn("place", row_number).filter(col("place") == 1)
    )
    return earliest_df.select("load_name", "document_id", "body")


def count_shapes(df: DataFrame) -> DataFrame:
    """Return each distinct set of field names with its document count and `stored_at` range."""
    return (
        parse_documents(df)
        .groupBy(array_join(sort_array("names"), "|").alias("shape"))
        .agg(
            count("*").alias("n_documents"),
            count_distinct("load_name").alias("n_loads"),
            F.min("stored_at").alias("first_stored"),
            F.max("stored_at").alias("last_stored"),
            F.min("document_id").alias("example_document_id"),
        )
    )


def field_coverage(df: DataFrame, shift_percent: int = 25) -> DataFrame:
    """Count missing, null and non-null values per load for every field in the collection.

    `is_shift` flags a fill rate that differs from the previous load's by more than `shift_percent` points.
    """
    load_size = col("size")
    n_filled = col("n_filled")
    field_window = Window.partitionBy("field_name").orderBy("load_no")
    prev_load_size = lag(load_size).over(field_window)
    prev_n_filled = lag(n_filled).over(field_window)

    def multiply(a: Column, b: Column) -> Column:
        return a.cast("decimal(16,0)") * b.cast("decimal(16,0)")

    # Cross-multiply to compare the two fill rates without rounding error.
    scaled_diff = F.abs(
        multiply(n_filled, prev_load_size) - multiply(prev_n_filled, load_size)
    )
    return _field_presence(df).select(
        "load_name",
        "field_name",
        (load_size - col("n_null") - n_filled).alias("n_missing"),
        "n_null",
        n_filled,
        (n_filled / load_size).alias("filled_share"),
        (prev_n_filled / prev_load_size).alias("previous_share"),
        coalesce(
            scaled_diff * 100 > multiply(load_size, prev_load_size) * shift_percent,
            lit(False),
        ).alias("is_shift"),
    )


def _field_presence(df: DataFrame) -> DataFrame:
    """Return `load_no`, `size`, `n_null` and `n_filled` for every combination of field and load."""
    # Append a null key to each document as a sentinel, so the same scan also counts documents per load.
    entries = posexplode(array_append("keys", lit(None).cast("string"))).alias(
        "index", "field_name"
    )
    is_null = is_variant_null(get("values", col("index")))
    counts_df = materialize(
        parse_documents(df)
        .select("load_name", "stored_at", "values", entries)
        .groupBy("load_name", "field_name")
        .agg(
            count_if(is_null).alias("n_null"),
            count_if(~is_null).alias("n_filled"),
            F.min("stored_at").alias("first_stored"),
        )
    )
    is_load_total = col("field_name").isNull()
    loads = collect_metadata(
        counts_df.filter(is_load_total).select("first_stored", "load_name", "n_filled"),
        "loads",
    )
    numbered_loads = [
        {"load_no": i, "load_name": name, "size": size}
        for i, (_, name, size) in enumerate(sorted(loads))
    ]
    all_loads = from_json(
        lit(json.dumps(numbered_loads)),
        "array<struct<load_no int, load_name string, size bigint>>",
    )
    combinations_df = (
        counts_df.filter(~is_load_total)
        .select("field_name")
        .distinct()
        .select("*", inline(all_loads))
    )
    return combinations_df.join(counts_df, ["load_name", "field_name"], "left").fillna(
        0, ["n_null", "n_filled"]
    )


def sample_by_load(df: DataFrame, percent: int = 5) -> DataFrame:
    """Return a stratified sample of exactly `percent` of each load's documents, rounded up, with `n_in_load`.

    Documents with the lowest `document_id` hashes are selected, so the sample is independent of row
    order and partitioning. xxHash64 is a permutation of the 64-bit integers, which rules out ties.
    """
    id_hash = xxhash64("document_id")
    thresholds_df = exact_quantiles(
        parse_documents(df).withColumn("ticket", id_hash),
        ["load_name"],
        "ticket",
        {"last_ticket": percent},
        blocks=lambda value: integer_blocks(value, bits=50),
    )
    sampled_df = lookup_join(df, materialize(thresholds_df), "load_name").filter(
        id_hash <= col("last_ticket")
    )
    return parse_documents(sampled_df).select(*df.columns, col("n").alias("n_in_load"))
