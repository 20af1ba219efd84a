"""Deduplicate, backfill, migrate and merge stored JSON documents.

Inputs have the columns `document_id`, `load_name`, `stored_at` and `body`. Fields that a job does not
modify are preserved verbatim.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_intersect,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lit,
    lower,
    octet_length,
    sort_array,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from driftline.functions.codes import decode
from driftline.functions.json_text import (
    content_digest,
    join_members,
    struct_to_members,
    split_members,
    set_member_integer,
    rename_member,
    normalize_numbers,
)
from driftline.functions.names import lowercase_names
from driftline.functions.values import whole_number
from driftline.joins import lookup_join
from driftline.operators.documents import (
    parse_documents,
    field_value_as_text,
    with_typed_fields,
)
from driftline.operators.features import (
    DERIVED_TYPES,
    RATE_CODE,
    TIME_COLUMNS,
    enrich_trips,
)
from driftline.sources.scratch import materialize

_SAMPLE_FRACTION = 0.01
_MERGED_BYTES_PER_TASK = 32 << 20
# Per-field overhead, excluding its text, when fields are exploded into rows and sorted.
_BYTES_PER_FIELD = 100


def drop_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate documents by content, keeping the earliest stored one unchanged and adding `n_copies`.

    Comparison ignores field order, whitespace, escaping and number formatting. Partial aggregation keeps
    one candidate per digest in each task before the shuffle, so this scales to any number of duplicates.
    Invalid documents pass through with a null `n_copies`.
    """
    rows = rows.drop("n_copies")
    is_valid = col("names").isNotNull()
    normalized = rows.withColumn("comparable", normalize_numbers(col("body")))
    sortable_row = struct(
        "stored_at", "document_id", struct(*rows.columns).alias("row")
    )
    return (
        parse_documents(normalized, "comparable", keep_invalid=True)
        .groupBy(
            content_digest(col("names"), col("values")),
            when(~is_valid, col("document_id")),
        )
        .agg(
            F.min(sortable_row).alias("first"),
            F.sum(when(is_valid, 1)).alias("n_copies"),
        )
        .select("first.row.*", "n_copies")
    )


def backfill_features(rows: DataFrame) -> DataFrame:
    """Recompute the five derived fields of every document; `n_replaced` counts those that already existed.

    Invalid documents pass through with a null `n_replaced`.
    """
    rows = rows.drop("n_replaced")
    documents = _with_serialized_fields(parse_documents(rows, keep_invalid=True))
    trips = enrich_trips(
        with_typed_fields(documents, f"{TIME_COLUMNS}, {RATE_CODE} int")
    )
    source_members = F.filter(
        "members", lambda _, index: ~get("keys", index).isin(list(DERIVED_TYPES))
    )
    new_body = join_members(
        array_append(source_members, struct_to_members(struct(*DERIVED_TYPES)))
    )
    n_replaced = array_size(array_intersect("keys", lit(list(DERIVED_TYPES))))
    return trips.withColumn("body", coalesce(new_body, "body")).select(
        *rows.columns, n_replaced.alias("n_replaced")
    )


def migrate_fields(
    rows: DataFrame, rename_map: Mapping[str, str], integer_fields: Sequence[str]
) -> DataFrame:
    """Rename fields using `rename_map`, then cast `integer_fields` to integers, or null if the cast fails.

    A rename is skipped if another field has, or would get, the target name. `n_conflicts` counts skipped
    renames and `n_renamed` counts applied ones. Invalid documents pass through with null counts.
    """

    def null_if_conflicting(target_name: Column, index: Column) -> Column:
        target_key = lower(target_name)
        conflicts = F.filter(
            "keys",
            lambda key, i: (i != index)
            & ((key == target_key) | (get("target_keys", i) == target_key)),
        )
        return when(target_name.isNotNull() & (F.size(conflicts) == 0), target_name)

    def migrate_member(member: Column, index: Column) -> Column:
        new_name = get("new_names", index)
        renamed = when(new_name.isNull(), member).otherwise(
            rename_member(member, new_name)
        )
        is_integer = coalesce(lower(new_name), get("keys", index)).isin(
            [key.lower() for key in integer_fields]
        )
        int_value = whole_number(field_value_as_text(index), "int")
        return when(is_integer, set_member_integer(renamed, int_value)).otherwise(
            renamed
        )

    rows = rows.drop("n_renamed", "n_conflicts")
    n_targets, n_renamed = (
        array_size(array_compact(name)) for name in ("targets", "new_names")
    )
    return (
        _with_serialized_fields(parse_documents(rows, keep_invalid=True))
        .withColumn(
            "targets", transform("names", lambda name: decode(name, rename_map))
        )
        .withColumn("target_keys", lowercase_names(col("targets")))
        .withColumn("new_names", transform("targets", null_if_conflicting))
        .withColumn(
            "body", coalesce(join_members(transform("members", migrate_member)), "body")
        )
        .select(
            *rows.columns,
            n_renamed.alias("n_renamed"),
            (n_targets - n_renamed).alias("n_conflicts"),
        )
    )


def merge_versions(rows: DataFrame, key: str = "trip_id") -> DataFrame:
    """Merge documents into one `body` per integer `key`, taking each field from the latest version that has it.

    The result also has `n_documents` and `last_document_id`.

    Whole documents are shuffled once into size-bounded partitions, and only then exploded into fields.
    Skewed keys skip this repartition and use map-side partial aggregation instead.
    Skew is estimated from a sample, which affects only the execution plan, not the result.
    """
    size = octet_length("body") + _BYTES_PER_FIELD * F.size("keys")
    sampled = _extract_document_versions(rows.sample(_SAMPLE_FRACTION, seed=0), key)
    key_sizes = sampled.groupBy(key).agg(
        (F.sum(size) / _SAMPLE_FRACTION).alias("_n_bytes")
    )
    is_skewed = col("_n_bytes") > _MERGED_BYTES_PER_TASK / 4
    n_bytes, n_skewed = key_sizes.agg(
        zeroifnull(F.sum("_n_bytes")), count_if(is_skewed)
    ).first()
    n_partitions = max(
        int(n_bytes // _MERGED_BYTES_PER_TASK) + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )

    versions = _extract_document_versions(rows, key)
    if not n_skewed:
        return _merge_fields(versions.repartition(n_partitions, key), key)
    versions = materialize(versions)
    skewed_keys = materialize(key_sizes.filter(is_skewed).select(key))
    non_skewed = lookup_join(versions, skewed_keys, key, "anti").repartition(
        n_partitions, key
    )
    return _merge_fields(non_skewed, key).union(
        _merge_fields(lookup_join(versions, skewed_keys, key, "semi"), key)
    )


def _extract_document_versions(rows: DataFrame, key: str) -> DataFrame:
    """Return the documents with an integer `key` field, projected to the columns needed for merging."""
    documents = with_typed_fields(parse_documents(rows), f"`{key}` bigint").filter(
        col(key).isNotNull()
    )
    return documents.select(key, "stored_at", "document_id", "keys", "body")


def _merge_fields(versions: DataFrame, key: str) -> DataFrame:
    """Merge `versions`, keeping each field's latest value. Needs no shuffle if they are partitioned by `key`."""
    fields = inline(
        arrays_zip(col("keys").alias("field_key"), col("members").alias("member"))
    )
    latest_fields = (
        _with_serialized_fields(versions)
        .select(key, "stored_at", "document_id", fields)
        .groupBy(key, "field_key")
        .agg(
            F.max(struct("stored_at", "document_id", "member")).alias("last"),
            count("*").alias("n"),
        )
    )
    # Every version has the key field, so the maximum field count equals the number of versions.
    return latest_fields.groupBy(key).agg(
        F.max("n").alias("n_documents"),
        F.max("last")["document_id"].alias("last_document_id"),
        join_members(sort_array(collect_list(trim("last.member")))).alias("body"),
    )


def _with_serialized_fields(documents: DataFrame) -> DataFrame:
    """Add `members`, the raw JSON text of each field, to parsed documents."""
    members = when(col("keys").isNotNull(), split_members(col("body"), F.size("keys")))
    return documents.withColumn("members", members)
