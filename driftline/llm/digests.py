"""Compute conversation digests incrementally, without concatenating their parts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2
from pyspark.sql.pandas.types import to_arrow_schema


def digest_parts(
    parts: DataFrame, text_columns: list[str], count_columns: list[str]
) -> DataFrame:
    """For each `conv_id`, return the hex SHA-256 of each text column in `part` order and the sum of each count column.

    SHA-256 must be computed sequentially, so the parts of an `is_long` conversation are streamed
    through the hasher one at a time. Text and count values must not be null.
    """
    digests = (sha2(name, 256).alias(name) for name in text_columns)
    short_digests = parts.where(~col("is_long")).select(
        "conv_id", *digests, *(col(name).cast("bigint") for name in count_columns)
    )
    long_parts = parts.where("is_long").select(
        "conv_id",
        "part",
        *(col(name).cast("binary") for name in text_columns),
        *count_columns,
    )
    if long_parts.isEmpty():
        return short_digests
    arrow_schema = to_arrow_schema(short_digests.schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        )
        for conv_id, conv_rows in groupby(rows, lambda row: row["conv_id"]):
            hashers, sums = {
                name: hashlib.sha256() for name in text_columns
            }, dict.fromkeys(count_columns, 0)
            for row in conv_rows:
                sums = {name: total + row[name] for name, total in sums.items()}
                for name, hasher in hashers.items():
                    hasher.update(row[name])
            hex_digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **hex_digests, **sums}], arrow_schema
            )

    sorted_parts = long_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return short_digests.unionByName(
        sorted_parts.mapInArrow(digest_partition, short_digests.schema)
    )
