"""Helpers for processing whole texts with NumPy in size-bounded chunks and filtering documents by the results."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from driftline.joins import lookup_join
from driftline.llm.hash_arrays import MULTIPLIER

ColumnMap = Mapping[str, Any]
# Receives a chunk's texts as UTF-8 bytes, along with the chunk's other columns.
TextBatchFn = Callable[[list[bytes], pa.RecordBatch], ColumnMap]

# Small enough that a chunk's arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 20
_ASCII_SEPARATOR_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = re.compile(r"[^\x00-\x7f\w]")


def map_texts(
    docs: DataFrame,
    batch_fn: TextBatchFn,
    schema: str,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Apply `batch_fn` to chunks of texts and return the `carry` columns followed by its `schema` columns.

    `carry` lists the columns to pass through and defaults to all except `text`.

    `batch_fn` normally returns one value per text. To return a different number, it must add a `row` column with
    the index of each value's source text, unless no columns are passed through.
    """
    non_text_columns = [name for name in docs.columns if name != "text"]
    passthrough_columns = non_text_columns if carry is None else list(carry)
    computed_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(computed_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_size(
                batch, pc.binary_length(batch["text"]).to_numpy(), _CHUNK_BYTES
            ):
                result = batch_fn(chunk["text"].to_pylist(), chunk)
                passthrough_arrays = [
                    chunk[name].take(result["row"]) if "row" in result else chunk[name]
                    for name in passthrough_columns
                ]
                computed_arrays = [
                    pa.array(result[field.name], field.type) for field in arrow_schema
                ]
                yield pa.record_batch(
                    passthrough_arrays + computed_arrays,
                    names=passthrough_columns + arrow_schema.names,
                )

    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    output_schema = StructType(
        [*(docs.schema[name] for name in passthrough_columns), *computed_schema]
    )
    return docs.select(*non_text_columns, text_bytes.alias("text")).mapInArrow(
        process_batches, output_schema
    )


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices whose `sizes` sum to about `target_size`. Oversized rows are never split."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(sizes)]
    ):
        yield batch.slice(start, end - start)


def rows_to_columns(
    rows: Sequence[Sequence[Any]], names: Sequence[str]
) -> dict[str, list[Any]]:
    return {name: [row[i] for row in rows] for i, name in enumerate(names)}


def decoded(text: bytes) -> str:
    return text.decode(errors="replace")


def extract_words(text: str) -> list[str]:
    """Split `text` into lowercase alphanumeric tokens."""
    lowered = (
        text.lower()
        if text.isascii()
        else _NON_ASCII_SEPARATOR_PATTERN.sub(" ", text.lower())
    )
    return lowered.encode().translate(_ASCII_SEPARATOR_TABLE).decode().split()


def hash_words(texts: Sequence[Sequence[str | bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes for all texts, and the word count of each text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(texts)),
        np.uint64,
        lengths.sum(),
    )
    return hashes.view(np.int64), lengths


def family_of(text: bytes) -> int:
    """Return the MinHash of the text's 24-byte shingles, shared by exact duplicates and most near-duplicates."""
    padded = text.ljust(24)
    window_hashes = (
        np.ndarray((len(padded) - 7,), "<i8", padded, strides=(1,)) * MULTIPLIER
    )
    return int(
        (
            (window_hashes[:-16] * MULTIPLIER + window_hashes[8:-8]) * MULTIPLIER
            + window_hashes[16:]
        ).min()
    )


def content_hash(*columns: str) -> Column:
    """Hash `columns` to distinguish rows that share a `doc_id`, so results join back to the correct row."""
    return xxhash64(*columns).alias("content_hash")


def match_documents(
    docs: DataFrame,
    doc_keys: DataFrame,
    how: str,
    content_columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Filter `docs` with a `semi` or `anti` join against `doc_keys` on `doc_id` and `content_hash`.

    The texts are only shuffled if `doc_keys` is too large to broadcast.
    """
    join_keys = doc_keys.select(
        col("doc_id").alias("listed_id"), col("content_hash").alias("listed_hash")
    )
    join_condition = col("doc_id").eqNullSafe(join_keys["listed_id"]) & (
        content_hash(*content_columns) == join_keys["listed_hash"]
    )
    return lookup_join(docs, join_keys, join_condition, how)
