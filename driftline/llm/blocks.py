"""Shuffle small integer records as compressed blocks, which is much smaller and faster than one row per record.

Records are stored in an int64 matrix of shape (n_fields, n_records).
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from driftline.llm.texts import ColumnMap

BLOCKS = "part bigint, kind int, block binary"
# The decoded blocks of one partition, as (kind, record batches) pairs in ascending order of kind.
BatchesByKind = Iterator[tuple[int, Iterator[np.ndarray]]]

_BATCH_RECORDS = 1 << 17
_SHAPE = "<III"
# Sentinel for a value that does not fit in three bytes.
_WIDE = (1 << 24) - 1


def encode_block(records: np.ndarray) -> bytes:
    """Encode values as deltas from their field's minimum. Small deltas are byte-shuffled and compressed; others stay raw."""
    minimums = records.min(axis=1, keepdims=True).clip(0)
    deltas = (records - minimums).view(np.uint64).ravel()
    overflow = deltas[deltas >= _WIDE]
    byte_planes = (
        np.minimum(deltas, _WIDE)
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)[:, :3]
        .T.ravel()
    )
    uncompressed = minimums.astype("<i8").tobytes() + overflow.astype("<u8").tobytes()
    return (
        struct.pack(_SHAPE, *records.shape, len(overflow))
        + uncompressed
        + pa.compress(byte_planes, "zstd", asbytes=True)
    )


def decode_block(block: bytes) -> np.ndarray:
    n_fields, n_records, n_overflow = struct.unpack_from(_SHAPE, block)
    body = memoryview(block)[struct.calcsize(_SHAPE) :]
    uncompressed = np.frombuffer(body, "<i8", n_fields + n_overflow)
    byte_planes = pa.decompress(
        body[uncompressed.nbytes :], 3 * n_fields * n_records, "zstd"
    )
    low, middle, high = np.frombuffer(byte_planes, np.uint8).reshape(3, -1)
    deltas = (high.astype(np.int32) << 16 | middle.astype(np.uint16) << 8 | low).astype(
        np.int64
    )
    deltas[deltas == _WIDE] = uncompressed[n_fields:]
    records = deltas.reshape(n_fields, n_records)
    records += uncompressed[:n_fields, None]
    return records


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort`, optimized for keys that differ in their high bits, such as hashes."""
    index_mask = (1 << len(keys).bit_length()) - 1
    order = np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask
    sorted_keys = keys[order]
    return (
        order[np.argsort(sorted_keys, kind="stable")]
        if (sorted_keys[1:] < sorted_keys[:-1]).any()
        else order
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.diff(values, prepend=~values[:1]))


def partition_into_blocks(
    records: np.ndarray, partition_ids: np.ndarray, kind: int = 0, order_by: int = 0
) -> ColumnMap:
    """Encode records as one `BLOCKS` row per partition. Sorting by the `order_by` field improves its compression."""
    order = np.lexsort(
        (
            records[order_by].astype(np.uint16),
            partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        )
    )
    starts = find_run_starts(partition_ids[order])
    blocks = [
        encode_block(records.take(indices, axis=1))
        for indices in np.split(order, starts)[1:]
    ]
    return {
        "part": partition_ids[order[starts]],
        "kind": [kind] * len(blocks),
        "block": blocks,
    }


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnMap]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields mappings of column name to values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [pa.array(columns[field.name], field.type) for field in arrow_schema],
                schema=arrow_schema,
            )

    return rows.mapInArrow(process_batches, schema)


def map_block_partitions(
    blocks: DataFrame,
    func: Callable[[int, BatchesByKind], Iterable[ColumnMap]],
    schema: str,
) -> DataFrame:
    """Shuffle `BLOCKS` rows by `part` and stream each group through `func`, which yields `schema` columns."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnMap]:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["part"].tolist(), batch["kind"].tolist(), batch["block"]
            )
        )
        for partition_id, partition_rows in groupby(rows, itemgetter(0)):
            rows_by_kind = groupby(partition_rows, itemgetter(1))
            yield from func(
                partition_id,
                (
                    (kind, _iter_batches(map(itemgetter(2), group)))
                    for kind, group in rows_by_kind
                ),
            )

    return map_batches(
        blocks.repartition("part").sortWithinPartitions("part", "kind"),
        process_partition,
        schema,
    )


def _iter_batches(blocks: Iterable[pa.BinaryScalar]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for block in blocks:
        buffer.append(decode_block(block.as_py()))
        n_buffered += buffer[-1].shape[1]
        if n_buffered >= _BATCH_RECORDS:
            batch = np.hstack(buffer)
            buffer = []
            n_buffered = 0
            yield batch
    if buffer:
        yield np.hstack(buffer)
