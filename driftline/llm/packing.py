"""Pack document chunks into training sequences with bounded-space best-fit bin packing (Csirik and Johnson, 2001).

Chunks are hash-partitioned into streams of bounded size, which are packed in parallel. Packing is online: each
chunk is placed once and never moved. A stream is processed in waves of about as many chunks as there are open
bins, each sorted by descending length, so that short chunks can fill the bins of long ones before they close.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType, NumericType, StringType, StructType

from driftline.functions.names import column
from driftline.sources.scratch import materialize_counting

_STREAM_SHIFT = 32


class OpenBins:
    """Track up to `max_open` open bins. Bit `n` of a bitmask is set if any bin has exactly `n` free slots."""

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._free_bits = 0
        self._by_free: defaultdict[int, deque[int]] = defaultdict(deque)
        self._n_open = self._n_made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk in the best-fitting bin and return the bin ID and offset.

        Ties are broken in FIFO order. If no bin fits, open a new one, closing the fullest if `max_open` is reached.
        """
        if fitting_bits := self._free_bits >> length:
            free_space = length + _lowest_set_bit(fitting_bits)
            bin_id = self._take(free_space)
        else:
            if self._n_open == self._max_open:
                self._take(_lowest_set_bit(self._free_bits))
            free_space, bin_id = self._capacity, self._n_made
            self._n_made += 1
        if free_space > length:
            self._by_free[free_space - length].append(bin_id)
            self._free_bits |= 1 << (free_space - length)
            self._n_open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free[free_space]
        if len(bins) == 1:
            self._free_bits ^= 1 << free_space
        self._n_open -= 1
        return bins.popleft()


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    open_bins: int = 1024,
    pieces_per_stream: int = 16_384,
) -> DataFrame:
    """Assign each row of `pieces` a `sequence_id` and `offset` based on its `length`, keeping all rows and columns.

    Sequences are filled contiguously from offset 0. Existing columns with these two names are overwritten.
    Duplicate rows are all packed, and empty input returns an empty DataFrame. Rows whose length is null or outside
    [1, `capacity`] get nulls. Ties in length are broken by row hash, so the result is deterministic across
    clusters and task retries.
    """
    if min(capacity, open_bins, pieces_per_stream) < 1:
        raise ValueError("capacity, open_bins and pieces_per_stream must be positive")
    has_valid_length = coalesce(col("length").between(1, capacity), lit(False))
    materialized, n_pieces = materialize_counting(
        pieces.drop("sequence_id", "offset"), has_valid_length
    )
    n_streams = max(1, math.ceil(n_pieces / pieces_per_stream))
    n_waves = max(1, math.ceil(n_pieces / n_streams / open_bins))

    wave_id = pmod("draw", lit(n_streams * n_waves))
    partitioned = (
        materialized.filter(has_valid_length)
        .select(struct(*map(column, materialized.columns)).alias("piece"), "length")
        .withColumn(
            "draw",
            xxhash64(
                *(
                    col("piece")[name]
                    for name in _get_hashable_columns(materialized.schema)
                )
            ),
        )
        .withColumn("stream", wave_id % n_streams)
        .repartition(n_streams, "stream")
        .sortWithinPartitions("stream", wave_id, desc("length"), "draw")
        .drop("draw")
    )

    def pack_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream = bins = None
        for batch in batches:
            placements = []
            for stream, length in zip(
                batch["stream"].to_pylist(), batch["length"].to_pylist()
            ):
                if stream != current_stream:
                    current_stream = stream
                    bins = OpenBins(capacity, open_bins)
                placements.append(bins.place(length))
            bin_id, offset = np.array(placements, np.int64).reshape(-1, 2).T
            sequence_id = (batch["stream"].to_numpy() << _STREAM_SHIFT) + bin_id
            yield pa.record_batch(
                {"piece": batch["piece"], "sequence_id": sequence_id, "offset": offset}
            )

    schema = (
        StructType([partitioned.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = partitioned.mapInArrow(pack_streams, schema).select(
        "piece.*", "sequence_id", "offset"
    )
    return packed.unionByName(
        materialized.filter(~has_valid_length), allowMissingColumns=True
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, and collect the chunks' `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _get_hashable_columns(schema: StructType) -> list[str]:
    return [
        field.name
        for field in schema
        if isinstance(field.dataType, (NumericType, StringType, BinaryType))
    ]
