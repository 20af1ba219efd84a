"""Encode texts as word codes and count their n-grams.

A broadcast word is encoded as its frequency rank, which takes few bytes. Any other word is encoded as its hash.
An n-gram's fields are the code of a word, the codes of the preceding words (nearest first), and its count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.blocks import BLOCKS, map_batches, stable_argsort, find_run_starts
from driftline.llm.hash_arrays import MULTIPLIER, SortedHashTable, mix_hash
from driftline.llm.texts import ColumnMap, split_batch_by_size, hash_words, map_texts
from driftline.llm.weights import Weights

NO_WORD = 0

_CHUNK_TOKENS = 1 << 20
# Words up to this length use vectorized hashing, eight bytes at a time. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32


def count_words(texts: DataFrame) -> DataFrame:
    """Return the `count` of each distinct token, with its hash as `key`."""

    def count_batch(chunk_texts: list[bytes], _: pa.RecordBatch) -> ColumnMap:
        keys, counts = np.unique(_hash_tokens(chunk_texts)[0], return_counts=True)
        return {"key": keys, "count": counts}

    return (
        map_texts(texts, count_batch, "key bigint, count bigint")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def encode_texts(docs: DataFrame, words: Weights) -> DataFrame:
    """Replace `text` with its token count `n_tokens` and the tokens' `ranks` among the broadcast `words`.

    Tokens that are not broadcast get rank zero and are listed in `rare_words`. `n_known` counts the broadcast
    tokens, and `root_gain` sums the weight they are ranked by.
    """
    frequent = words.frequent
    table = ranks = None

    def encode_batch(texts: list[bytes], _: pa.RecordBatch) -> ColumnMap:
        nonlocal table, ranks
        if table is None:
            table = SortedHashTable(*frequent.value)
            order = np.argsort(-table.values["root_gain"][:-1], kind="stable")
            ranks = np.zeros(len(order) + 1, "<i4")
            ranks[order] = np.arange(1, len(ranks))
        tokens, lengths = _hash_tokens(texts)
        table_indices, offsets = table.find(tokens), np.append(0, np.cumsum(lengths))
        rare_positions = np.flatnonzero(table_indices < 0)
        rare_offsets = np.searchsorted(rare_positions, offsets)
        return {
            "n_tokens": lengths,
            "n_known": lengths - np.diff(rare_offsets),
            "root_gain": np.add.reduceat(
                table.values["root_gain"][table_indices], offsets[:-1]
            ),
            "ranks": [
                text_ranks.tobytes()
                for text_ranks in np.split(ranks[table_indices], offsets[1:-1])
            ],
            "rare_words": pa.ListArray.from_arrays(
                rare_offsets, tokens[rare_positions]
            ),
        }

    schema = "n_tokens bigint, n_known bigint, root_gain double, ranks binary, rare_words array<bigint>"
    return map_texts(docs, encode_batch, schema)


def map_ngrams(
    encoded: DataFrame,
    depth: int,
    compute: Callable[[np.ndarray, pa.RecordBatch], ColumnMap],
) -> DataFrame:
    """Build blocks by applying `compute` to each chunk's n-grams (each token with its `depth` preceding tokens)."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnMap]:
        for batch in batches:
            for chunk in split_batch_by_size(
                batch, batch["n_tokens"].to_numpy(), _CHUNK_TOKENS
            ):
                yield compute(_extract_ngrams(chunk, depth), chunk)

    return map_batches(encoded, process_batches, BLOCKS)


def hash_ngrams(words: np.ndarray) -> np.ndarray:
    return reduce(lambda acc, codes: mix_hash(acc ^ codes), words, 0)


def sum_ngram_counts(batches: Iterable[np.ndarray], depth: int) -> np.ndarray:
    """Sum the counts per n-gram. Memory scales with the number of distinct n-grams, not of input records."""
    buffer = []
    n_buffered = 0
    merge_threshold = _CHUNK_TOKENS
    for batch in batches:
        if n_buffered > merge_threshold:
            buffer = [_merge(buffer, depth)]
            n_buffered = buffer[0].shape[1]
            merge_threshold = max(merge_threshold, 2 * n_buffered)
        buffer.append(batch)
        n_buffered += batch.shape[1]
    return _merge(buffer, depth)


def _merge(batches: list[np.ndarray], depth: int) -> np.ndarray:
    keys = np.concatenate([hash_ngrams(batch[: depth + 1]) for batch in batches])
    order = stable_argsort(keys)
    starts = find_run_starts(keys[order])
    first_indices = order[starts]
    merged = np.empty((len(batches[0]), len(starts)), np.int64)
    for field_idx, field_chunks in enumerate(zip(*batches)):
        field = np.concatenate(field_chunks)
        merged[field_idx] = (
            np.add.reduceat(field[order], starts)
            if field_idx == depth + 1
            else field[first_indices]
        )
    return merged


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the token hashes of all texts, and the token count of each text."""
    data = b"   ".join([b"", *texts, b" " * 8]).lower()
    chars = np.frombuffer(data, np.uint8)
    in_token = (chars != ord(" ")) & ((chars < ord("\t")) | (chars > ord("\r")))
    # The middle of the three spaces after each text acts as its EOS token, which cannot be mistaken for a word.
    eos_positions = np.cumsum([len(text) + 3 for text in texts]) + 1
    in_token[eos_positions] = True
    starts, stops = (np.flatnonzero(np.diff(in_token)) + 1).reshape(-1, 2).T

    sizes = stops - starts
    int64_windows = np.ndarray((len(data) - 7,), "<i8", data, strides=(1,))
    keys, pending = sizes * MULTIPLIER, slice(None)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        excess_bytes = np.maximum(offset + 8 - sizes[pending], 0)
        keys[pending] = mix_hash(
            keys[pending]
            ^ (int64_windows[starts[pending] + offset] << 8 * excess_bytes)
        )
        pending = np.flatnonzero(sizes > offset + 8)
    keys[pending] = hash_words(
        [[data[start:stop] for start, stop in zip(starts[pending], stops[pending])]]
    )[0]
    return keys, np.diff(np.searchsorted(starts, eos_positions), prepend=-1)


def _extract_ngrams(chunk: pa.RecordBatch, depth: int) -> np.ndarray:
    lengths = chunk["n_tokens"].to_numpy()
    ngrams = np.ones((depth + 2, lengths.sum()), np.int64)
    ngrams[0] = np.frombuffer(b"".join(chunk["ranks"].to_pylist()), "<i4")
    ngrams[0, ngrams[0] == 0] = chunk["rare_words"].flatten().to_numpy()
    for lag in range(1, depth + 1):
        # The last token is EOS, so rolling puts an EOS before every text. Earlier context is padded with NO_WORD.
        ngrams[lag] = np.roll(ngrams[lag - 1], 1)
        if lag > 1:
            ngrams[lag, np.cumsum(lengths) - lengths] = NO_WORD
    return ngrams
