"""Byte n-gram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Byte-level models have no out-of-vocabulary words and support any script. Spark counts every n-gram in
every text and estimates the probabilities without sampling or pruning.

A model would memorize its training texts, especially heavily duplicated ones. To avoid leakage, each language is
split into two folds with duplicates kept together, and each text is scored by the other fold's model.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    element_at,
    least,
    lit,
    log10,
    shiftright,
    try_divide,
    when,
)

from driftline.joins import lookup_join
from driftline.llm.hash_arrays import SortedHashTable
from driftline.llm.texts import ColumnMap, family_of, map_texts
from driftline.llm.weights import Weights, broadcast_weights, sum_weights
from driftline.sources.scratch import distinct_values, materialize

# Key layout, from the lowest bit: up to five n-gram bytes, n-gram length, context flag, model id.
_MAX_ORDER = 5
_LENGTH_SHIFT = 40
_CONTEXT_FLAG = 1 << 43
_MODEL_SHIFT = 44
_ALPHABET_SIZE = 256
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")


@dataclass(frozen=True)
class NgramModels:
    """Fitted n-gram models. Language index `n` has model ids `2n` and `2n + 1`, one per fold."""

    order: int
    languages: dict[str | None, int]
    weights: Weights


def fit_ngram_models(
    docs: DataFrame, order: int = 4, max_broadcast_keys: int = 4_000_000
) -> NgramModels:
    """Fit n-gram models on all (`lang`, `text`) rows. A null `lang` is treated as a separate language.

    Up to `max_broadcast_keys` entries (16 bytes each) are broadcast as sorted hash arrays. The rest are
    looked up with a join, which gives the same result.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {_MAX_ORDER}")
    languages = {lang: i for i, lang in enumerate(distinct_values(docs, "lang"))}

    def count_ngrams(texts: list[bytes], batch: pa.RecordBatch) -> ColumnMap:
        texts = [normalize_text(text) for text in texts]
        model_ids = _get_model_ids(
            batch, languages, np.array([family_of(text) for text in texts])
        )
        keys, counts = (
            pa.array(_ngram_keys(texts, model_ids, order)).value_counts().flatten()
        )
        return {"key": keys, "count": counts}

    partial_counts = map_texts(
        docs.select("lang", "text"), count_ngrams, "key bigint, count bigint", carry=()
    )
    counts = partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    entries = materialize(
        _build_model_entries(materialize(_apply_discounts(counts, order)), order)
    )
    return NgramModels(order, languages, broadcast_weights(entries, max_broadcast_keys))


def score_texts(
    docs: DataFrame,
    models: NgramModels,
    extract_features: Callable[[list[bytes]], ColumnMap],
    schema: str,
) -> DataFrame:
    """Return each row's non-text columns, `family`, `fold`, `log10_probability` and the `schema` columns from `extract_features`.

    Falls back to a uniform byte distribution if the other fold is empty or the language is unseen.
    """
    order, languages = models.order, models.languages

    def score_batch(
        texts: list[bytes], batch: pa.RecordBatch, table: SortedHashTable
    ) -> tuple[ColumnMap, np.ndarray, np.ndarray]:
        normalized = [normalize_text(text) for text in texts]
        families = np.array([family_of(text) for text in normalized])
        keys = _ngram_keys(
            normalized, _get_model_ids(batch, languages, families) ^ 1, order
        )
        starts = np.cumsum([0, *map(len, normalized[:-1])])
        indices = table.find(keys)
        misses = np.flatnonzero(indices < 0)
        row_indices = np.searchsorted(starts, misses, side="right") - 1
        direct_log_p = np.add.reduceat(
            table.values["log_p"][indices], starts, dtype=np.float64
        )
        direct_log_p -= np.bincount(row_indices, minlength=len(texts)) * np.log10(
            _ALPHABET_SIZE
        )
        backoff_keys = _backoff_keys(keys[misses], order)
        columns = {
            **extract_features(texts),
            "family": families,
            "direct": direct_log_p,
        }
        return (
            columns,
            np.concatenate(backoff_keys),
            np.tile(row_indices, len(backoff_keys)),
        )

    scored = sum_weights(
        docs,
        models.weights,
        ["step"],
        score_batch,
        f"{schema}, family bigint, direct double",
    )
    derived_columns = {
        "fold": col("family").bitwiseAND(1),
        "log10_probability": col("direct") + col("step"),
    }
    return scored.withColumns(derived_columns).drop("direct", "step")


def normalize_text(text: bytes) -> bytes:
    """Replace each digit with 0, trim and collapse whitespace, and append one trailing space."""
    return b" ".join(text.translate(_DIGITS_TO_ZERO).split()) + b" "


def _get_model_ids(
    batch: pa.RecordBatch, languages: dict[str | None, int], families: np.ndarray
) -> np.ndarray:
    return 2 * np.array(
        [languages.get(lang, len(languages)) for lang in batch["lang"].to_pylist()]
    ) + (families & 1)


def _ngram_keys(texts: list[bytes], model_ids: np.ndarray, order: int) -> np.ndarray:
    """Return the key of the n-gram ending at each byte. Texts are left-padded with line feeds, which they never contain."""
    padding = b"\n" * (order - 1)
    data = np.frombuffer(padding + padding.join(texts), np.uint8)
    ngrams = np.zeros(len(data) - len(padding), np.int64)
    for start in range(order):
        ngrams <<= 8
        ngrams |= data[start : start + len(ngrams)]
    prefixes = np.repeat(
        (model_ids << _MODEL_SHIFT) | (order << _LENGTH_SHIFT),
        [len(text) for text in texts],
    )
    return prefixes | ngrams[data[len(padding) :] != ord("\n")]


def _backoff_keys(keys: np.ndarray, order: int) -> list[np.ndarray]:
    """Return all suffix and context keys. Adding their `step` values to the uniform log probability gives the n-gram's."""
    model_bits = keys >> _MODEL_SHIFT << _MODEL_SHIFT
    backoff_keys = []
    for length in range(1, order + 1):
        prefix = model_bits | (length << _LENGTH_SHIFT)
        suffix = keys & (_ALPHABET_SIZE**length - 1)
        backoff_keys += [prefix | suffix, prefix | _CONTEXT_FLAG | (suffix >> 8)]
    return backoff_keys


def _suffix_key(length: int) -> Column:
    bitmask = (-1 << _MODEL_SHIFT) | (_ALPHABET_SIZE**length - 1)
    return col("key").bitwiseAND(bitmask).bitwiseOR(length << _LENGTH_SHIFT)


def _context_key() -> Column:
    prefix = col("key").bitwiseAND(-1 << _LENGTH_SHIFT)
    ngram = col("key").bitwiseAND((1 << _LENGTH_SHIFT) - 1)
    return prefix.bitwiseOR(_CONTEXT_FLAG).bitwiseOR(shiftright(ngram, 8))


def _apply_discounts(counts: DataFrame, order: int) -> DataFrame:
    """Return n-grams of all orders with their discounted probability (`own`), `context` and backoff weight (`left`).

    For lower orders, `count` is the continuation count: the number of distinct bytes preceding the n-gram.
    """
    levels = [materialize(counts)]
    for length in range(order - 1, 0, -1):
        levels.append(levels[-1].groupBy(_suffix_key(length).alias("key")).count())
    ngrams = materialize(reduce(DataFrame.union, levels)).withColumn(
        "level", shiftright("key", _LENGTH_SHIFT)
    )

    def estimate_discount(count: int) -> Column:
        """Estimate the discount from counts-of-counts 1 to 4, falling back to `count / 2` if they are too sparse."""
        n1, n2, n_current, n_next = (
            count_if(col("count") == frequency)
            for frequency in (1, 2, count, count + 1)
        )
        estimate = count - (count + 1) * try_divide(n1, n1 + 2 * n2) * try_divide(
            n_next, n_current
        )
        return when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)

    discounts = materialize(
        ngrams.groupBy("level").agg(
            array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
        )
    )
    discount = element_at("discounts", least("count", lit(3)).cast("int"))
    context_window = Window.partitionBy("context")
    total = F.sum("count").over(context_window)
    return (
        lookup_join(ngrams, discounts, "level")
        .select(
            "key", "count", _context_key().alias("context"), discount.alias("taken")
        )
        .withColumns(
            {
                "own": (col("count") - col("taken")) / total,
                "left": F.sum("taken").over(context_window) / total,
            }
        )
        .drop("taken")
    )


def _build_model_entries(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's `log_p`, and the `step` that each n-gram or context adds to the suffix's log probability."""
    levels: list[DataFrame] = []
    for length in range(1, order + 1):
        level = ngrams.filter(shiftright("key", _LENGTH_SHIFT).bitwiseAND(7) == length)
        if levels:
            lower_order = levels[-1].select(
                col("key").alias("suffix"), col("p").alias("suffix_p")
            )
            level = (
                level.withColumn("suffix", _suffix_key(length - 1))
                .join(lower_order, "suffix")
                .drop("suffix")
            )
        else:
            level = level.withColumn("suffix_p", lit(1 / _ALPHABET_SIZE))
        levels.append(level.withColumn("p", col("own") + col("left") * col("suffix_p")))

    gain = col("p") / (col("left") * col("suffix_p"))
    ngram_entries = reduce(DataFrame.unionByName, levels).select(
        "key", "count", log10("p"), log10(gain)
    )
    context_entries = ngrams.groupBy("context").agg(
        F.sum("count"), lit(0.0), log10(F.max("left"))
    )
    entries = ngram_entries.union(context_entries).toDF("key", "count", "log_p", "step")
    return entries.withColumns(
        {name: col(name).cast("float") for name in ("log_p", "step")}
    )
