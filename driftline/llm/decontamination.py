"""Detect benchmark passages in training texts, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. Training and benchmark
seeds are joined, and each hit is verified by comparing the surrounding words. Training seeds are prefiltered
with a fixed-size bitmap of all benchmark seeds, so few non-matching seeds are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from driftline.joins import lookup_join, skewed_lookup_join
from driftline.llm.hash_arrays import MULTIPLIER
from driftline.llm.texts import (
    ColumnMap,
    content_hash,
    decoded,
    hash_words,
    map_texts,
    match_documents,
    extract_words,
)
from driftline.sources.scratch import materialize

_DOCUMENT_KEY_COLUMNS = ["doc_id", "content_hash"]


def _set_bit_positions(mask: str) -> list[int]:
    return [position for position, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class SeedSearchConfig:
    """Search settings. An overlap is `window` consecutive words matching an item with up to `max_substitutions` changes.

    Words are case-insensitive alphanumeric runs. Items shorter than the window must match exactly and in full,
    and items shorter than every mask are skipped. To guarantee no overlap is missed, some mask placement must
    avoid each possible set of substituted positions. The bitmap has 2^`bitmap_bits` bits; allow about
    100 bits per benchmark word. Its size affects performance only.
    """

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("1111101", "1011000111")
    bitmap_bits: int = 27

    def __post_init__(self) -> None:
        if not self.masks or not all(
            mask[:1] == "1" and set(mask) <= set("01") for mask in self.masks
        ):
            raise ValueError("a mask is made of 0 and 1 and starts with 1")
        if (
            not 0 <= self.max_substitutions < self.window <= 31
            or not 6 <= self.bitmap_bits <= 32
        ):
            raise ValueError(
                "0 <= max_substitutions < window <= 31 and 6 <= bitmap_bits <= 32 must hold"
            )
        placements = [
            {shift + offset for offset in _set_bit_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substitutions in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(substitutions) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substitutions}"
                )

    @property
    def lead(self) -> int:
        """Maximum number of words between the start of a window and its seed."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SeedSearchConfig = SeedSearchConfig()
) -> DataFrame:
    """Find passages that documents share with the (`item_id`, `text`) rows of `benchmark`.

    Returns `doc_id`, `content_hash`, `item_id`, `start_word` and `end_word` (zero-based, end-exclusive).
    Overlapping or adjacent windows for the same item are merged into one passage. Duplicate rows on either
    side count once, and a null `item_id` is treated as a regular id.
    """
    item_seeds = _extract_seeds(benchmark.select("item_id", "text").distinct(), config)
    item_seeds = materialize(
        item_seeds.toDF("item_id", "seed", "item_position", "item_words", "item_around")
    )
    doc_seeds = _extract_seeds(
        docs.select("doc_id", content_hash("text"), "text"),
        config,
        _broadcast_seed_bitmap(item_seeds, config.bitmap_bits),
    )
    hits = skewed_lookup_join(materialize(doc_seeds), item_seeds, "seed")
    matches = (
        _verify_hits(hits, config)
        .select(*_DOCUMENT_KEY_COLUMNS, "item_id", "start", "end")
        .distinct()
    )

    window_spec = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS, "item_id").orderBy(
        "start", "end"
    )
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("follows_gap", col("start") > previous_max_end)
        .withColumn("passage", count_if("follows_gap").over(window_spec))
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "item_id", "passage")
        .agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"))
        .drop("passage")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedSearchConfig = SeedSearchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated`, `n_items`, and its longest passage's `overlap_words` and `item_id`.

    Ties are broken by the smallest `item_id`. Clean documents get zero counts and a null `item_id`. Null and empty
    texts are clean, as is every text if the benchmark is empty. Long texts are searched in full. Rows with null or
    duplicate ids are evaluated on their own text. Extra columns in either table are ignored regardless of
    name, and empty `docs` produces no rows.
    """
    length = col("end_word") - col("start_word")
    per_item = (
        find_overlaps(docs, benchmark, config)
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "item_id")
        .agg(F.max(length).alias("longest"))
    )
    per_document = per_item.groupBy(
        struct(*_DOCUMENT_KEY_COLUMNS).alias("document")
    ).agg(
        count("*").alias("n_items"),
        F.max("longest").alias("overlap_words"),
        F.min(struct(-col("longest"), "item_id"))["item_id"].alias("item_id"),
    )
    doc_keys = docs.select(
        "doc_id", struct("doc_id", content_hash("text")).alias("document")
    )
    return lookup_join(doc_keys, materialize(per_document), "document", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        zeroifnull("overlap_words").alias("overlap_words"),
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedSearchConfig = SeedSearchConfig()
) -> DataFrame:
    """Return the rows that `flag_contaminated` considers clean, preserving duplicates and all columns."""
    contaminated_keys = (
        find_overlaps(docs, benchmark, config).select(*_DOCUMENT_KEY_COLUMNS).distinct()
    )
    return match_documents(docs, materialize(contaminated_keys), "anti")


def _extract_seeds(
    df: DataFrame, config: SeedSearchConfig, bitmap: Broadcast[np.ndarray] | None = None
) -> DataFrame:
    """Extract each `seed` that passes `bitmap`, with its `position`, the text's `n_words` and nearby word hashes (`around`)."""

    def compute_seeds(texts: list[bytes], _: pa.RecordBatch) -> ColumnMap:
        word_hashes, lengths = hash_words(
            [extract_words(decoded(text)) for text in texts]
        )
        ends = np.cumsum(lengths)
        seeds_by_mask = []
        for mask_index, mask in enumerate(config.masks):
            seeds = np.full(
                max(0, len(word_hashes) - len(mask) + 1), mask_index, np.int64
            )
            for offset in _set_bit_positions(mask):
                seeds += word_hashes[offset : offset + len(seeds)]
                seeds *= MULTIPLIER
            positions = (
                np.arange(len(seeds))
                if bitmap is None
                else _probe_bitmap(seeds, bitmap.value)
            )
            row_indices = np.searchsorted(ends, positions, side="right")
            seeds_by_mask.append(
                np.stack([row_indices, positions, seeds[positions]])[
                    :, positions + len(mask) <= ends[row_indices]
                ]
            )
        row_indices, positions, seeds = np.concatenate(seeds_by_mask, axis=1)
        context = word_hashes.take(
            positions[:, None] + np.arange(-config.lead, config.window), mode="clip"
        )
        return {
            "row": row_indices,
            "seed": seeds,
            "position": positions - (ends - lengths)[row_indices],
            "n_words": lengths[row_indices],
            "around": pa.ListArray.from_arrays(
                np.arange(len(positions) + 1) * context.shape[1], context.ravel()
            ),
        }

    return map_texts(
        df,
        compute_seeds,
        "seed bigint, position bigint, n_words bigint, around array<bigint>",
    )


def _broadcast_seed_bitmap(item_seeds: DataFrame, n_bits: int) -> Broadcast[np.ndarray]:
    """Broadcast a bitmap indexed by each seed's lowest `n_bits` bits. Only its nonzero slots are collected to the driver."""
    slot = shiftright(col("seed").bitwiseAND((1 << n_bits) - 1), 6).alias("slot")
    bitmask = bit_or(expr("shiftleft(1L, int(seed & 63))")).alias("ones")
    nonzero_slots = item_seeds.groupBy(slot).agg(bitmask).toArrow()
    bitmap = np.zeros(1 << (n_bits - 6), np.int64)
    bitmap[nonzero_slots["slot"].to_numpy()] = nonzero_slots["ones"].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bitmap)


def _probe_bitmap(seeds: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        (bitmap[(seeds >> 6) & (len(bitmap) - 1)] >> (seeds & 63)) & 1
    )


def _verify_hits(hits: DataFrame, config: SeedSearchConfig) -> DataFrame:
    """Keep hits that fall in a matching window, adding the `start` and `end` that span all such windows."""
    mismatch_mask = reduce(
        Column.bitwiseOR,
        (
            shiftleft(
                (col("around")[offset] != col("item_around")[offset]).cast("bigint"),
                offset,
            )
            for offset in range(config.lead + config.window)
        ),
    )
    compared = hits.withColumns(
        {
            "differing": mismatch_mask,
            "width": least("item_words", lit(config.window)).cast("int"),
            "allowed": when(
                col("item_words") >= config.window, config.max_substitutions
            ).otherwise(0),
            "words_before": least("position", "item_position"),
            "words_from": least(
                col("n_words") - col("position"),
                col("item_words") - col("item_position"),
            ),
        }
    )

    def get_match_start(lookback: int) -> Column:
        window_mismatches = shiftright("differing", config.lead - lookback).bitwiseAND(
            expr("shiftleft(1L, width) - 1")
        )
        in_bounds = (col("words_before") >= lookback) & (
            col("width") - lookback <= col("words_from")
        )
        return when(
            in_bounds & (bit_count(window_mismatches) <= col("allowed")),
            col("position") - lookback,
        )

    starts = compared.withColumn(
        "starts", array(*map(get_match_start, range(config.lead + 1)))
    )
    spans = starts.withColumns(
        {"start": array_min("starts"), "end": array_max("starts") + col("width")}
    )
    return spans.filter(col("start").isNotNull())
