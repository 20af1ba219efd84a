"""A word-level language model based on a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each pass over the corpus extends the tree by one word of context. A frequent context becomes a state if its
next-word distribution diverges enough from what its suffixes predict. The divergence uses a leave-one-out
estimate, because sparse counts always appear to differ from their parent's.

A state's counts are discounted, and the backoff mass goes to its longest suffix that is also a state. The root
uses add-one smoothing over the vocabulary plus one unknown word. A token is scored by the longest state that is
a suffix of the preceding text. Contexts, states and their distributions grow with the corpus, so they are all
kept in DataFrames.

Contexts are hash-partitioned at each depth, and a partition that covers many tokens is split at the next depth.
Each partition receives the counts of its ancestor partitions, which contain all its suffixes. Probabilities can
therefore be computed within each partition, and only word codes and counts are stored and shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    sequence,
    zeroifnull,
)

from driftline.joins import lookup_join, skewed_lookup_join
from driftline.llm.blocks import (
    BLOCKS,
    BatchesByKind,
    partition_into_blocks,
    map_block_partitions,
    stable_argsort,
    encode_block,
    find_run_starts,
)
from driftline.llm.hash_arrays import SortedHashTable, mix_hash, sort_by_hash
from driftline.llm.key_filter import might_contain, broadcast_key_filter
from driftline.llm.texts import ColumnMap
from driftline.llm.weights import Weights, broadcast_weights
from driftline.llm.word_grams import (
    NO_WORD,
    sum_ngram_counts,
    count_words,
    encode_texts,
    hash_ngrams,
    map_ngrams,
)
from driftline.sources.scratch import (
    collect_metadata,
    materialize_compressed,
    create_metadata_df,
    stored_compactly,
)

_PART_TOKENS = 1 << 20
# Partitions are scored in this many passes, so only one pass's shuffle data is on disk at a time.
_SCORING_PASSES = 4
# Texts whose row numbers differ only in these low bits are aggregated in the same partition.
_ROW_BITS = 16
_STATE = "key bigint, count bigint, log_left double"
_LEVEL = (
    f"{BLOCKS}, n_tokens bigint, n_pairs bigint, frequent array<bigint>, "
    "states array<struct<key: bigint, count: bigint, log_left: double>>"
)


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    `states` has one row per non-root state: its context hash (`key`), `count` and log10 backoff weight (`log_left`).
    `weights` holds the root weights. `counts` has one block per depth for each leaf partition.
    Partition `n` at depth `d` is split into partitions `splits[d][n]` up to, but excluding, `splits[d][n + 1]`.
    """

    n_tokens: int
    n_words: int
    max_depth: int
    states: DataFrame
    state_filter: Broadcast[np.ndarray]
    weights: Weights
    min_divergence: float
    counts: DataFrame
    splits: Sequence[np.ndarray]


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 5,
    min_divergence: float = 0.05,
    max_broadcast_keys: int = 500_000,
) -> SuffixTree:
    """Fit a suffix tree on the entire `text` column.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The start of a text
    counts as one token of context. Every context of up to `max_depth` tokens that occurs at least `min_count`
    times is evaluated, and is retained if its Kullback-Leibler divergence is at least `min_divergence` nats.

    `max_broadcast_keys` only affects performance. With an empty corpus, every token is the unknown word and has
    probability 1.
    """
    if max_depth < 0 or min_count < 2:
        raise ValueError("max_depth >= 0 and min_count >= 2 must hold")
    spark = docs.sparkSession
    texts = docs.select("text")
    word_counts = materialize_compressed(count_words(texts))
    n_tokens, n_words = word_counts.agg(
        zeroifnull(F.sum("count")), F.count("*")
    ).first()
    weights = broadcast_weights(
        word_counts.withColumn("root_gain", log10(col("count") + 1)), max_broadcast_keys
    )

    states = create_metadata_df(spark, [], _STATE)
    counts = create_metadata_df(spark, [], BLOCKS)
    splits = (np.array([0, max(1, round(n_tokens / _PART_TOKENS))]),)
    candidate_filter = None
    with stored_compactly(
        encode_texts(texts, weights).drop("n_known", "root_gain")
    ) as encoded:
        for depth in range(1, max_depth + 1):
            pairs = (
                _count_next_words(encoded, candidate_filter, splits)
                if candidate_filter
                else _count_bigrams(encoded, splits)
            )
            level = _grow_tree_level(
                counts.union(pairs),
                depth,
                n_tokens + n_words,
                min_count,
                min_divergence,
            )
            level = materialize_compressed(
                level if depth < max_depth else level.drop("frequent")
            )
            states, counts = states.union(level.select(inline("states"))), counts.union(
                level.select(counts.columns)
            )
            if depth < max_depth:
                # Each frequent (context, word) pair is a candidate context at the next depth.
                candidate_filter = broadcast_key_filter(
                    level.select(explode("frequent").alias("key"))
                )
                splits += (_plan_partition_splits(level, splits[-1][-1]),)
                counts = _replicate_to_child_partitions(counts, splits[-1])
    state_filter = broadcast_key_filter(states)
    return SuffixTree(
        n_tokens,
        n_words,
        max_depth,
        states,
        state_filter,
        weights,
        min_divergence,
        counts,
        splits,
    )


def score_documents(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score`.

    `score` is the text's log10 probability under the full tree, and `base_score` under the root alone. A null or
    empty text consists of just the end token, and long texts are not truncated. Null ids and duplicate rows are
    preserved, other columns are ignored regardless of name, and empty input produces empty output.
    """
    encoded = encode_texts(docs.select("doc_id", "text"), tree.weights)
    encoded = materialize_compressed(
        encoded.withColumn("row_no", monotonically_increasing_id())
    )
    partial_scores = [
        encoded.select("row_no", "n_known", "root_gain", lit(0.0).alias("state_gain"))
    ]
    if tree.weights.rare is not None:
        rare_matches = skewed_lookup_join(
            encoded.select("row_no", explode("rare_words").alias("key")),
            tree.weights.rare,
            "key",
        )
        rare_scores = rare_matches.groupBy("row_no").agg(
            F.count("*").alias("n_known"), F.sum("root_gain").alias("root_gain")
        )
        partial_scores.append(materialize_compressed(rare_scores))
    if tree.max_depth:
        pass_boundaries = np.unique(
            np.linspace(*tree.splits[0], _SCORING_PASSES + 1, dtype=int)
        )
        partial_scores += [
            materialize_compressed(
                _compute_state_gains(encoded.drop("doc_id"), tree, *bounds)
            )
            for bounds in pairwise(pass_boundaries)
        ]

    combined_scores = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_scores
    )
    row_totals = combined_scores.groupBy("row_no").agg(
        *(F.sum(name).alias(name) for name in ("n_known", "root_gain", "state_gain"))
    )
    doc_totals = encoded.select("row_no", "doc_id", "n_tokens").join(
        row_totals, "row_no"
    )
    base_score = col("root_gain") - col("n_tokens") * log10(
        lit(tree.n_tokens + tree.n_words + 1)
    )
    return doc_totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        (base_score + col("state_gain")).alias("score"),
    )


def _get_context_partitions(
    contexts: np.ndarray, splits: Sequence[np.ndarray]
) -> np.ndarray:
    key = partition_ids = 0
    for codes, child_offsets in zip(contexts, splits):
        key = mix_hash(key ^ codes)
        partition_ids = (
            child_offsets[partition_ids] + key % np.diff(child_offsets)[partition_ids]
        )
    return partition_ids


def _plan_partition_splits(level: DataFrame, n_partitions: int) -> np.ndarray:
    """Return the offsets of each partition's children at the next depth.

    Splits are capped so that a partition's replicated counts do not outgrow its token count.
    """
    n_children = np.ones(n_partitions, np.int64)
    for partition_id, n_tokens, n_pairs in collect_metadata(
        level.select("part", "n_tokens", "n_pairs"), "parts of the tree"
    ):
        n_children[partition_id] = max(1, round(n_tokens / max(_PART_TOKENS, n_pairs)))
    return np.append(0, np.cumsum(n_children))


def _replicate_to_child_partitions(
    counts: DataFrame, child_offsets: np.ndarray
) -> DataFrame:
    ranges = [
        {"part": partition_id, "first": first, "last": end - 1}
        for partition_id, (first, end) in enumerate(pairwise(child_offsets))
    ]
    splits = create_metadata_df(
        counts.sparkSession, ranges, "part bigint, first bigint, last bigint"
    )
    return lookup_join(counts, splits, "part").select(
        explode(sequence("first", "last")).alias("part"), "kind", "block"
    )


def _count_bigrams(encoded: DataFrame, splits: Sequence[np.ndarray]) -> DataFrame:
    """Count bigrams, partitioned by context word, and append the next word's unigram count as the last field."""

    def count_chunk(ngrams: np.ndarray, _: pa.RecordBatch) -> ColumnMap:
        pairs = sum_ngram_counts([ngrams], 1)
        return partition_into_blocks(pairs, _get_context_partitions(pairs, splits))

    def add_unigram_counts(
        _: int, batches_by_kind: BatchesByKind
    ) -> Iterator[ColumnMap]:
        for _, batches in batches_by_kind:
            pairs = sum_ngram_counts(batches, 1)
            word_idx = np.unique(pairs[0], return_inverse=True)[1]
            pairs = np.vstack(
                [pairs, np.bincount(word_idx, pairs[2]).astype(np.int64)[word_idx]]
            )
            yield partition_into_blocks(
                pairs, _get_context_partitions(pairs[1:], splits), kind=1, order_by=1
            )

    return map_block_partitions(
        map_ngrams(encoded, 1, count_chunk), add_unigram_counts, BLOCKS
    )


def _count_next_words(
    encoded: DataFrame,
    candidate_filter: Broadcast[np.ndarray],
    splits: Sequence[np.ndarray],
) -> DataFrame:
    """Compute partial next-word counts for contexts that pass `candidate_filter`, partitioned by context."""
    depth = len(splits)

    def count_chunk(ngrams: np.ndarray, _: pa.RecordBatch) -> ColumnMap:
        is_candidate = (ngrams[depth] != NO_WORD) & might_contain(
            candidate_filter.value, hash_ngrams(ngrams[1:-1])
        )
        pairs = sum_ngram_counts([ngrams.compress(is_candidate, axis=1)], depth)
        return partition_into_blocks(
            pairs, _get_context_partitions(pairs[1:], splits), kind=depth, order_by=1
        )

    return map_ngrams(encoded, depth, count_chunk)


def _grow_tree_level(
    blocks: DataFrame,
    depth: int,
    root_total: int,
    min_count: int,
    min_divergence: float,
) -> DataFrame:
    """Build one tree level, returning each partition's `states` and a block of next-word counts.

    The block covers all contexts that occur at least `min_count` times and is sorted by context.
    """

    def build_partition_level(
        partition_id: int, batches_by_kind: BatchesByKind
    ) -> Iterator[ColumnMap]:
        suffix_index, n_pairs = None, 0
        for kind, batches in batches_by_kind:
            if kind < depth:
                (pairs,) = batches
                suffix_index = _build_ngram_index(
                    pairs,
                    kind,
                    _evaluate_contexts(
                        pairs, kind, suffix_index, root_total, min_divergence
                    )[0],
                )
                n_pairs += pairs.shape[1]
                continue
            # Depth-1 pairs were already aggregated in `_count_bigrams`.
            pairs = (
                sum_ngram_counts(batches, depth)
                if depth > 1
                else np.hstack(list(batches))
            )
            pairs, n_tokens = _filter_frequent_contexts(pairs, depth, min_count)
            if pairs.size:
                states = _evaluate_contexts(
                    pairs, depth, suffix_index, root_total, min_divergence
                )[1]
                states = pa.StructArray.from_arrays(states.values(), list(states))
                yield {
                    "part": [partition_id],
                    "kind": [depth],
                    "block": [encode_block(pairs)],
                    "n_tokens": [n_tokens],
                    "n_pairs": [n_pairs + pairs.shape[1]],
                    "frequent": [
                        hash_ngrams(pairs[: depth + 1, pairs[depth + 1] >= min_count])
                    ],
                    "states": pa.ListArray.from_arrays([0, len(states)], states),
                }

    return map_block_partitions(blocks, build_partition_level, _LEVEL)


def _filter_frequent_contexts(
    pairs: np.ndarray, depth: int, min_count: int
) -> tuple[np.ndarray, int]:
    """Return the pairs whose context meets `min_count`, sorted by context, and the token count before filtering."""
    contexts = hash_ngrams(pairs[1 : depth + 1])
    order = stable_argsort(contexts)
    starts = find_run_starts(contexts[order])
    totals = np.add.reduceat(pairs[depth + 1][order], starts)
    return (
        pairs.take(
            order[np.repeat(totals >= min_count, np.diff(starts, append=len(order)))],
            axis=1,
        ),
        totals.sum(),
    )


def _evaluate_contexts(
    pairs: np.ndarray,
    depth: int,
    suffix_index: SortedHashTable | None,
    root_total: int,
    min_divergence: float,
) -> tuple[ColumnMap, ColumnMap]:
    """Return the next-word probabilities at this depth and the contexts that qualify as states.

    Each word seen after a state has a `gain`: the log10 ratio of its probability to the backoff term alone.
    """
    count = pairs[depth + 1]
    contexts = hash_ngrams(pairs[1 : depth + 1])
    if depth == 1:
        suffix_p = (pairs[-1] + 1) / (root_total + 1)
        suffix_p_left_out = pairs[-1] / root_total
    else:
        positions = suffix_index.find(hash_ngrams(pairs[:depth]))
        suffix_p = suffix_index.values["p"][positions]
        suffix_p_left_out = suffix_index.values["p_left_out"][positions]

    # A context has one record per distinct next word, regardless of that word's frequency.
    starts = find_run_starts(contexts)
    run_lengths = np.diff(starts, append=len(count))
    totals, n_once, n_twice = (
        np.add.reduceat(values, starts) for values in (count, count == 1, count == 2)
    )
    discounts = (n_once + 1) / (n_once + 2 * n_twice + 2)
    total, n_distinct, discount = (
        np.repeat(values, run_lengths) for values in (totals, run_lengths, discounts)
    )

    backoff_p = discount * n_distinct / total * suffix_p
    p = (count - discount) / total + backoff_p
    p_left_out = (
        np.maximum(count - 1 - discount, 0)
        + discount * (n_distinct - (count == 1)) * suffix_p_left_out
    ) / (total - 1)
    keep_mask = (
        np.add.reduceat(count / total * np.log(p_left_out / suffix_p_left_out), starts)
        >= min_divergence
    )

    is_state = np.repeat(keep_mask, run_lengths)
    next_words = {
        "p": np.where(is_state, p, suffix_p),
        "p_left_out": np.where(is_state, p_left_out, suffix_p_left_out),
        "gain": np.where(is_state, np.log10(p / backoff_p), 0),
    }
    log_backoff = np.log10(discounts * run_lengths / totals)
    return next_words, {
        "key": contexts[starts][keep_mask],
        "count": totals[keep_mask],
        "log_left": log_backoff[keep_mask],
    }


def _build_ngram_index(
    pairs: np.ndarray, depth: int, next_words: ColumnMap
) -> SortedHashTable:
    return SortedHashTable(*sort_by_hash(hash_ngrams(pairs[: depth + 1]), next_words))


def _compute_state_gains(
    encoded: DataFrame, tree: SuffixTree, first: int, end: int
) -> DataFrame:
    """Compute `state_gain` per `row_no` for tokens whose one-word context is in partitions [`first`, `end`)."""
    state_filter = tree.state_filter
    max_depth = tree.max_depth
    splits = tree.splits
    root_total = tree.n_tokens + tree.n_words
    min_divergence = tree.min_divergence

    def build_queries(ngrams: np.ndarray, chunk: pa.RecordBatch) -> ColumnMap:
        ngrams[-1] = np.repeat(chunk["row_no"].to_numpy(), chunk["n_tokens"].to_numpy())
        partition_ids = _get_context_partitions(ngrams[1:2], splits)
        ngrams = ngrams.compress(
            (first <= partition_ids) & (partition_ids < end), axis=1
        )
        partition_ids = _get_context_partitions(ngrams[1:], splits)
        is_needed = False
        # Mask words before the longest context that may be a state, to reduce shuffle size.
        for depth in range(max_depth, 0, -1):
            is_needed |= (ngrams[depth] != NO_WORD) & might_contain(
                state_filter.value, hash_ngrams(ngrams[1 : depth + 1])
            )
            ngrams[depth, ~is_needed] = NO_WORD
        return partition_into_blocks(
            ngrams.compress(is_needed, axis=1),
            partition_ids[is_needed],
            kind=max_depth + 1,
            order_by=1,
        )

    def score_queries(_: int, batches_by_kind: BatchesByKind) -> Iterator[ColumnMap]:
        levels, next_words = [], None
        for kind, batches in batches_by_kind:
            for ngrams in batches:
                if kind > max_depth:
                    yield _sum_gains(ngrams, levels)
                    continue
                next_words, states = _evaluate_contexts(
                    ngrams, kind, next_words, root_total, min_divergence
                )
                next_words = _build_ngram_index(ngrams, kind, next_words)
                levels.append(
                    (SortedHashTable(*sort_by_hash(states["key"], states)), next_words)
                )

    def aggregate_gains(
        partition_id: int, batches_by_kind: BatchesByKind
    ) -> Iterator[ColumnMap]:
        row_offset = partition_id << _ROW_BITS
        sums = np.zeros(1 << _ROW_BITS)
        for _, batches in batches_by_kind:
            for row_numbers, gains in batches:
                sums += np.bincount(
                    row_numbers - row_offset, gains.view(np.float64), len(sums)
                )
        nonzero_idx = np.flatnonzero(sums)
        yield {"row_no": row_offset + nonzero_idx, "state_gain": sums[nonzero_idx]}

    leaf_start, leaf_end = reduce(
        lambda bounds, child_offsets: child_offsets[bounds].tolist(),
        splits[1:],
        [int(first), int(end)],
    )
    counts = tree.counts.filter(col("part").between(leaf_start, leaf_end - 1))
    partial_gains = map_block_partitions(
        counts.union(map_ngrams(encoded, max_depth, build_queries)),
        score_queries,
        BLOCKS,
    )
    return map_block_partitions(
        partial_gains, aggregate_gains, "row_no bigint, state_gain double"
    )


def _sum_gains(
    ngrams: np.ndarray, levels: Sequence[tuple[SortedHashTable, SortedHashTable]]
) -> ColumnMap:
    """Sum token gains per row.

    Each state preceding a token adds its log backoff weight, plus a gain if the token followed it in training.
    """
    gains = np.zeros(ngrams.shape[1])
    for depth, (states, next_words) in enumerate(levels, 1):
        positions = np.flatnonzero(ngrams[depth] != NO_WORD)
        words = ngrams[: depth + 1].take(positions, axis=1)
        log_backoff = states.values["log_left"][states.find(hash_ngrams(words[1:]))]
        gains[positions] += (
            log_backoff + next_words.values["gain"][next_words.find(hash_ngrams(words))]
        )
    row_numbers, row_idx = np.unique(ngrams[-1], return_inverse=True)
    return partition_into_blocks(
        np.stack([row_numbers, np.bincount(row_idx, gains).view(np.int64)]),
        row_numbers >> _ROW_BITS,
    )
