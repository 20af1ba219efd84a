"""Detect and redact PII with a semi-Markov conditional random field (CRF).

Regex patterns detect PII that has a fixed format and can be validated. The CRF adds entities recognizable only by
shape and context: names, street addresses, dates of birth, ID and account numbers, secrets, and local-format numbers.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, pmod, xxhash64

from driftline.llm import semi_crf
from driftline.llm.hash_arrays import HashArrays, SortedHashTable, sort_by_hash
from driftline.llm.pii_features import Tokens, factorize
from driftline.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from driftline.llm.texts import split_batch_by_size, decoded, map_texts
from driftline.sources.scratch import distinct_values, materialize, materialize_counting

_TOKENS_PER_CHUNK = 2048
_BYTES_PER_CHUNK = 1 << 20
_CONTEXT_CACHE_SIZE = 500_000


@dataclass(frozen=True)
class PiiModel:
    """Trained PII model. Label `n` maps to `kinds[n - 1]`. Per-label feature weights are in sorted hash arrays."""

    kinds: tuple[str, ...]
    weights: Broadcast[HashArrays]
    transitions: np.ndarray


def fit_pii_model(
    examples: DataFrame,
    max_examples: int = 20_000,
    examples_per_task: int = 2000,
    epochs: int = 3,
) -> PiiModel:
    """Train a PII model on sentences (`text`) annotated with `spans` of `kind`, `start` and `end`.

    Up to `max_examples` distinct examples are sampled by hash, which also bounds the model size. Each task trains
    on one shard and the weights are averaged (Mann et al., 2009). Null spans are treated as empty, and spans that
    match no candidate segment are ignored. A model trained on no examples adds nothing to the pattern matches.
    """
    row_hash = xxhash64("text", "spans")
    valid_examples = (
        examples.filter(col("text").isNotNull()).select("text", "spans").distinct()
    )
    sample, n_examples = materialize_counting(
        valid_examples.orderBy(row_hash).limit(max_examples), lit(True)
    )
    annotated_kinds = distinct_values(
        sample.select(explode("spans.kind").alias("kind")).dropna(), "kind"
    )
    kinds = (*PATTERN_KINDS, *sorted(set(annotated_kinds) - set(PATTERN_KINDS)))
    n_labels = len(kinds) + 1
    n_tasks = max(1, math.ceil(n_examples / examples_per_task))

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        sentences = list(
            _iter_training_examples(
                shard["text"].to_pylist(), shard["spans"].to_pylist(), kinds
            )
        )
        features = np.zeros(0, np.int64)
        weights = np.zeros((n_labels, n_labels))
        if sentences:
            features, *weight_matrices = semi_crf.train(sentences, n_labels, epochs)
            weights = np.concatenate(weight_matrices)
        keys = np.append(features, np.arange(n_labels))
        return pa.table(
            {
                "is_transition": np.arange(len(keys)) >= len(features),
                "key": keys,
                "weights": list(weights),
            }
        )

    shards = sample.withColumn("draw", row_hash).withColumn(
        "task", pmod("draw", lit(n_tasks)).cast("int")
    )
    shard_weights = materialize(
        shards.repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(
            train_shard, "is_transition boolean, key bigint, weights array<double>"
        )
    )
    means = (F.sum(col("weights")[label]) / n_tasks for label in range(n_labels))
    averaged = (
        shard_weights.groupBy("is_transition", "key")
        .agg(*means)
        .toArrow()
        .sort_by("key")
    )
    is_transition, keys, *weights_by_label = (
        column.to_numpy() for column in averaged.columns
    )
    weights = np.column_stack(weights_by_label).astype(np.float32)
    transitions = np.zeros((n_labels, n_labels))
    transitions[keys[is_transition]] = weights[is_transition]
    arrays = sort_by_hash(keys[~is_transition], {"weights": weights[~is_transition]})
    return PiiModel(
        kinds, examples.sparkSession.sparkContext.broadcast(arrays), transitions
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's `doc_id` and detected PII `spans`, each with `kind`, `start`, `end` and a `by_pattern` flag.

    Offsets are in code points, zero-based and end-exclusive. Spans are sorted by start, then in `model.kinds` order.
    All pattern spans are kept, even if they overlap; model spans are added only if they overlap no pattern span.

    Null or empty texts have no spans, and long texts are not truncated. Null IDs and duplicate rows are preserved,
    other columns are ignored regardless of name, and empty input returns an empty DataFrame.
    """
    detector = _PiiDetector(model)
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts, _: {"spans": detector.find([decoded(text) for text in texts])},
        "spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>",
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, e.g. `[EMAIL]`, keeping all rows and columns.

    Overlapping spans are merged and take the kind of the first. Null texts and texts without spans are unchanged.
    """
    detector = _PiiDetector(model)

    def redact(texts: pa.Array) -> pa.Array:
        parts = [texts[:0]]
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        for chunk in split_batch_by_size(
            pa.record_batch({"text": texts}), sizes, _BYTES_PER_CHUNK
        ):
            raw_texts = chunk["text"].to_pylist()
            decoded_texts = [decoded(text or b"") for text in raw_texts]
            updates = [
                _redact_text(text, spans) if spans else None
                for text, spans in zip(decoded_texts, detector.find(decoded_texts))
            ]
            parts.append(pc.coalesce(pa.array(updates, texts.type), chunk["text"]))
        return pa.concat_arrays(parts)

    redacted = arrow_udf(redact, "binary")(col("text").cast("binary"))
    return docs.withColumn("text", redacted.cast("string"))


class _PiiDetector:
    def __init__(self, model: PiiModel) -> None:
        self._model = model
        self._table: SortedHashTable | None = None
        self._barren = np.zeros(0, np.int64)

    def find(self, texts: Sequence[str]) -> list[list[tuple[str, int, int, bool]]]:
        kinds, tokens = self._model.kinds, Tokens(texts)
        model_spans: list[list[Span]] = [[] for _ in texts]
        for last, first, label, _ in semi_crf.decode_segments(
            list(self._useful(tokens)), self._model.transitions
        ):
            model_spans[tokens.row[first]].append(
                Span(kinds[label - 1], int(tokens.start[first]), int(tokens.end[last]))
            )
        return [
            _merge_spans(list(find_pattern_spans(text)), spans)
            for text, spans in zip(texts, model_spans)
        ]

    def _useful(self, tokens: Tokens) -> Iterator[semi_crf.Segment]:
        """Return all candidate segments that could be part of the highest-scoring labelling.

        Start tokens with the same context have identical candidate scores. Score one representative per context,
        and the rest only if one of its candidates survives pruning. Fully pruned contexts are cached, which saves
        time but does not affect the result.
        """
        table = self._table = self._table or SortedHashTable(*self._model.weights.value)
        start_indices = tokens.firsts()
        context_keys = tokens.surroundings(start_indices) + table.find(
            tokens.words_before(start_indices)
        )
        context_ids, sample_indices = factorize(pa.array(context_keys))
        contexts = context_keys[sample_indices]
        samples = start_indices[sample_indices]
        is_uncached = np.ones(len(contexts), bool)
        is_uncached[
            pc.index_in(self._barren, pa.array(contexts)).drop_null().to_numpy()
        ] = False
        has_candidates = np.isin(
            samples,
            [
                segment.first
                for segment in self._scored(tokens, samples[is_uncached], table)
            ],
        )
        self._barren = np.append(contexts[is_uncached & ~has_candidates], self._barren)[
            :_CONTEXT_CACHE_SIZE
        ]
        return self._scored(tokens, start_indices[has_candidates[context_ids]], table)

    def _scored(
        self, tokens: Tokens, start_indices: np.ndarray, table: SortedHashTable
    ) -> Iterator[semi_crf.Segment]:
        """Score the candidates that begin at `start_indices` and yield those above the pruning threshold."""
        weights = table.values["weights"]
        thresholds = semi_crf.compute_pruning_thresholds(self._model.transitions)
        for offset in range(0, len(start_indices), _TOKENS_PER_CHUNK):
            first, last = tokens.candidates(
                start_indices[offset : offset + _TOKENS_PER_CHUNK]
            )
            scores = sum(
                weights.take(table.find(feature), axis=0)
                for feature in tokens.features(first, last).T
            )
            idx, label = np.nonzero(scores > thresholds)
            columns = (last[idx], first[idx], label, scores[idx, label])
            yield from map(semi_crf.Segment, *(column.tolist() for column in columns))


def _merge_spans(
    pattern_spans: list[Span], model_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    pattern_spans.sort(key=lambda span: span.start)
    starts = [span.start for span in pattern_spans]
    max_ends = [0, *accumulate((span.end for span in pattern_spans), max)]
    non_overlapping = [
        (*span, False)
        for span in model_spans
        if max_ends[bisect_left(starts, span.end)] <= span.start
    ]
    return sorted(
        [(*span, True) for span in pattern_spans] + non_overlapping,
        key=lambda span: span[1],
    )


def _redact_text(text: str, spans: list[tuple[str, int, int, bool]]) -> bytes:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]).encode()


def _iter_training_examples(
    texts: list[str], spans: list[list[dict] | None], kinds: Sequence[str]
) -> Iterator[semi_crf.Example]:
    label_by_span = {
        (row, span["start"], span["end"]): kinds.index(span["kind"]) + 1
        for row, row_spans in enumerate(spans)
        for span in row_spans or ()
        if span and span["kind"] is not None
    }
    tokens = Tokens(texts)
    first, last = tokens.candidates(tokens.firsts())
    span_keys = zip(
        tokens.row[first].tolist(),
        tokens.start[first].tolist(),
        tokens.end[last].tolist(),
    )
    labels = np.array([label_by_span.get(key, 0) for key in span_keys], np.int64)
    features = tokens.features(first, last)
    for start, end in tokens.extents():
        rows = slice(*np.searchsorted(first, [start, end]))
        if rows.start < rows.stop:
            yield semi_crf.Example(
                end - start,
                first[rows] - start,
                last[rows] - start,
                features[rows],
                labels[rows],
            )
