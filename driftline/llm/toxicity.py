"""Score documents for toxicity by matching their clauses against a weighted grammar.

The grammar works without training. Given labels, training extends its insult lexicon with words and stems
associated with toxic documents, and fits a logistic regression that maps clause weights to a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    lit,
    ln,
    log1p,
    rtrim,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from driftline.joins import lookup_join
from driftline.llm.abuse_grammar import (
    INSULT,
    QUOTE,
    VIOLENCE,
    WORD,
    LEXICON,
    build_abuse_matcher,
)
from driftline.llm.texts import (
    ColumnMap,
    rows_to_columns,
    decoded,
    family_of,
    map_texts,
    extract_words,
)
from driftline.sources.scratch import materialize, materialize_counting

_STEM_LENGTH = 5
_MIN_DOCUMENT_FREQUENCY = 3
_CLAUSE_END_PATTERN = re.compile(r"[.!?;]+")
_QUOTATION_MARK_PATTERN = re.compile('["“”„«»]')
_CONTRACTED_NOT_PATTERN = re.compile("n['’]t\\b", re.IGNORECASE)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults, as whole `words` and five-letter `stems`, and the logistic regression `coefficients`.

    Coefficient order: intercept, maximum clause weight, total clause weight, and clause weight density.
    """

    words: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = (-3.0, 2.0, 1.0, 1.0)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return each row's `doc_id`, `score` from 0 to 1, matched clause count and maximum clause weight.

    Only the text is scored, and it is never truncated. A null or empty text scores the same as one with no
    matches. Null ids and duplicate rows are preserved, other columns are ignored regardless of name,
    and empty input produces empty output.
    """
    log_odds = sum(
        weight * feature
        for weight, feature in zip(model.coefficients, _build_features(), strict=True)
    )
    matched = _match_clauses(docs.select("doc_id", "text"), model)
    return matched.select(
        "doc_id", (1 / (1 + exp(-log_odds))).alias("score"), "n_clauses", "worst_clause"
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 200_000,
    max_terms: int = 50_000,
    min_precision: float = 0.7,
) -> ToxicityModel:
    """Fit a model on `docs` joined by `doc_id` to `labels`, whose `toxic` column is 1 or 0.

    At most `max_labels` ids are sampled by hash. Null ids and labels are ignored, and an id with conflicting labels
    is toxic. Exact and near duplicates count once; otherwise every rare word in a heavily duplicated text would look
    like an insult. A term is learned if at least `min_precision` of its documents are toxic and the association is
    statistically significant; the `max_terms` most significant are kept. Without labels, returns the untrained model.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sample = materialize(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labels)
    )
    texts = docs.select("doc_id", "text")

    families = map_texts(
        lookup_join(texts, sample, "doc_id"),
        lambda chunk, _: {"family": list(map(family_of, chunk))},
        "family bigint",
    )
    deduplicated = (
        families.groupBy("family", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("family")
        .distinct()
    )
    training = materialize(lookup_join(texts, materialize(deduplicated), "doc_id"))

    terms = (
        _find_discriminative_terms(training.drop("doc_id"), min_precision)
        .limit(max_terms)
        .collect()
    )
    model = ToxicityModel(
        words=frozenset(term for term, is_stem in terms if not is_stem),
        stems=frozenset(term for term, is_stem in terms if is_stem),
    )
    examples = (
        _match_clauses(training, model)
        .groupBy("doc_id", "toxic")
        .agg(*map(F.max, _build_features()))
        .toArrow()
    )
    toxic, *features = (column.to_numpy() for column in examples.columns[1:])
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            np.column_stack(features), toxic, np.array(model.coefficients)
        ),
    )


class _ClauseScorer:
    """Computes the weights of the clauses in a text that match the grammar."""

    def __init__(self, model: ToxicityModel) -> None:
        lexicon_classes = {
            word: word_class
            for word_class, words in LEXICON.items()
            for word in words.split()
        }
        self._classes = dict.fromkeys(model.words, INSULT) | lexicon_classes
        self._attacks = frozenset(
            word
            for word, word_class in self._classes.items()
            if word_class in (INSULT, VIOLENCE)
        )
        self._stems = model.stems
        self._matcher = build_abuse_matcher()

    def can_match(self, words: list[str]) -> bool:
        """Return whether any word is an insult or violence term. The grammar requires one, so it can otherwise be skipped."""
        if not self._attacks.isdisjoint(words):
            return True
        return bool(self._stems) and not self._stems.isdisjoint(
            [word[:_STEM_LENGTH] for word in words]
        )

    def weights(self, text: str) -> Iterator[float]:
        for line in _CONTRACTED_NOT_PATTERN.sub(" not", text).splitlines():
            is_quoted = False
            for clause in _CLAUSE_END_PATTERN.split(line):
                parts = [
                    extract_words(part)
                    for part in _QUOTATION_MARK_PATTERN.split(clause)
                ]
                if any(map(self.can_match, parts)):
                    symbols = [
                        symbol
                        for part in parts
                        for symbol in (QUOTE, *map(self._class_of, part))
                    ]
                    yield self._matcher.best_weight(
                        symbols if is_quoted else symbols[1:]
                    )
                is_quoted ^= len(parts) % 2 == 0

    def _class_of(self, word: str) -> str:
        return self._classes.get(word) or (
            INSULT if word[:_STEM_LENGTH] in self._stems else WORD
        )


def _match_clauses(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    scorer = _ClauseScorer(model)

    def match_batch(texts: list[bytes], _: pa.RecordBatch) -> ColumnMap:
        rows = []
        for text in map(decoded, texts):
            words = extract_words(text)
            weights = list(scorer.weights(text)) if scorer.can_match(words) else []
            rows.append(
                (
                    len(words),
                    len(weights),
                    max(weights, default=0.0),
                    math.fsum(weights),
                )
            )
        return rows_to_columns(
            rows, ["n_words", "n_clauses", "worst_clause", "all_clauses"]
        )

    return map_texts(
        docs,
        match_batch,
        "n_words bigint, n_clauses bigint, worst_clause double, all_clauses double",
    )


def _build_features() -> list[Column]:
    per_hundred_words = 100 * col("all_clauses") / (col("n_words") + 50)
    return [
        lit(1.0),
        col("worst_clause"),
        log1p("all_clauses"),
        log1p(per_hundred_words),
    ]


def _find_discriminative_terms(training: DataFrame, min_precision: float) -> DataFrame:
    """Return the (`term`, `is_stem`) pairs associated with toxic documents, most significant first.

    Each term is tested on all toxic documents, and again on only those with no lexicon insult, where terms from
    an underrepresented language have a stronger signal. Its likelihood ratio must exceed the number of terms tested.
    """
    lexicon_insults = frozenset(LEXICON[INSULT].split())
    count_cols = ["n_clean", "n_toxic", "n_unexplained"]

    def count_terms(texts: list[bytes], chunk: pa.RecordBatch) -> ColumnMap:
        terms, sizes, indicators = [], [], []
        for text, toxic in zip(texts, chunk["toxic"].to_pylist()):
            words = set(extract_words(decoded(text)))
            # Add an empty sentinel term to every document, so its counts give the document totals.
            doc_terms = [
                "",
                *words,
                *{
                    word[:_STEM_LENGTH] + "*"
                    for word in words
                    if len(word) >= _STEM_LENGTH
                },
            ]
            terms += doc_terms
            sizes.append(len(doc_terms))
            indicators.append(
                (not toxic, toxic, toxic and lexicon_insults.isdisjoint(words))
            )
        encoded = pa.array(terms, pa.string()).dictionary_encode()
        totals = (
            np.bincount(encoded.indices, np.repeat(flags, sizes)).astype(np.int64)
            for flags in zip(*indicators)
        )
        return {"term": encoded.dictionary, **dict(zip(count_cols, totals))}

    partial_counts = map_texts(
        training,
        count_terms,
        ", ".join(["term string", *(f"{name} bigint" for name in count_cols)]),
        carry=(),
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    counts, n_tested = materialize_counting(
        counts.filter(f"n_clean + n_toxic >= {_MIN_DOCUMENT_FREQUENCY}"), lit(True)
    )
    doc_totals = counts.filter(col("term") == "").first() or dict.fromkeys(
        count_cols, 0
    )

    def log_likelihood_ratio(toxic_col: str) -> Column:
        precision = try_divide(toxic_col, col(toxic_col) + col("n_clean"))
        base_rate = lit(
            doc_totals[toxic_col]
            / max(1, doc_totals[toxic_col] + doc_totals["n_clean"])
        )
        toxic_llr = ln(try_divide(precision, base_rate))
        clean_llr = ln(try_divide(1 - precision, 1 - base_rate))
        llr = col(toxic_col) * toxic_llr + col("n_clean") * zeroifnull(clean_llr)
        return when((precision >= min_precision) & (precision > base_rate), llr)

    max_llr = greatest(*map(log_likelihood_ratio, count_cols[1:]))
    significant_terms = counts.filter(max_llr > math.log(n_tested + 1)).orderBy(
        max_llr.desc(), "term"
    )
    return significant_terms.select(rtrim("term", lit("*")), col("term").endswith("*"))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with a unit-variance Gaussian prior centered on `prior`, using damped Newton steps."""
    weights = prior
    for _ in range(100):
        p = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = (features.T * (p * (1 - p))) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, features.T @ (p - labels) + weights - prior)
        weights = weights - step / (1 + np.linalg.norm(step))
    return tuple(weights.round(9).tolist())
