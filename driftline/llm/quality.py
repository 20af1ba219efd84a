"""Filter out documents that are too short, too repetitive, or n-gram perplexity outliers for their language.

Perplexity is normalized per word, counting only tokens that contain a letter or digit. Symbol noise, menus and
keyword lists therefore score above their language's band, while filler made of very common words scores below it.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, ln, percentile, struct, when

from driftline.joins import lookup_join
from driftline.llm.kneser_ney import NgramModels, fit_ngram_models, score_texts
from driftline.llm.texts import (
    ColumnMap,
    rows_to_columns,
    content_hash,
    decoded,
    match_documents,
)
from driftline.sources.scratch import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = string.punctuation.encode()
_CONTENT_COLUMNS = ("text", "lang")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules, and the accepted log perplexity band for documents that pass them.

    A language's band spans `lower_ratio` to `upper_ratio` times its median. For high-variance languages, it widens
    to `quartile_steps` times the log-scale distance from the median to the lower quartile. Duplicate documents
    count once. `bands` overrides the band for a language with a fixed minimum and maximum log10 perplexity.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    lower_ratio: float = 0.6
    upper_ratio: float = 1.3
    quartile_steps: float = 6.0
    bands: Mapping[str | None, tuple[float, float]] = field(default_factory=dict)


def score_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    models: NgramModels | None = None,
) -> DataFrame:
    """Score each (`doc_id`, `text`, `lang`) row with `models`, or with models fitted on `docs` if none are given.

    Returns `doc_id`, the `STATISTICS`, `base_failed`, `kept`, `lang`, `log_perplexity` and the band's inclusive
    `lower` and `upper` bounds. Words are split on ASCII whitespace. Null or empty texts have no words and fail
    the base rules. A null language gets its own band, and a language has no band if none of its documents
    pass the base rules. Long texts are not truncated, and rows with null or duplicate IDs are scored on their
    own text. Other columns are ignored regardless of name, and empty input returns an empty DataFrame.
    """
    return _apply_quality_rules(docs, rules, models).drop("content_hash")


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    models: NgramModels | None = None,
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with all their original columns."""
    rejected = (
        _apply_quality_rules(docs, rules, models)
        .filter(~col("kept"))
        .select("doc_id", "content_hash")
        .distinct()
    )
    return match_documents(docs, materialize(rejected), "anti", _CONTENT_COLUMNS)


def compute_text_statistics(text: bytes) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines, and words covered by a repeated trigram."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = 0
    if len(trigram_counts) < len(trigrams):
        is_repeated = (
            np.fromiter(
                map(trigram_counts.__getitem__, trigrams), np.int64, len(trigrams)
            )
            > 1
        )
        n_repeat_words = np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(words),
        len(decoded(b"".join(words))),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, models: NgramModels | None
) -> DataFrame:
    stat_columns = [*STATISTICS, "n_real_words"]

    def compute_batch_statistics(texts: list[bytes]) -> ColumnMap:
        rows = [
            (
                *compute_text_statistics(text),
                len(text.translate(None, _PUNCTUATION).split()),
            )
            for text in texts
        ]
        return rows_to_columns(rows, stat_columns)

    scored = score_texts(
        docs.select("doc_id", content_hash(*_CONTENT_COLUMNS), "lang", "text"),
        models or fit_ngram_models(docs),
        compute_batch_statistics,
        ", ".join(f"{name} bigint" for name in stat_columns),
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    scored = materialize(scored).withColumns(
        {
            "base_failed": (col("n_words") < rules.min_words) | is_repetitive,
            "log_perplexity": -col("log10_probability")
            / greatest("n_real_words", lit(1)),
            "model": struct("lang", "fold"),
        }
    )
    with_bands = lookup_join(
        scored,
        materialize(
            _compute_perplexity_bands(scored.filter(~col("base_failed")), rules)
        ),
        "model",
        "left",
    )
    passes_rules = ~col("base_failed") & col("log_perplexity").between(
        col("lower"), col("upper")
    )
    detail_columns = ["lang", "log_perplexity", "lower", "upper", "content_hash"]
    return with_bands.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        passes_rules.alias("kept"),
        *detail_columns,
    )


def _compute_perplexity_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the band for each `model`. Rounding to three decimals bounds the cardinality for exact percentiles."""
    family_score = F.round(ln(greatest(F.min("log_perplexity"), lit(1e-9))), 3)
    family_scores = scored.groupBy("model", "family").agg(family_score.alias("vote"))
    quartiles = family_scores.groupBy("model").agg(
        percentile("vote", [0.25, 0.5]).alias("quartiles")
    )
    median = col("quartiles")[1]
    half_width = rules.quartile_steps * (median - col("quartiles")[0])
    lower = exp(median - greatest(half_width, lit(-math.log(rules.lower_ratio))))
    upper = exp(median + greatest(half_width, lit(math.log(rules.upper_ratio))))
    for lang, (fixed_lower, fixed_upper) in rules.bands.items():
        is_fixed = col("model.lang").eqNullSafe(lit(lang))
        lower = when(is_fixed, fixed_lower).otherwise(lower)
        upper = when(is_fixed, fixed_upper).otherwise(upper)
    return quartiles.select("model", lower.alias("lower"), upper.alias("upper"))
