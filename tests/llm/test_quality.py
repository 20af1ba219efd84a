import math
from collections import Counter
from random import Random

import pytest

from driftline.llm.jobs import quality_verdicts
from driftline.llm.kneser_ney import fit_ngram_models, normalize_text, score_texts
from driftline.llm.quality import (
    QualityRules,
    drop_low_quality,
    score_quality,
    compute_text_statistics,
)
from driftline.llm.texts import family_of
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
)
from tests.support import collect_sorted_rows


def extract_ngrams(text, order):
    padded = b"\n" * (order - 1) + text
    return [padded[start : start + order] for start in range(len(text))]


def build_reference_model(counts):
    """Return a pure-Python probability function for interpolated modified Kneser-Ney smoothing."""
    if not counts or b"" in counts:
        return lambda ngram: 1 / 256
    lower_order = build_reference_model(Counter(ngram[1:] for ngram in counts))
    n = Counter(counts.values())
    discounts = [0]
    totals = Counter()
    backoff_mass = Counter()
    for k in (1, 2, 3):
        estimate = (
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            if n[k] and n[1]
            else 0
        )
        discounts.append(estimate if 0 < estimate < k else k / 2)
    for ngram, count in counts.items():
        totals[ngram[:-1]] += count
        backoff_mass[ngram[:-1]] += discounts[min(count, 3)]

    def probability(ngram):
        discounted = counts[ngram] - discounts[min(counts[ngram], 3)]
        total = totals[ngram[:-1]]
        return (
            (discounted + backoff_mass[ngram[:-1]] * lower_order(ngram[1:])) / total
            if total
            else lower_order(ngram[1:])
        )

    return probability


def test_reference_model_probabilities_sum_to_one():
    model = build_reference_model(Counter(extract_ngrams(generate_text(1).encode(), 3)))
    for context in (b"th", b"zh", b"zz"):
        assert sum(
            model(context + bytes([byte])) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "order, max_broadcast_keys", [(4, 10**6), (5, 300), (1, 10**6)]
)
def test_probabilities_match_reference_for_any_broadcast_limit(
    spark, order, max_broadcast_keys
):
    rows = [
        (i, generate_text(i, 30, lang), lang)
        for i, lang in enumerate(["en", "en", "fi"] * 8)
    ]
    rows += [
        (30, None, "en"),
        (31, "Zürich 42 😀", "en"),
        (32, generate_text(1), None),
        (33, "alone", "xx"),
        (34, *rows[0][1:]),
    ]
    docs_df = documents(spark, rows)["doc_id", "lang", "text"]
    models = fit_ngram_models(docs_df, order, max_broadcast_keys)
    scored_df = score_texts(
        docs_df, models, lambda texts: {"size": list(map(len, texts))}, "size int"
    )

    texts = [(normalize_text((text or "").encode()), lang) for _, text, lang in rows]
    expected = []
    for text, lang in texts:
        training_texts = [
            other
            for other, other_lang in texts
            if other_lang == lang and (family_of(other) ^ family_of(text)) & 1
        ]
        model = build_reference_model(
            Counter(
                ngram
                for other in training_texts
                for ngram in extract_ngrams(other, order)
            )
        )
        expected.append(
            sum(math.log10(model(ngram)) for ngram in extract_ngrams(text, order))
        )
    assert [
        value
        for _, value in collect_sorted_rows(scored_df["doc_id", "log10_probability"])
    ] == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("", (0, 0, 0, 0, 0)),
        ("é😀\N{NO-BREAK SPACE}x <b>\x0b#", (3, 8, 3, 0, 0)),
        ("a\n \n \na\na \na", (4, 4, 0, 2, 4)),
        ("a b c x a b c y A b c", (11, 11, 0, 0, 6)),
        ("a b a b", (4, 4, 0, 0, 0)),
    ],
)
def test_compute_text_statistics(text, expected):
    assert compute_text_statistics(text.encode()) == expected


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (i, generate_text(i, 150, lang), lang)
        for i, lang in enumerate(["en", "fi"] * 60)
    ]
    rows += [(200 + i, generate_text(200, 150), "en") for i in range(60)]
    rows += [
        (
            300,
            " ".join(
                word + "$#%"[len(word) % 3] * 3 for word in generate_text(300).split()
            ),
            "en",
        ),
        (301, generate_text(301, 150, "fi"), "en"),
        (
            302,
            " ".join(Random(0).choices("th er on an re he in ed nd ha".split(), k=100)),
            "en",
        ),
        (303, generate_text(303, 49), "en"),
        (304, " ".join([generate_text(304, 30)] * 3), "en"),
        (0, None, "en"),
    ]
    docs_df = documents(spark, rows)
    return docs_df, fit_ngram_models(docs_df)


def test_drops_noise_and_wrong_language_but_keeps_duplicated_prose(corpus):
    docs_df, models = corpus
    filtered_df = drop_low_quality(docs_df, models=models)
    assert filtered_df.columns == docs_df.columns
    assert [
        row[0]
        for row in collect_sorted_rows(
            filtered_df.filter("doc_id != 302").select("doc_id")
        )
    ] == [*range(120), *range(200, 260)]


def test_rejects_documents_outside_language_perplexity_bounds(corpus):
    docs_df, models = corpus
    scored_df = score_quality(
        docs_df,
        QualityRules(lower_ratio=0.8, quartile_steps=0, bands={"fi": (9.0, 10.0)}),
        models,
    )
    rows = {row.doc_id: row for row in scored_df.filter("NOT base_failed").collect()}
    assert (
        rows[302].log_perplexity < rows[302].lower
        and rows[300].log_perplexity > rows[300].upper
    )
    assert (rows[1].lower, rows[1].upper) == (9.0, 10.0)
    assert [rows[doc_id].kept for doc_id in (302, 300, 1, 2)] == [
        False,
        False,
        False,
        True,
    ]


def test_scores_every_edge_case_document(spark):
    scored_rows = score_quality(documents(spark, EDGE_CASE_DOCUMENTS)).collect()
    word_counts = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert sort_rows([(row.doc_id, row.n_words) for row in scored_rows]) == sort_rows(
        word_counts
    )
    assert all(
        row.kept is not None and math.isfinite(row.log_perplexity)
        for row in scored_rows
    )
    assert not any(row.kept for row in scored_rows if row.n_words < 50)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(score_quality(documents(spark, []))) == []


def test_job_agrees_with_unseen_labels(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    predictions = (
        quality_verdicts(spark, sample_dir).filter("NOT base_failed").collect()
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in predictions if row.doc_id in labels
    )
    assert confusion_matrix[1, False] <= 0.03 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
