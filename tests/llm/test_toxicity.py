from collections import Counter

import pytest

from driftline.llm.jobs import toxicity_scores
from driftline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from driftline.llm.transducers import Matcher, Transducer, compose
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

# Synthetic toxicity examples, each mapped to the weight of its most toxic clause.
CLAUSE_SCORES = {
    "You are an idiot.": 1.5,
    "What an idiot you are": 1.5,
    "You total idiot": 1.875,
    "Du bist ein Trottel": 1.5,
    "I'll kill you!": 2.25,
    "You are not clever but an idiot": 0.5,
    "Not smart but stupid you": 1.5,
    "I will not. You idiot.": 1.5,
    "A stupid mistake.": 0.5,
    "Thank you. Stupid weather today.": 0.5,
    "You aren't an idiot.": 0.15,
    "I will never hurt you": 0.225,
    "A witness said you are an idiot": 0.45,
    'The sign read "Stop. You idiot." in red': 0.45,
    '"Fine," you idiot': 1.5,
    "Kill the process": 0.05,
    "You are kind": 0.0,
}


def create_labels_df(spark, rows):
    return with_conflicting_columns(frame(spark, "doc_id bigint, toxic int", rows))


def test_composition_multiplies_weights_and_selects_best_path():
    emit_x_or_y = Transducer(0, lambda state, symbol: [("x", 0, 2.0), ("y", 0, 3.0)])
    accept_single_y = Transducer(
        0,
        lambda n, symbol: [(symbol, min(2, n + (symbol == "y")), 5.0)],
        lambda n: float(n == 1),
    )
    matcher = Matcher(compose(emit_x_or_y, accept_single_y), "a")
    assert [matcher.best_weight("a" * n) for n in range(4)] == [0, 15, 150, 1500]


def test_word_weights_depend_on_clause_context(spark):
    scored_rows = collect_sorted_rows(
        score_toxicity(documents(spark, list(enumerate(CLAUSE_SCORES))))[
            "doc_id", "worst_clause", "score"
        ]
    )
    assert {
        text: row[1] for text, row in zip(CLAUSE_SCORES, scored_rows)
    } == pytest.approx(CLAUSE_SCORES)
    assert [score >= 0.5 for *_, score in scored_rows] == [
        weight > 1 for weight in CLAUSE_SCORES.values()
    ]


def test_edge_case_documents_score_as_non_toxic(spark):
    scored_rows = collect_sorted_rows(
        score_toxicity(documents(spark, EDGE_CASE_DOCUMENTS))["doc_id", "score"]
    )
    assert scored_rows == sort_rows(
        [(doc_id, scored_rows[0][1]) for doc_id, _ in EDGE_CASE_DOCUMENTS]
    )
    assert 0 < scored_rows[0][1] < 0.1


def test_learns_new_insults_without_overfitting_to_duplicates(spark):
    rows = [
        (i, f"{generate_text(i)} {f'grumb{i} th grumbo' if i % 6 == 0 else ''}")
        for i in range(90)
    ]
    rows += [(100 + i, f"{generate_text(0)} harmless grumbo") for i in range(30)]
    labels = [(doc_id, int(doc_id % 6 == 0 or doc_id >= 100)) for doc_id, _ in rows] + [
        (None, 1),
        (900, 0),
        (905, None),
        (0, 0),
    ]
    model = fit_toxicity(
        documents(spark, rows + EDGE_CASE_DOCUMENTS), create_labels_df(spark, labels)
    )
    assert (model.words, model.stems) == ({"grumbo"}, {"grumb"})

    texts = [
        f"{generate_text(500)} grumbish",
        f"{generate_text(500)} not grumbish",
        f"{generate_text(500)} harmless",
    ]
    scores = [
        row[1]
        for row in collect_sorted_rows(
            score_toxicity(documents(spark, list(enumerate(texts))), model)
        )
    ]
    assert scores[0] > 0.5 > scores[1] > scores[2]


def test_learns_insult_that_only_cooccurs_with_known_insult(spark):
    rows = [
        (i, f"{generate_text(i)} {'idiot. zog' if i % 6 == 0 else ''}")
        for i in range(60)
    ]
    model = fit_toxicity(
        documents(spark, rows),
        create_labels_df(spark, [(i, int(i % 6 == 0)) for i in range(60)]),
    )
    assert "zog" in model.words


def test_empty_input_returns_untrained_model(spark):
    assert (
        fit_toxicity(documents(spark, []), create_labels_df(spark, []))
        == ToxicityModel()
    )
    assert collect_sorted_rows(score_toxicity(documents(spark, []))) == []


def test_job_detects_toxic_documents_in_held_out_set(spark, large_dir):
    labels = dict(read_table_rows(large_dir, "labels", "doc_id", "toxic"))
    held_out_rows = toxicity_scores(spark, large_dir).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in held_out_rows
        if row.doc_id in labels
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
