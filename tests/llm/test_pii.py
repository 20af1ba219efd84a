"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftline.llm import pii_features, semi_crf
from driftline.llm.hash_arrays import SortedHashTable
from driftline.llm.jobs import personal_data
from driftline.llm.pii import find_pii, fit_pii_model, redact_pii
from driftline.llm.pii_examples import example, generate_examples
from driftline.llm.pii_features import Tokens
from driftline.llm.pii_patterns import find_pattern_spans
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "25",
    "0255",
    "256",
    "1.2.3",
    "b.c",
    "4111 1111 1111 1111",
    "é",
]
REDACTION_CASES = {
    "😀 Write to jo.81@mail.example.com or call (212) 555-0187.": "😀 Write to [EMAIL] or call [PHONE].",
    "We met Dr. Okonkwo and Laura Brandt there.": "We met Dr. [NAME] and [NAME] there.",
    "She lives at 42 Maple Street and was born on 04/11/1987.": "She lives at [ADDRESS] and was born on [BIRTH_DATE].",
    "SSN 078-05-1120, IBAN DE89 3704 0044 0532 0130 00 as agreed": "SSN [NATIONAL_ID], IBAN [IBAN] as agreed",
    "set password=9f8cb0ab732d29a210 on 10.0.0.12 now": "set password=[SECRET] on [IP] now",
    "pay with 4111 1111 1111 1111 today": "pay with [CARD] today",
    "mail root@10.0.0.12 soon": "mail [EMAIL] soon",
}
PII_FREE_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "The meeting on 04/11/1987 in New York had 42 guests and cost $1,250.00.",
    "See commit 9f8cb0ab732d29a210 and order 4111111111111112 from 300.1.2.3 please.",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_examples(spark))


def find_reference_spans(text):
    def get_reversed_digits(value):
        return [int(digit) for digit in reversed(value) if digit.isdigit()]

    def is_valid_card(value):
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(get_reversed_digits(value))
        )
        return 12 <= len(get_reversed_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(get_reversed_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def enumerate_labellings(scores, transitions, start=0, previous_label=0):
    """Yield (score, segments) for every possible labelling of the tokens from `start` onward."""
    if start == len(scores):
        yield transitions[previous_label, 0], []
    for last in range(start, min(start + scores.shape[1], len(scores))):
        for label in np.flatnonzero(np.isfinite(scores[last, last - start])):
            segment_score = (
                transitions[previous_label, label] + scores[last, last - start, label]
            )
            for suffix_score, segments in enumerate_labellings(
                scores, transitions, last + 1, label
            ):
                yield segment_score + suffix_score, [(last, start, label), *segments]


@pytest.mark.parametrize("seed", range(25))
def test_inference_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-1, 2, (6, 3, 3))
    transitions = rng.normal(0, 1, (3, 3))
    scores[:, 0, 0], scores[:, 1:, 0], transitions[0, 0] = 0, -np.inf, 0
    labellings = list(enumerate_labellings(scores, transitions))
    log_normalizer = np.logaddexp.reduce([score for score, _ in labellings])
    expected = np.zeros_like(scores)
    expected_transitions = np.zeros_like(transitions)
    for score, segments in labellings:
        labels = [0, *(label for *_, label in segments), 0]
        np.add.at(
            expected_transitions,
            (labels[:-1], labels[1:]),
            np.exp(score - log_normalizer),
        )
        for last, first, label in segments:
            expected[last, last - first, label] += np.exp(score - log_normalizer)
    actual, actual_transitions = semi_crf.compute_marginals(scores[None], transitions)
    assert np.allclose(actual[0], expected) and np.allclose(
        actual_transitions, expected_transitions
    )

    unpruned = zip(
        *np.nonzero(scores > semi_crf.compute_pruning_thresholds(transitions))
    )
    candidates = [
        semi_crf.Segment(end, end - n, label, scores[end, n, label])
        for end, n, label in unpruned
        if n <= end
    ]
    decoded = [
        segment[:3] for segment in semi_crf.decode_segments(candidates, transitions)
    ]
    assert decoded == [segment for segment in max(labellings)[1] if segment[2]]


@settings(max_examples=1000)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference(text):
    assert list(find_pattern_spans(text)) == find_reference_spans(text)


@settings(max_examples=300)
@given(
    texts=st.lists(
        st.text(st.sampled_from("aZ9_. \n\xa0") | st.characters(codec="utf-8")),
        max_size=4,
    )
)
def test_tokenization_matches_reference_regex(texts):
    tokens = Tokens(texts)
    expected = [
        (row, *match.span())
        for row, text in enumerate(texts)
        for match in re.finditer(r"[^\W_]+|\S", text)
    ]
    assert [
        span for span in zip(tokens.row, tokens.start, tokens.end) if span[0] >= 0
    ] == expected


@settings(max_examples=300)
@given(
    words=st.lists(
        st.text("aAZ9²ßİΣǅ中", max_size=20)
        | st.sampled_from(["DR", "Rue", "José", "+"])
    )
)
def test_batched_word_features_match_per_word_features(words):
    words = ["", "A" * 15, "A" * 16, *words]
    assert pii_features._describe_words(words).T.tolist() == [
        list(pii_features._describe(word)) for word in words
    ]


def test_computes_word_features_once_per_case_and_length(monkeypatch):
    calls = []
    original_describe = pii_features._describe
    monkeypatch.setattr(
        pii_features,
        "_describe",
        lambda word: calls.append(word) or original_describe(word),
    )
    Tokens(["Alpha Bravo Delta ALPHA BRAVO DELTA"])
    assert len([word for word in calls if word]) == 2


def test_context_ignores_tokens_outside_feature_window():
    shared_text = "a b c 7 d e f g h i j k l"
    tokens = Tokens([f"x {shared_text} x", f"X {shared_text} !"])
    start_indices = np.flatnonzero((tokens.start == 4) & (tokens.row >= 0))
    assert len(start_indices) == 2 and len(set(tokens.surroundings(start_indices))) == 1


def test_identical_contexts_produce_identical_candidate_features():
    rng, texts, features_by_context = np.random.default_rng(0), [], {}
    fragments = [
        "a ",
        "a ",
        "a",
        "B ",
        ".",
        "-",
        "+ ",
        " ",
        "dr ",
        "7",
        "a1 ",
        "a12 ",
        "4111111111111111 ",
    ]
    for _ in range(12):
        parts = list(rng.choice(fragments, 22))
        texts += [
            "".join([*parts[:i], fragment, *parts[i + 1 :]])
            for i in range(22)
            for fragment in fragments
        ]
    tokens = Tokens([*texts, *(text.replace("41", "42") for text in texts[::20]), ""])
    start_indices = tokens.firsts()
    first, last = tokens.candidates(start_indices)
    features = tokens.features(first, last)
    features[features == tokens.words_before(first)[:, None]] = 0
    features_by_start = np.split(
        np.column_stack([last - first, features]), first.searchsorted(start_indices[1:])
    )
    for context, candidate_features in zip(
        tokens.surroundings(start_indices).tolist(), features_by_start
    ):
        assert np.array_equal(
            features_by_context.setdefault(context, candidate_features),
            candidate_features,
        )


def test_duplicate_rows_get_same_spans_alongside_null_and_empty_rows(spark, model):
    text = "We met Dr. Okonkwo there."
    spans = [("name", 11, 18, False)]
    docs_df = documents(
        spark, [(1, text), (1, None), (1, text), (None, ""), (None, text)]
    ).coalesce(1)
    actual = [
        (row.doc_id or 0, list(map(tuple, row.spans)))
        for row in find_pii(docs_df, model).collect()
    ]
    assert sorted(actual) == [(0, []), (0, spans), (1, []), (1, spans), (1, spans)]


def test_patterns_avoid_catastrophic_backtracking():
    text = (
        f"{'a' * 500_000} @ {'0' * 500_000}7.1.1.1 x {'1' * 500_000} +1{' ' * 500_000}"
    )
    assert list(find_pattern_spans(text)) == [("ip", 500_003, 1_000_010)]


def test_redacts_pii_without_false_positives(spark, model):
    redacted_df = redact_pii(
        documents(spark, list(enumerate([*REDACTION_CASES, *PII_FREE_TEXTS]))), model
    )
    assert [text for _, text in collect_sorted_rows(redacted_df["doc_id", "text"])] == [
        *REDACTION_CASES.values(),
        *PII_FREE_TEXTS,
    ]


def test_detects_names_with_any_whitespace_and_non_ascii_capitals(spark, model):
    names = [
        "Laura\nBrandt",
        "Laura  Brandt",
        "Laura\N{NO-BREAK SPACE}Brandt",
        "Anna Šimková",
        "Olga Иванова",
    ]
    redactions = {**dict.fromkeys(names, "[NAME]"), "Dr.\nOkonkwo": "Dr.\n[NAME]"}
    add_context = f"{generate_text(1)} we met {{}} there {generate_text(2)}".format
    redacted_df = redact_pii(
        documents(spark, list(enumerate(map(add_context, redactions)))), model
    )
    assert [
        text for _, text in collect_sorted_rows(redacted_df["doc_id", "text"])
    ] == list(map(add_context, redactions.values()))


def test_spans_match_per_segment_scoring(spark, model, small_dir, monkeypatch):
    monkeypatch.setattr("driftline.llm.texts._CHUNK_BYTES", 20_000)
    texts = [example(seed)[0] for seed in range(10**6, 10**6 + 600)] * 2
    texts += [text or "" for (text,) in read_table_rows(small_dir, "documents", "text")]
    table = SortedHashTable(*model.weights.value)
    thresholds = semi_crf.compute_pruning_thresholds(model.transitions)
    for doc_id, spans in find_pii(
        documents(spark, list(enumerate(texts))).coalesce(1), model
    ).collect():
        tokens = Tokens([texts[doc_id]])
        first, last = tokens.candidates(tokens.firsts())
        scores = sum(
            table.values["weights"][table.find(feature)]
            for feature in tokens.features(first, last).T
        )
        candidates = [
            semi_crf.Segment(last[n], first[n], k, float(scores[n, k]))
            for n, k in np.argwhere(scores > thresholds)
        ]
        decoded = semi_crf.decode_segments(candidates, model.transitions)
        model_spans = [
            (model.kinds[seg.label - 1], tokens.start[seg.first], tokens.end[seg.last])
            for seg in decoded
        ]
        pattern_spans = [span for span in spans if span.by_pattern]
        expected = [
            span
            for span in model_spans
            if not any(
                other.start < span[2] and span[1] < other.end for other in pattern_spans
            )
        ]
        assert [span[:3] for span in spans if not span.by_pattern] == expected


def test_span_precision_and_recall_on_held_out_examples(spark, model):
    held_out = {seed: example(seed) for seed in range(10**6, 10**6 + 600)}
    rows = find_pii(
        documents(spark, [(seed, text) for seed, (text, _) in held_out.items()]), model
    ).collect()
    predicted = {(row.doc_id, *span[:3]) for row in rows for span in row.spans}
    ground_truth = {
        (seed, *span) for seed, (_, spans) in held_out.items() for span in spans
    }
    assert len(predicted & ground_truth) > 0.92 * max(len(predicted), len(ground_truth))


def test_edge_case_rows_pass_through_unchanged(spark, model):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "1, " * 20_000)]
    docs_df = documents(spark, rows)
    assert collect_sorted_rows(find_pii(docs_df, model)) == sort_rows(
        [(doc_id, []) for doc_id, _ in rows]
    )
    assert collect_sorted_rows(redact_pii(docs_df, model)) == collect_sorted_rows(
        docs_df
    )
    assert (
        collect_sorted_rows(find_pii(documents(spark, []), model))
        == collect_sorted_rows(redact_pii(documents(spark, []), model))
        == []
    )


def test_untrained_model_redacts_only_pattern_matches(spark):
    untrained_model = fit_pii_model(generate_examples(spark, 0))
    redacted_df = redact_pii(
        documents(spark, [(1, "Dr. Okonkwo, 10.0.0.12")]), untrained_model
    )
    assert redacted_df.first().text == "Dr. Okonkwo, [IP]"


def test_job_reports_all_pattern_spans_and_none_for_pii_free_text(spark, sample_dir):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    for row in personal_data(spark, sample_dir).collect():
        text = texts.pop(row.doc_id)
        spans = sorted(find_reference_spans(text), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert bool(row.spans) == bool(
            spans or re.search("AKIA|password=|token = ", text)
        )
    assert not texts
