import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from driftline.llm import blocks, key_filter, suffix_tree, word_grams
from driftline.llm.jobs import language_model_scores
from driftline.llm.suffix_tree import fit_suffix_tree, score_documents
from driftline.sources.files import FileSystem
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
)
from tests.support import collect_sorted_rows


def iter_token_contexts(text, max_depth=3):
    """Yield each token with its preceding contexts, shortest first. None marks the start and end of a text."""
    tokens = [None, *(text or "").encode().lower().split(), None]
    for pos in range(1, len(tokens)):
        yield tokens[pos], [
            tuple(tokens[pos - depth : pos]) for depth in range(min(max_depth, pos) + 1)
        ]


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of the suffix tree language model."""

    def __init__(self, texts):
        self.counts = defaultdict(Counter)
        self.states = {}
        for text in texts:
            for token, contexts in iter_token_contexts(text):
                for context in contexts:
                    self.counts[context][token] += 1
        self.n, self.v = self.counts[()].total(), len(self.counts[()])
        for context, counts in sorted(
            self.counts.items(), key=lambda entry: len(entry[0])
        ):
            if context and counts.total() >= 5:
                n = Counter(counts.values())
                self.states[context] = (
                    (n[1] + 1) / (n[1] + 2 * n[2] + 2),
                    counts.total(),
                )
                gains = (
                    c * math.log(self.p(w, context, 1) / self.p(w, context[1:], 1))
                    for w, c in counts.items()
                )
                if sum(gains) / counts.total() < 0.05:
                    del self.states[context]

    def p(self, token, context, n_held_out=0):
        if not context:
            return (self.counts[()][token] - n_held_out + 1) / (
                self.n - n_held_out + self.v + 1
            )
        backoff_prob = self.p(token, context[1:], n_held_out)
        if context not in self.states:
            return backoff_prob
        (discount, total), count = (
            self.states[context],
            self.counts[context][token] - n_held_out,
        )
        n_distinct = len(self.counts[context]) - (n_held_out and count == 0)
        return (max(count - discount, 0) + discount * n_distinct * backoff_prob) / (
            total - n_held_out
        )

    def score(self, text):
        token_contexts = [
            (token, contexts[-1]) for token, contexts in iter_token_contexts(text)
        ]
        return (
            len(token_contexts),
            sum(token in self.counts[()] for token, _ in token_contexts),
            sum(math.log10(self.p(token, ())) for token, _ in token_contexts),
            sum(
                math.log10(self.p(token, context)) for token, context in token_contexts
            ),
        )


def assert_close(actual, expected):
    assert [row[:-2] for row in actual] == [row[:-2] for row in expected]
    assert [row[-2:] for row in actual] == [
        pytest.approx(row[-2:], rel=1e-9) for row in expected
    ]


# The token after "b c" depends on the token three positions back, so "x b c" is a state although its suffix is pruned.
TRAINING_TEXTS = [
    f"{generate_text(i, 12)} {'x b c d' if i % 2 else 'y b c e'} {generate_text(-i, i % 3)}"
    for i in range(80)
]
TRAINING_TEXTS += [None] * 6


@pytest.mark.parametrize("max_broadcast_keys", [20, 10**6])
def test_scores_match_reference_for_any_broadcast_limit(spark, max_broadcast_keys):
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    tree = fit_suffix_tree(
        documents(spark, list(enumerate(TRAINING_TEXTS))),
        max_broadcast_keys=max_broadcast_keys,
    )
    rows = EDGE_CASE_DOCUMENTS + [
        (1, "X b c d"),
        (2, "x b c e"),
        (3, TRAINING_TEXTS[0]),
    ]
    assert (b"x", b"b", b"c") in reference.states and (
        b"b",
        b"c",
    ) not in reference.states
    assert tree.states.count() == len(reference.states)
    expected = sort_rows([(doc_id, *reference.score(text)) for doc_id, text in rows])
    assert_close(
        collect_sorted_rows(score_documents(documents(spark, rows), tree)), expected
    )


def test_contexts_are_evaluated_regardless_of_relative_frequency(spark):
    texts = ["a " * 100_000, *["p q r s", "t q r u"] * 5, *["v w"] * 4]
    reference = ReferenceSuffixTree(texts)
    assert {(b"p",), (b"p", b"q", b"r")} <= set(reference.states) and (
        b"v",
    ) not in reference.states
    docs_df = documents(spark, list(enumerate(texts)))
    expected = [(doc_id, *reference.score(text)) for doc_id, text in enumerate(texts)]
    assert_close(
        collect_sorted_rows(
            score_documents(docs_df.filter("doc_id > 0"), fit_suffix_tree(docs_df))
        ),
        expected[1:],
    )


def test_scores_match_reference_with_saturated_filters_and_no_broadcast_weights(
    spark, monkeypatch
):
    monkeypatch.setattr(key_filter, "_MAX_BLOCKS", 1)
    texts = [*TRAINING_TEXTS, *[generate_text(i, 30) for i in range(20)] * 5]
    reference = ReferenceSuffixTree(texts)
    docs_df = documents(spark, list(enumerate(texts)))
    tree = fit_suffix_tree(docs_df, max_broadcast_keys=0)
    assert tree.state_filter.value.tolist() == [-1] and tree.states.count() == len(
        reference.states
    )
    assert_close(
        collect_sorted_rows(score_documents(docs_df, tree)),
        [(doc_id, *reference.score(text)) for doc_id, text in enumerate(texts)],
    )


def test_scores_match_reference_when_skewed_contexts_span_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_PART_TOKENS", 40)
    monkeypatch.setattr(suffix_tree, "_ROW_BITS", 2)
    monkeypatch.setattr(word_grams, "_CHUNK_TOKENS", 30)
    monkeypatch.setattr(blocks, "_BATCH_RECORDS", 7)
    texts = [
        *TRAINING_TEXTS,
        *[f"w{i % 9} of the v{i % 3} the u{i % 5} of the" for i in range(200)],
    ]
    reference = ReferenceSuffixTree(texts)
    rows = [*enumerate(texts), (-1, "the new of the v1 w3 of the v2")]
    tree = fit_suffix_tree(documents(spark, rows[:-1]), max_broadcast_keys=20)
    assert 1 < tree.splits[0][-1] < tree.splits[1][-1] < tree.splits[2][-1]
    assert tree.states.count() == len(reference.states)
    expected = sort_rows([(doc_id, *reference.score(text)) for doc_id, text in rows])
    assert_close(
        collect_sorted_rows(score_documents(documents(spark, rows), tree)), expected
    )


def test_checkpoint_storage_is_under_six_bytes_per_token(spark):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(2_000)]
    docs_df = documents(
        spark, [(i, " ".join(rng.choices(words, k=1_000))) for i in range(200)]
    )
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    fs = FileSystem(spark, checkpoint_dir)
    bytes_before = fs.usage(checkpoint_dir)[1]
    tree = fit_suffix_tree(docs_df)
    assert fs.usage(checkpoint_dir)[1] - bytes_before < 6 * tree.n_tokens


def test_zero_depth_tree_returns_unigram_scores(spark):
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    docs_df = documents(spark, list(enumerate(TRAINING_TEXTS)))
    expected = [
        (doc_id, *reference.score(text)[:3], reference.score(text)[2])
        for doc_id, text in enumerate(TRAINING_TEXTS)
    ]
    assert_close(
        collect_sorted_rows(
            score_documents(docs_df, fit_suffix_tree(docs_df, max_depth=0))
        ),
        expected,
    )


def test_reference_probabilities_sum_to_one_for_every_state():
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    for context in [(), *reference.states]:
        assert sum(
            reference.p(token, context) for token in [*reference.counts[()], b"unknown"]
        ) == pytest.approx(1)


def test_handles_empty_input(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert collect_sorted_rows(score_documents(documents(spark, []), tree)) == []
    assert collect_sorted_rows(
        score_documents(documents(spark, [(1, "a b")]), tree)
    ) == [(1, 3, 0, 0.0, 0.0)]


def test_job_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, small_dir
):
    docs = read_table_rows(small_dir, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceSuffixTree(
        [text for doc_id, text in docs if doc_id not in held_out_ids]
    )
    columns = [
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ]
    actual = collect_sorted_rows(
        language_model_scores(spark, small_dir).select(columns)
    )
    assert_close(
        actual,
        sorted(
            (doc_id, doc_id in held_out_ids, reference.n, *reference.score(text))
            for doc_id, text in docs
        ),
    )
    assert sum(row[-1] - row[-2] for row in actual if row[1]) > 0
