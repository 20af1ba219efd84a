import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftline.llm.hash_arrays import build_hash_index
from driftline.llm.texts import family_of, extract_words
from driftline.llm.weights import broadcast_weights, sum_weights
from tests.llm.support import generate_text
from tests.support import frame, collect_sorted_rows

KEYS = st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 40)


@settings(max_examples=200)
@given(stored=st.lists(KEYS, unique=True), others=st.lists(KEYS))
def test_hash_index_matches_dict_lookup(stored, others):
    hash_index = build_hash_index(np.array(stored, np.int64))
    actual = hash_index.values["no"][
        hash_index.find(np.array(stored + others, np.int64))
    ]
    assert actual.tolist() == [
        stored.index(key) + 1 if key in stored else 0 for key in stored + others
    ]


@pytest.mark.parametrize("bound", [0, 3, 100])
def test_sums_include_all_weights_for_any_broadcast_limit(spark, bound):
    def extract_features(texts, chunk, table):
        keys = np.array(
            [int(word) for text in texts for word in text.split()], np.int64
        )
        word_counts = [len(text.split()) for text in texts]
        return {"n": word_counts}, keys, np.repeat(np.arange(len(texts)), word_counts)

    weights_df = frame(
        spark,
        "key bigint, count bigint, weight double",
        [(i, 2**i, 10.0**i) for i in range(6)],
    )
    weights = broadcast_weights(weights_df, bound)
    docs_df = frame(
        spark,
        "doc_id int, text string",
        [(1, "0 0 5 99"), (1, "0 0 5 99"), (2, None), (None, "1 4")],
    )
    sums_df = sum_weights(docs_df, weights, ["weight"], extract_features, "n int")
    assert len(weights.frequent.value[0]) - 1 == min(bound, 6)
    assert collect_sorted_rows(sums_df) == [
        (None, 2, 10_010.0),
        (1, 4, 100_002.0),
        (1, 4, 100_002.0),
        (2, 0, 0.0),
    ]


def test_family_hash_groups_most_near_duplicates_and_separates_distinct_texts():
    texts = [generate_text(seed, 400).encode() for seed in range(100)]
    assert len(set(map(family_of, texts))) == 100
    assert (
        sum(
            family_of(text) == family_of(b"new " + text[:700] + b"x" + text[701:])
            for text in texts
        )
        > 90
    )


def test_extract_words_lowercases_and_splits_on_punctuation():
    assert extract_words("“Élan’s” 2nd—try,\N{NO-BREAK SPACE}a_b") == [
        "élan",
        "s",
        "2nd",
        "try",
        "a",
        "b",
    ]
