import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from driftline.llm.blocks import stable_argsort, encode_block, decode_block
from driftline.llm.word_grams import _hash_tokens
from driftline.sources.scratch import stored_compactly

NUMBERS = (
    st.integers(-(2**63), 2**63 - 1)
    | st.integers(-2, 300)
    | st.integers(2**24 - 3, 2**24 + 1)
)
TEXT_FRAGMENTS = st.sampled_from(
    [*"aAb\x00\x08\x0e\x1f\x85éÉ \t\n\x0b\x0c\r", "a" * 7, "a" * 8, "a" * 31]
)


@settings(max_examples=200)
@given(records=st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS), min_size=1))
def test_block_encoding_round_trips(records):
    fields = np.array(records, np.int64).T
    assert decode_block(encode_block(fields)).tolist() == fields.tolist()


@settings(max_examples=200)
@given(keys=st.lists(NUMBERS))
def test_stable_argsort_orders_by_full_64_bit_key(keys):
    assert stable_argsort(np.array(keys, np.int64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@settings(max_examples=300)
@given(
    texts=st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=30).map(
            lambda fragments: "".join(fragments).encode()
        ),
        min_size=1,
    )
)
def test_hashes_match_iff_tokens_are_equal(texts):
    tokenized_texts = [[*text.lower().split(), None] for text in texts]
    hashes, lengths = _hash_tokens(texts)
    assert lengths.tolist() == list(map(len, tokenized_texts))
    pairs = set(
        zip(
            (token for tokens in tokenized_texts for token in tokens),
            hashes.tolist(),
            strict=True,
        )
    )
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


def test_scratch_files_are_deleted_on_exit_and_config_is_preserved(spark):
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(cleanup_key)
    with stored_compactly(spark.range(10)) as df:
        paths = [uri.removeprefix("file:") for uri in df.inputFiles()]
        assert df.count() == 10 and all(map(os.path.exists, paths))
    assert paths and not any(map(os.path.exists, paths))
    assert spark.conf.get(cleanup_key) == original_value
