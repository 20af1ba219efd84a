import math
import os
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftline.llm.jobs import TOKENIZER_FILE, packed_documents, packing_plan
from driftline.llm.packing import OpenBins, assemble_sequences, pack_pieces
from driftline.llm.tokens import ID_TYPE, tokenize_pieces
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

EDGE_CASE_TEXT = "It's ΟΔΟΣ e\u0301 \u0301a 'S x<|endoftext|>y\u2003z\x85w \N{NO-BREAK SPACE} 12,5!'t İ ok., 's. a.b, $. ,a é,"
EDGE_CASE_TEXT += " <|ENDOFTEXT|>. <|endoftext|>a, J\u030ca. IT'S. 1a.. .,"


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_reference_token_ids(rows, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]


def assert_valid_packing(plan_df, rows):
    """Assert that pieces match the reference tokens and pack contiguously within capacity; return sequence lengths."""
    expected = []
    for doc_id, ids in compute_reference_token_ids(rows):
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    start // 2048,
                    start,
                    len(piece),
                    zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
                )
            )
    actual = collect_sorted_rows(plan_df)
    sequence_lengths = defaultdict(int)
    assert [row[:5] for row in actual] == sort_rows(expected)
    for *_, length, _, sequence_id, offset in sorted(actual, key=lambda row: row[-1]):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@settings(max_examples=200)
@given(lengths=st.lists(st.integers(1, 12), max_size=60), max_open=st.integers(1, 4))
def test_open_bins_match_reference_best_fit(lengths, max_open):
    bins, reference_bins, n_created = OpenBins(12, max_open), [], 0
    for length in lengths:
        reference_bins.sort(key=lambda entry: entry[0])
        if candidates := [entry for entry in reference_bins if entry[0] >= length]:
            free_space, bin_id = reference_bins.pop(reference_bins.index(candidates[0]))
        else:
            reference_bins = reference_bins[len(reference_bins) == max_open :]
            free_space = 12
            bin_id = n_created
            n_created = n_created + 1
        assert bins.place(length) == (bin_id, 12 - free_space)
        reference_bins += [(free_space - length, bin_id)] * (free_space > length)


def test_packs_edge_case_rows_without_losing_tokens(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, EDGE_CASE_TEXT),
        (2, "a " * 2047),
        (3, "a " * 2048),
    ]
    assert_valid_packing(packing_plan(documents(spark, rows)), rows)
    assert collect_sorted_rows(packing_plan(documents(spark, []))) == []


def test_job_packs_within_one_percent_of_optimal(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    lengths = assert_valid_packing(packed_documents(spark, sample_dir), rows)
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 2048)


@pytest.mark.parametrize(
    "name, cached_words", [(TOKENIZER_FILE, 4), ("byte_bpe_50k.json", 0)]
)
def test_sequences_preserve_document_token_ids(spark, name, cached_words):
    rows = [(i, f"{generate_text(i, i)} {EDGE_CASE_TEXT}") for i in range(30)]
    pieces_df = tokenize_pieces(
        documents(spark, rows), get_tokenizer_path(name), 0, 256, cached_words
    )
    actual = []
    for row in assemble_sequences(pack_pieces(pieces_df, 256)).collect():
        pieces = np.split(np.frombuffer(row.ids, ID_TYPE), row.offsets[1:])
        actual += zip(row.doc_ids, (piece.tolist() for piece in pieces))
    assert sorted(actual) == compute_reference_token_ids(rows, name)


def test_rejects_word_cache_for_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_pieces(
            documents(spark, []),
            get_tokenizer_path("byte_bpe_50k.json"),
            0,
            8,
            cached_words=10,
        )


def test_packing_is_independent_of_partitioning_and_keeps_unpackable_rows(spark):
    rows = [(i, i * 7 % 10 + 1) for i in range(400)] + [(-1, None), (-2, 0), (-3, 11)]
    pieces_df = with_conflicting_columns(frame(spark, "doc_id int, length int", rows))
    baseline_df, repartitioned_df = (
        pack_pieces(pieces_df.repartition(n), 10, 8, 50)[
            "doc_id", "sequence_id", "offset"
        ]
        for n in (1, 5)
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(repartitioned_df)
    assert collect_sorted_rows(baseline_df.filter("sequence_id IS NULL")) == [
        (-3, None, None),
        (-2, None, None),
        (-1, None, None),
    ]
    assert baseline_df.dropna().drop("doc_id").distinct().count() == 400
