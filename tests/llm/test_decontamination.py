import re
from itertools import combinations
from random import Random

import pytest

from driftline.llm.decontamination import (
    SeedSearchConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from driftline.llm.jobs import benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

BENCHMARK_WORDS = [f"w{i}" for i in range(13)]


def items(spark, rows):
    return with_conflicting_columns(frame(spark, "item_id bigint, text string", rows))


def find_contamination_brute_force(docs, benchmark):
    for doc_id, text in docs:
        for item_id, item_text in benchmark:
            doc_words, item_words = text.split(), item_text.split()
            width, max_mismatches = (
                (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
            )
            overlap_mask = [" "] * len(doc_words)
            for start in range(len(doc_words) - width + 1):
                for item_start in range(len(item_words) - width + 1):
                    if (
                        width >= 7
                        and sum(
                            doc_words[start + i] != item_words[item_start + i]
                            for i in range(width)
                        )
                        <= max_mismatches
                    ):
                        overlap_mask[start : start + width] = "x" * width
            yield from (
                (doc_id, item_id, *match.span())
                for match in re.finditer("x+", "".join(overlap_mask))
            )


@pytest.mark.parametrize("bitmap_bits", [6, 20], ids=["full bitmap", "sparse bitmap"])
def test_overlaps_match_brute_force(spark, bitmap_bits):
    rng = Random(1)
    docs = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(60)
    ]
    benchmark = [
        (length, " ".join(rng.choices("ab", k=length)))
        for length in (0, 6, 7, 11, 13, 14, 25)
    ]
    overlaps_df = find_overlaps(
        documents(spark, docs),
        items(spark, benchmark),
        SeedSearchConfig(bitmap_bits=bitmap_bits),
    )
    assert collect_sorted_rows(overlaps_df.drop("content_hash")) == sorted(
        find_contamination_brute_force(docs, benchmark)
    )


def test_tolerates_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = [
        (
            len(indices),
            " ".join(
                "other" if i in indices else word
                for i, word in enumerate(BENCHMARK_WORDS)
            ),
        )
        for indices in substitutions
    ]
    flagged_df = flag_contaminated(
        documents(spark, docs), items(spark, [(1, " ".join(BENCHMARK_WORDS))])
    )
    assert collect_sorted_rows(
        flagged_df.groupBy("doc_id", "contaminated").count()
    ) == [(2, True, 78), (3, False, 286)]


def test_flags_edge_case_rows_independently(spark, either_join):
    leaked_text = f"Before: “{', '.join(BENCHMARK_WORDS).upper()}!” after"
    docs_df = documents(
        spark,
        EDGE_CASE_DOCUMENTS
        + [(905, leaked_text), (None, leaked_text), (None, leaked_text)],
    )
    benchmark_df = items(
        spark,
        [
            (None, None),
            (2, ""),
            *[(4, " ".join(BENCHMARK_WORDS))] * 2,
            (3, " ".join(BENCHMARK_WORDS)),
        ],
    )
    clean_rows = [(doc_id, False, 0, 0, None) for doc_id, _ in EDGE_CASE_DOCUMENTS]
    contaminated_rows = [(doc_id, True, 2, 13, 3) for doc_id in (905, None, None)]
    assert collect_sorted_rows(flag_contaminated(docs_df, benchmark_df)) == sort_rows(
        clean_rows + contaminated_rows
    )
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(documents(spark, EDGE_CASE_DOCUMENTS))


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        collect_sorted_rows(
            flag_contaminated(
                documents(spark, []), items(spark, [(1, " ".join(BENCHMARK_WORDS))])
            )
        )
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, " ".join(BENCHMARK_WORDS))]), items(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedSearchConfig(masks=("111111",))


def test_job_flags_all_exact_matches_with_few_extras(spark, sample_dir):
    benchmark = [text for (text,) in read_table_rows(sample_dir, "benchmark", "text")]
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    exact_match_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in benchmark)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(exact_match_ids)
    )
