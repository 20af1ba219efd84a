from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from driftline.llm.jobs import near_duplicates
from driftline.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
)
from tests.support import frame, collect_sorted_rows


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def cluster_brute_force(rows):
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    components = find_reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    docs_with_id = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    min_doc_ids = {
        node: min(
            (doc_id for doc_id, value in docs_with_id if value in components[node]),
            default=None,
        )
        for node in components
    }
    return sort_rows(
        [
            (doc_id, f"{value:016x}", min_doc_ids[value])
            for (doc_id, _), value in zip(rows, fingerprints)
        ]
    )


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark, either_join):
    rows = EDGE_CASE_DOCUMENTS + [
        (i, f"{generate_text(1, 900)} {generate_text(i, i % 9)}") for i in range(40)
    ]
    assert collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, rows))
    ) == cluster_brute_force(rows)


def test_job_matches_brute_force(spark, small_dir):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    assert collect_sorted_rows(
        near_duplicates(spark, small_dir)
    ) == cluster_brute_force(rows)


@pytest.mark.parametrize(
    "max_distance, block_size", [(0, 1024), (1, 2), (2, 1024), (2, 5), (3, 16)]
)
def test_connected_components_match_brute_force_on_dense_fingerprints(
    spark, max_distance, block_size
):
    rng = Random(max_distance)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    fingerprints += [
        fingerprints[5] ^ (1 << a) ^ (1 << b)
        for a, b in combinations(range(0, 64, 3), 2)
    ]
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = collect_sorted_rows(
        link_fingerprints(
            frame(spark, "fingerprint bigint", zip(signed)), max_distance, 8, block_size
        )
    )
    assert find_reference_components(signed, edges) == find_reference_components(
        signed, find_pairs_within_distance(signed, max_distance)
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark, either_join):
    docs_df = documents(
        spark,
        EDGE_CASE_DOCUMENTS
        + [(doc_id, generate_text(7).upper()) for doc_id in (None, 3, 4)]
        + [(5, generate_text(7))],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        row[0] for row in collect_sorted_rows(deduplicated_df.select("doc_id"))
    ] == [None, -(2**63), 3, 900, 903, 904, 905, 905, 2**63 - 1]


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(find_near_duplicate_groups(documents(spark, []))) == []
