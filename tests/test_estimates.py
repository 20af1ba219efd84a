"""Compare approximation and sampling jobs with exact results from DuckDB."""

import math
from bisect import bisect_left, bisect_right
from statistics import mean

import pytest

from driftline.operators.documents import sample_by_load
from driftline.operators.inference import sample_records
from driftline.operators.profiling import estimate_cardinality, sketch_columns
from driftline.plans import audits, documents, reports, schemas
from driftline.plans.inputs import read_landed_batches, read_raw_documents
from driftline.plans.terms_sql import CSV_TRIPS, DOCUMENTS, TRIPS, inferred_type
from tests.support import (
    assert_results_equal,
    create_batches,
    collect_sorted_rows,
    run_sql,
)

parametrize_large_and_edge_case_data = pytest.mark.parametrize(
    "data_dir", ["large", "awkward"], indirect=True
)


@parametrize_large_and_edge_case_data
def test_distinct_counts_are_within_five_percent(spark, data_dir):
    reference_sql = f"""WITH {CSV_TRIPS}
        SELECT feed, name, count(cell), count(DISTINCT cell) FROM cells JOIN csv_batches USING (batch_id)
        WHERE cell IS NOT NULL GROUP BY GROUPING SETS ((feed, name), (name))"""
    estimates_df = audits.approx_column_cardinality(spark, data_dir)
    pairs = zip(
        collect_sorted_rows(estimates_df),
        collect_sorted_rows(run_sql(data_dir, reference_sql)),
        strict=True,
    )
    for (*actual, estimate), (*expected, n_distinct) in pairs:
        assert actual == expected
        assert abs(estimate - n_distinct) <= max(2, 0.05 * n_distinct)


def test_sketches_merge_across_batches(spark):
    batches = create_batches(
        spark, {1: ("f", "a", "x", "y"), 2: ("g", "A", "y", "z", "z")}
    )
    sketches_df = sketch_columns(batches.only([1])).union(
        sketch_columns(batches.only([2]))
    )
    assert collect_sorted_rows(estimate_cardinality(sketches_df)) == [
        (None, "a", 5, 3),
        ("feed", "a", 5, 3),
    ]


@parametrize_large_and_edge_case_data
def test_reports_all_frequent_values_and_excludes_rare_values(spark, data_dir):
    reference_sql = f"""WITH {CSV_TRIPS}
        SELECT name, cell, (sum(count(*)) OVER (PARTITION BY name))::BIGINT AS total, count(*) AS n
        FROM cells WHERE cell IS NOT NULL GROUP BY name, cell QUALIFY n >= 0.01 * total"""
    exact_counts = {
        row[:3]: row[3] for row in collect_sorted_rows(run_sql(data_dir, reference_sql))
    }
    approx_counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(audits.approx_frequent_values(spark, data_dir))
    }
    assert (
        {key for key, n in exact_counts.items() if n >= 0.02 * key[2]}
        <= approx_counts.keys()
        <= exact_counts.keys()
    )
    assert all(
        abs(estimate - exact_counts[key]) <= 0.002 * key[2]
        for key, estimate in approx_counts.items()
    )


@parametrize_large_and_edge_case_data
def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    reference_sql = f"""WITH {TRIPS}
        SELECT "year", "month", list_sort(list(duration)) FROM trips WHERE duration IS NOT NULL GROUP BY ALL"""
    quantiles_df = reports.approx_duration_quantiles(spark, data_dir)
    pairs = zip(
        collect_sorted_rows(quantiles_df),
        collect_sorted_rows(run_sql(data_dir, reference_sql)),
        strict=True,
    )
    for (year, month, n, *estimates), (*expected_month, durations) in pairs:
        assert ([year, month], n) == (expected_month, len(durations))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in durations
            assert bisect_right(durations, estimate) >= (quantile - 0.005) * n - 1
            assert bisect_left(durations, estimate) <= (quantile + 0.005) * n + 1


@parametrize_large_and_edge_case_data
def test_sampled_inference_matches_exact_types_of_ten_percent_sample(spark, data_dir):
    batches = read_landed_batches(spark, data_dir)
    sampled_ids = [
        row.line_id for row in sample_records(batches, 0.1).records.collect()
    ]
    n = batches.records.count()
    reference_sql = f"""WITH {CSV_TRIPS}, drawn AS (FROM cells WHERE line_id IN (SELECT unnest({sampled_ids})))
        SELECT batch_id, column_no, column_name, coalesce({inferred_type("cell")}, 'string') AS data_type
        FROM cols LEFT JOIN drawn USING (batch_id, column_no, column_name) GROUP BY batch_id, column_no, column_name"""
    assert abs(len(sampled_ids) - n / 10) < 4 * math.sqrt(n * 0.09)
    assert_results_equal(
        schemas.sampled_schema_inference(spark, data_dir),
        run_sql(data_dir, reference_sql),
    )


@parametrize_large_and_edge_case_data
def test_samples_five_percent_of_each_load_uniformly(spark, data_dir):
    stored_rows = collect_sorted_rows(
        run_sql(
            data_dir,
            f"WITH {DOCUMENTS} SELECT document_id, load_name, body FROM valid_documents",
        )
    )
    sampled_rows = collect_sorted_rows(documents.document_sample(spark, data_dir))
    for load_name in {row[1] for row in stored_rows}:
        ranks = {
            row: rank
            for rank, row in enumerate(
                row for row in stored_rows if row[1] == load_name
            )
        }
        sampled_ranks = [
            ranks[row[:3]]
            for row in sampled_rows
            if row[1] == load_name and row[3] == len(ranks)
        ]
        assert (
            len(set(sampled_ranks)) == len(sampled_ranks) == math.ceil(len(ranks) / 20)
        )
        assert len(sampled_ranks) < 50 or 0.3 < mean(sampled_ranks) / len(ranks) < 0.7


def test_sample_is_independent_of_partitioning(spark, sample_dir):
    documents_df = read_raw_documents(spark, sample_dir)
    assert collect_sorted_rows(
        sample_by_load(documents_df.repartition(5))
    ) == collect_sorted_rows(sample_by_load(documents_df))
