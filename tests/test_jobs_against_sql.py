"""Compare each deterministic job with its DuckDB reference query."""

import importlib
import importlib.util

import pytest

from driftline.plans import maintenance, maintenance_sql
from driftline.plans.index import all_jobs
from tests.support import assert_results_equal, get_executed_plan, run_sql


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{job.__name__.upper()}_SQL", None
    )


JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in all_jobs().items() if get_reference_sql(job)
}

JOBS_WITH_EMPTY_INPUT_CASE = [
    "trip_batch_load",
    "evolving_ingest",
    "quarantine_load",
    "cast_loss_report",
    "collection_csv_export",
    "collection_retention",
    "calendar_rollup",
    "weekday_hour_demand",
    "trip_rule_checks",
    "value_drift",
    "duplicate_trip_groups",
    "stream_trip_upsert",
]


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    result_df = JOBS_WITH_REFERENCE_SQL[name](spark, data_dir)
    assert_results_equal(
        result_df, run_sql(data_dir, get_reference_sql(JOBS_WITH_REFERENCE_SQL[name]))
    )
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "EvalPython")
        if node in get_executed_plan(result_df)
    ]


@pytest.mark.parametrize("name", JOBS_WITH_EMPTY_INPUT_CASE)
def test_job_handles_empty_tables(spark, empty_dir, name):
    assert_results_equal(
        JOBS_WITH_REFERENCE_SQL[name](spark, empty_dir),
        run_sql(empty_dir, get_reference_sql(JOBS_WITH_REFERENCE_SQL[name])),
    )


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_compaction_preserves_data_and_writes_one_file_per_small_partition(
    spark, data_dir
):
    result_df = maintenance.collection_compact(spark, data_dir)
    assert_results_equal(
        result_df.drop("n_files"),
        run_sql(data_dir, maintenance_sql.PICKUP_MONTH_CONTENTS_SQL),
    )
    assert {row.n_files for row in result_df.collect()} == {1}
