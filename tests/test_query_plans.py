"""Tests for physical plan properties that determine how jobs scale to large inputs."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from driftline import enrich_trips, read_csv
from driftline.joins import lookup_join, skewed_lookup_join
from driftline.operators.deliveries import list_deliveries, filter_loadable
from driftline.operators.document_repair import (
    backfill_features,
    drop_copies,
    merge_versions,
)
from driftline.operators.ingest import trip_documents
from driftline.plans import audits, documents, reports, schemas, trip_quality
from driftline.plans.inputs import read_landed_batches, read_raw_documents
from driftline.sources.batch_files import write_batches
from driftline.sources.collection import to_documents
from driftline.sources.tables import read_table
from tests.support import (
    frame,
    get_executed_plan,
    collect_sorted_rows,
    setting,
    write_file,
)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with setting(spark, "spark.sql.maxMetadataStringLength", "5000"):
        with setting(spark, "spark.sql.debug.maxToStringFields", "500"):
            yield


def find_shuffles(df):
    return re.findall(r"\bExchange (\w+)", get_executed_plan(df))


def test_file_load_has_no_shuffle_or_python_udf(spark, tmp_path):
    path = write_file(
        tmp_path / "a.csv",
        "tpep_pickup_datetime,tpep_dropoff_datetime,RatecodeID",
        "n/a,n/a,1",
    )
    plan = get_executed_plan(to_documents(enrich_trips(read_csv(spark, path)), "a"))
    assert "Exchange" not in plan and "Python" not in plan


def test_write_batches_has_no_shuffle(spark, large_dir, tmp_path, monkeypatch):
    written_dfs, write_text = [], DataFrameWriter.text
    monkeypatch.setattr(
        DataFrameWriter,
        "text",
        lambda self, path: written_dfs.append(self._df) or write_text(self, path),
    )
    catalog, lines = (
        read_table(spark, large_dir, name) for name in ("csv_batches", "csv_lines")
    )
    write_batches(catalog, lines, str(tmp_path / "csv"))
    assert [find_shuffles(df) for df in written_dfs] == [[]]


@pytest.mark.parametrize("data_dir", ["sample", "large"], indirect=True)
def test_multi_schema_load_uses_one_filtered_scan_without_shuffle(spark, data_dir):
    batches = read_landed_batches(spark, data_dir)
    loaded_df = trip_documents(batches, filter_loadable(list_deliveries(batches))[:5])
    (scan,) = [
        line
        for line in get_executed_plan(loaded_df).splitlines()
        if "csv_lines" in line
    ]
    assert "In(batch_id" in scan
    assert not find_shuffles(loaded_df) and "Python" not in get_executed_plan(loaded_df)


def test_aqe_splits_skewed_key_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "sha1(string(id)) AS payload"
    )
    scaled_down_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with ExitStack() as stack:
        for key, value in scaled_down_conf.items():
            stack.enter_context(setting(spark, key, value))
        joined_df = lookup_join(skewed_df, spark.range(2_000_000), "id", "left")
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_splits_skewed_key_without_aqe_and_preserves_results(spark, how):
    skewed_df = spark.range(60_000).selectExpr(
        "id AS no", "if(id % 3 = 0, 0, nullif(id - 5, 6)) AS id"
    )
    lookup_df = spark.range(1_100_000).selectExpr("id", "-id AS value")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            salted_df = skewed_lookup_join(
                skewed_df, lookup_df, "id", how, rows_per_salt=500
            )
            result = salted_df.withColumn("task", spark_partition_id()).toArrow()
    assert collect_sorted_rows(result.drop_columns("task")) == collect_sorted_rows(
        skewed_df.join(lookup_df, "id", how)
    )
    assert max(result["task"].value_counts().field("counts").to_pylist()) < 12_000


def test_rate_calendar_summary_prunes_columns_and_shuffles_only_partial_aggregates(
    spark, sample_dir
):
    summary = reports.rate_calendar_summary(spark, sample_dir)
    scanned_columns = [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", get_executed_plan(summary))
    ]
    assert (
        scanned_columns
        == [{"tpep_pickup_datetime", "tpep_dropoff_datetime", "ratecodeid"}] * 2
    )
    assert find_shuffles(summary) == [
        "hashpartitioning"
    ] and "partial_count" in get_executed_plan(summary)


def test_collection_scan_prunes_unselected_fields(spark, collection):
    collection.append_rows(
        frame(spark, "fare double, note string", [(1.0, "long")]), "a"
    )
    fares = collection.scan(as_stored="fare double").select("fare")
    assert "ReadSchema: struct<doc:struct<0:double>>" in get_executed_plan(fares)


@pytest.mark.parametrize(
    "job", [documents.document_scan, documents.document_find, documents.document_fields]
)
def test_queries_parse_json_once(spark, sample_dir, job):
    assert get_executed_plan(job(spark, sample_dir)).count("from_json") == 1


@pytest.mark.parametrize("repair", [backfill_features, drop_copies, merge_versions])
def test_repairs_parse_json_once(spark, sample_dir, repair):
    assert (
        get_executed_plan(repair(read_raw_documents(spark, sample_dir))).count(
            "from_json"
        )
        == 1
    )


def test_merge_shuffles_whole_documents_once(spark, sample_dir):
    merged_df = merge_versions(read_raw_documents(spark, sample_dir))
    assert find_shuffles(merged_df) == ["hashpartitioning"]
    assert "field_key" not in get_executed_plan(merged_df).partition("Exchange")[2]


def test_merge_partition_count_scales_with_input_size(spark, large_dir, monkeypatch):
    monkeypatch.setattr(
        "driftline.operators.document_repair._MERGED_BYTES_PER_TASK", 20_000
    )
    raw_df = read_raw_documents(spark, large_dir)
    plans = (
        get_executed_plan(merge_versions(df))
        for df in (raw_df.filter("document_id % 4 = 0"), raw_df)
    )
    subset_partitions, full_partitions = (
        int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1]) for plan in plans
    )
    assert full_partitions > 2 * subset_partitions


@pytest.mark.parametrize(
    "job",
    [
        schemas.csv_infer_schema,
        schemas.schema_changes,
        schemas.unified_schema,
        audits.column_profile,
        audits.cast_loss_report,
    ],
)
def test_lines_are_scanned_and_split_once(spark, sample_dir, job):
    plan = get_executed_plan(job(spark, sample_dir))
    assert (plan.count("csv_lines"), plan.count("split(line_text")) == (1, 1)


@pytest.mark.parametrize("job", [reports.longest_trips, documents.document_find_one])
def test_rankings_use_partial_window_group_limit(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job",
    [reports.duration_percentiles, trip_quality.arrival_lag, trip_quality.value_drift],
)
def test_block_totals_and_running_totals_share_one_scan_per_table(
    spark, sample_dir, job
):
    result = job(spark, sample_dir)
    result.collect()
    final_plan = get_executed_plan(result).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 2
