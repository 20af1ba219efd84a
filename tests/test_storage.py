import json
import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, spark_partition_id

from driftline.errors import DriftlineError, MetadataTooLargeError, TableError
from driftline.joins import lookup_join
from driftline.operators.documents import count_fields
from driftline.plans.inputs import PARSING_PARTITIONS, read_raw_documents
from driftline.plans.maintenance import rows_to_documents
from driftline.sources.json_lines import from_json_documents, read_json_lines
from driftline.sources.scratch import (
    collect_metadata,
    materialize,
    output_folder,
    shared_folder,
)
from driftline.sources.tables import read_table
from driftline.sources.versioned_table import VersionedTable
from tests.support import (
    assert_results_equal,
    data_files,
    frame,
    get_executed_plan,
    collect_sorted_rows,
    setting,
)


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), partition_by="part")
    table.append(frame(spark, "value int, part string", [(1, "007"), (2, "a/b")]))
    return table


def test_replace_partitions_preserves_existing_data_files(spark, table):
    files_before = data_files(table.path)
    snapshot_df = table.read()
    table.replace_partitions(
        frame(spark, "value int, part string", [(3, "a/b")]), ["a/b"]
    )
    assert collect_sorted_rows(table.read()) == [(1, "007"), (3, "a/b")]
    assert collect_sorted_rows(snapshot_df) == [(1, "007"), (2, "a/b")]
    assert files_before.items() <= data_files(table.path).items()


def test_replace_supports_self_referencing_query(table):
    assert table.replace(table.read().filter("value = 2")) == 1
    assert collect_sorted_rows(table.read()) == [(2, "a/b")]


def test_staged_rows_and_failed_writes_are_not_visible_to_readers(table):
    table.stage(table.read())
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", raise_error("disk full").cast("int")),
            {"note": 1},
        )
    assert (table.read().count(), table.properties()) == (2, {})


def test_replaced_and_unpublished_folders_are_listed_as_unused(spark, table):
    table.stage(table.read())
    table.replace_partitions(table.read().limit(0), ["a/b"])
    unused_folders = VersionedTable(spark, table.path).unused_folders()
    active_files = [
        path
        for path in data_files(table.path)
        if not any(path.is_relative_to(folder) for folder in unused_folders)
    ]
    assert [path.parent.name for path in active_files] == ["part=007"]
    assert collect_sorted_rows(table.read()) == [(1, "007")]


def test_new_table_instance_resolves_latest_version(spark, table):
    staged_empty = table.stage(table.read().limit(0))
    for version in range(2, 12):
        table.publish(staged_empty, after=version - 1, properties={"note": version})
        assert VersionedTable(spark, table.path).properties() == {"note": version}


def test_lookup_join_broadcasts_only_small_tables(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "BroadcastHashJoin" in get_executed_plan(
            lookup_join(spark.range(10**12), spark.range(100), "id")
        )
        assert "SortMergeJoin" in get_executed_plan(
            lookup_join(spark.range(10**12), spark.range(10**8), "id")
        )


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(frame(spark, "note string, part string", [("new", "c")]))
    assert collect_sorted_rows(table.read()["value", "note"]) == [
        (None, "new"),
        (1, None),
        (2, None),
    ]
    with pytest.raises(TableError, match="value is int"):
        table.append(frame(spark, "value string, part string", [("x", "c")]))


def test_concurrent_writer_cannot_overwrite_a_version(table, monkeypatch):
    stale_version = table.version()
    table.append(table.read())
    monkeypatch.setattr(table, "version", lambda: stale_version)
    with pytest.raises(TableError, match="another writer"):
        table.append(table.read())


def test_missing_table_raises_but_new_collection_is_empty(collection):
    with pytest.raises(TableError):
        collection.table.read()
    assert (collection.scan("trip_id bigint").count(), collection.find_one()) == (
        0,
        None,
    )


def test_collection_supports_mixed_schemas_and_types(spark, collection):
    collection.append_rows(
        frame(spark, "riders int, channel string", [(2, None)]), "first"
    )
    collection.append_rows(
        frame(spark, "RIDERS string, `a.b` double", [("3.0", math.nan), ("2.7", 1.0)]),
        "second",
    )

    typed_df = collection.scan("riders int, `a.b` double").select(
        "riders", "`a.b`", collection.has_field("channel")
    )
    assert collect_sorted_rows(typed_df) == [
        (None, 1.0, False),
        (2, None, True),
        (3, None, False),
    ]
    assert collection.find_one("first") == {"riders": 2, "channel": None}
    assert collection.find_one("second", order_by="riders int")["RIDERS"] == "3.0"
    assert collect_sorted_rows(
        count_fields(collection.documents(), "batch_id", "doc").drop("has_conflict")
    ) == [
        ("first", "channel", "null", 1),
        ("first", "riders", "integer", 1),
        ("second", "RIDERS", "string", 2),
        ("second", "a.b", "float", 2),
    ]


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_json_export_round_trips_rows(spark, data_dir, tmp_path):
    trips = read_table(spark, data_dir, "trips_changed")
    exported_df = rows_to_documents(spark, data_dir, str(tmp_path))
    decoded_df = from_json_documents(
        read_json_lines(spark, str(tmp_path / "json_lines")), trips.schema
    )
    assert_results_equal(decoded_df.drop("document"), trips.toArrow())
    for row in exported_df.collect():
        document = json.loads(row.document, parse_constant=pytest.fail)
        assert list(document) == trips.columns
        assert (row.n_fields, row.n_null_fields) == (
            len(document),
            list(document.values()).count(None),
        )
        assert (row.trip_id, row.driver_note) == (
            document["trip_id"],
            document["driver_note"],
        )


def test_raw_document_repartitioning_is_opt_in_and_preserves_rows(spark, large_dir):
    default_df = read_raw_documents(spark, large_dir)
    with setting(spark, PARSING_PARTITIONS, "3"):
        repartitioned_df = read_raw_documents(spark, large_dir)
    assert collect_sorted_rows(
        repartitioned_df.select("document_id")
    ) == collect_sorted_rows(default_df.select("document_id"))
    assert [
        df.select(spark_partition_id()).distinct().count()
        for df in (default_df, repartitioned_df)
    ] == [1, 3]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_rejects_non_empty_output_folder(spark, table):
    with pytest.raises(DriftlineError, match="not empty"):
        output_folder(spark, table.path)


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(DriftlineError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_collect_metadata_raises_instead_of_truncating(spark):
    assert len(collect_metadata(spark.range(3), "ids", max_rows=3)) == 3
    with pytest.raises(MetadataTooLargeError, match="more than 2 ids"):
        collect_metadata(spark.range(3), "ids", max_rows=2)
