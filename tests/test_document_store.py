import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from driftline import DriftlineError
from driftline.plans.loads import document_store_export
from driftline.sources.document_store import export_documents, dry_run_export
from tests.support import frame, collect_sorted_rows, run_sql, setting

DUPLICATE_ID_ERROR = {"code": 11000, "keyPattern": {"_id": 1}}


def inserted(folder):
    return [
        json.loads(line)
        for path in folder.glob("part-*")
        for line in path.read_text().splitlines()
    ]


def make_fake_client_factory(error_details=None, first_attempt_dies=False):
    """Return a factory for fake clients that can simulate failures.

    Each insert is written to a file named after its first document's ID.
    """

    class FakeClient:
        def __init__(self, address):
            self.folder = Path(address)

        def __getitem__(self, name):
            return FakeClient(self.folder / name)

        def insert_many(self, documents, ordered):
            if error_details is not None:
                error = RuntimeError("refused")
                error.details = error_details
                raise error
            self.folder.mkdir(parents=True, exist_ok=True)
            lines = (json.dumps(document, default=str) for document in documents)
            (self.folder / f"part-{documents[0]['_id']}").write_text("\n".join(lines))

        def close(self):
            if first_attempt_dies and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError

    return FakeClient


def test_export_preserves_native_types_and_nulls(spark, tmp_path):
    schema = "n bigint, fare double, note string, at timestamp_ntz, day date, receipt decimal(25,0), ok boolean"
    full_row = (
        2**53 + 1,
        1.0,
        "é",
        datetime(2024, 3, 10, 2, 30),
        date(2024, 1, 2),
        Decimal(10**22),
        True,
    )
    assert (
        export_documents(
            frame(spark, schema, [full_row, ()]).coalesce(1),
            str(tmp_path),
            "db",
            "trips",
            make_fake_client_factory(),
        )
        == 2
    )

    documents = sorted(
        inserted(tmp_path / "db" / "trips"), key=lambda document: document["n"] is None
    )
    assert len({document.pop("_id") for document in documents}) == 2
    assert [list(document.values()) for document in documents] == [
        [
            2**53 + 1,
            1.0,
            "é",
            "2024-03-10 02:30:00",
            "2024-01-02 00:00:00",
            str(10**22),
            True,
        ],
        [None] * 7,
    ]


def test_task_retry_after_insert_creates_no_duplicates(spark, tmp_path):
    client_factory = make_fake_client_factory(first_attempt_dies=True)
    assert (
        export_documents(
            spark.range(100).repartition(4),
            str(tmp_path),
            "db",
            "trips",
            client_factory,
        )
        == 100
    )
    assert sorted(
        document["id"] for document in inserted(tmp_path / "db" / "trips")
    ) == list(range(100))


def test_ignores_duplicate_ids_from_previous_attempt(spark):
    assert (
        export_documents(
            spark.range(5),
            "unused",
            "db",
            "trips",
            make_fake_client_factory({"writeErrors": [DUPLICATE_ID_ERROR]}),
        )
        == 5
    )


@pytest.mark.parametrize(
    "name, failures",
    [
        ("id", []),
        ("id", [DUPLICATE_ID_ERROR, {"code": 121}]),
        ("id", [DUPLICATE_ID_ERROR, {"code": 11000, "keyPattern": {"id": 1}}]),
        ("_id", [DUPLICATE_ID_ERROR]),
    ],
    ids=["no details", "validation", "the user's unique index", "the user's own ids"],
)
def test_other_write_errors_fail_export(spark, name, failures):
    with pytest.raises(PySparkException, match="refused"):
        export_documents(
            spark.range(1).toDF(name),
            "unused",
            "db",
            "trips",
            make_fake_client_factory({"writeErrors": failures}),
        )


@pytest.mark.parametrize(
    "address", ["/data/trips", "localhost:27017", "s3a://bucket/trips"]
)
def test_rejects_unsupported_connection_uri(spark, address):
    with pytest.raises(DriftlineError, match="mongodb://"):
        export_documents(spark.range(1), address, "db", "trips")


def test_dry_run_writes_through_hadoop_filesystem(spark, tmp_path):
    with setting(spark, "fs.viewfs.mounttable.rehearsal.link./out", tmp_path.as_uri()):
        assert dry_run_export(spark.range(3), "viewfs://rehearsal/out/trips") == 3
    assert sorted(document["id"] for document in inserted(tmp_path / "trips")) == [
        0,
        1,
        2,
    ]


def test_exports_every_trip_with_its_source_schema(spark, awkward_dir, tmp_path):
    report = collect_sorted_rows(
        document_store_export(spark, awkward_dir, str(tmp_path))
    )
    reference_sql = "SELECT false, trip_id FROM trips_base UNION ALL SELECT true, trip_id FROM trips_changed"
    documents = inserted(tmp_path / "taxi" / "trips")
    assert sorted(
        ("surcharge" in doc, doc["trip_id"]) for doc in documents
    ) == collect_sorted_rows(run_sql(awkward_dir, reference_sql))
    field_counts = [len(document.keys() - {"_id"}) for document in documents]
    assert report == [
        ("base", 19, field_counts.count(19)),
        ("changed", 21, field_counts.count(21)),
    ]
