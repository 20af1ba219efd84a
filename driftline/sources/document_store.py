"""Export rows to an external document database, inserting in parallel from the executors."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, monotonically_increasing_id
from pyspark.sql.types import DateType, DecimalType

from driftline.errors import DriftlineError
from driftline.functions.names import column
from driftline.sources.json_lines import to_json_documents
from driftline.sources.scratch import materialize

ClientFactory = Callable[[str], Any]

_MONGODB_SCHEMES = ("mongodb://", "mongodb+srv://")
_DUPLICATE_KEY_ERROR_CODE = 11000
# BSON has no date-only type, and its decimals have lower precision than Spark's.
_PORTABLE_TYPES = {DateType: "timestamp_ntz", DecimalType: "string"}

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def export_documents(
    df: DataFrame,
    address: str,
    database: str,
    collection: str,
    client_factory: ClientFactory | None = None,
) -> int:
    """Insert one document per row, preserving types and nulls, and return the document count.

    Each task opens one client and inserts in bulk. Rows are first assigned an `_id` and materialized to
    shared storage, so task retries are idempotent: they send the same ids and the database rejects the
    duplicates. Any other write error fails the export, including a duplicate caller-supplied `_id`.
    A second call generates new ids and therefore inserts the rows again.

    Without a `client_factory`, `address` must be a MongoDB URI and the executors need PyMongo.
    """
    if client_factory is None and not address.startswith(_MONGODB_SCHEMES):
        raise DriftlineError(
            f"a database address starts with {' or '.join(_MONGODB_SCHEMES)}"
        )
    client_factory, ids_are_generated = (
        client_factory or _mongodb_client,
        "_id" not in df.columns,
    )

    def insert_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(client_factory(address)) as client:
            target = client[database][collection]
            for chunk in filter(len, chunks):
                try:
                    target.insert_many(_arrow_to_documents(chunk), ordered=False)
                except Exception as error:
                    if not (ids_are_generated and _has_only_duplicate_id_errors(error)):
                        raise
                yield pa.record_batch({"n": [chunk.num_rows]})

    insert_counts = materialize(_cast_to_portable_types(df)).mapInArrow(
        insert_partition, "n bigint"
    )
    return insert_counts.agg(F.sum("n")).first()[0] or 0


def dry_run_export(df: DataFrame, output_dir: str) -> int:
    """Append the documents an export would send to `output_dir` as JSON Lines, and return their count.

    Spark writes the files, so the path resolves as it would for any other job on the cluster.
    """
    observation = Observation()
    to_json_documents(_cast_to_portable_types(df)).observe(
        observation, count("*").alias("n")
    ).write.mode("append").text(output_dir)
    return observation.get["n"]


def _mongodb_client(address: str) -> Any:
    try:
        from pymongo import MongoClient
    except ImportError as error:
        raise ImportError(
            "exporting to MongoDB needs the pymongo package on every worker"
        ) from error
    return MongoClient(address)


def _cast_to_portable_types(df: DataFrame) -> DataFrame:
    column_exprs = {
        field.name: column(field.name).cast(_PORTABLE_TYPES[type(field.dataType)])
        for field in df.schema
        if type(field.dataType) in _PORTABLE_TYPES
    }
    if "_id" not in df.columns:
        column_exprs["_id"] = concat_ws(
            "-", lit(uuid.uuid4().hex), monotonically_increasing_id()
        )
    return df.withColumns(column_exprs) if column_exprs else df


def _arrow_to_documents(chunk: pa.RecordBatch) -> list[dict[str, Any]]:
    """Return the same result as `chunk.to_pylist()`, several times faster for primitive columns via NumPy."""

    def to_list(array: pa.Array) -> list[Any]:
        if pa.types.is_integer(array.type) or pa.types.is_floating(array.type):
            values = array.fill_null(0).to_numpy().astype(object)
            values[array.is_null().to_numpy(zero_copy_only=False)] = None
            return values.tolist()
        if array.type in (pa.string(), pa.timestamp("us")):
            return array.to_numpy(zero_copy_only=False).tolist()
        return array.to_pylist()

    names = chunk.schema.names
    return [dict(zip(names, row)) for row in zip(*map(to_list, chunk.columns))]


def _has_only_duplicate_id_errors(error: Exception) -> bool:
    details = getattr(error, "details", None) or {}
    reasons = {
        (failure["code"], *failure.get("keyPattern", ()))
        for failure in details.get("writeErrors", ())
    }
    return reasons == {(_DUPLICATE_KEY_ERROR_CODE, "_id")} and not details.get(
        "writeConcernErrors"
    )
