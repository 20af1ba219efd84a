"""Read and write rows as JSON Lines, one self-describing document per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, struct, to_json
from pyspark.sql.types import StructType

# By default Spark omits null fields and truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def to_json_text(struct_col: Column) -> Column:
    """Serialize a struct to a JSON object losslessly. NaN and infinities become strings."""
    return to_json(struct_col, _LOSSLESS_JSON_OPTIONS)


def to_json_documents(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON `document` with one field per column."""
    return df.select(to_json_text(struct("*")).alias("document"))


def from_json_documents(documents: DataFrame, schema: StructType) -> DataFrame:
    """Parse the output of `to_json_documents`, returning each `document` alongside its parsed columns."""
    return documents.select(
        "document", inline(array(from_json("document", schema, _LOSSLESS_JSON_OPTIONS)))
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory as UTF-8 JSON Lines."""
    to_json_documents(df).write.text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines into a `document` column without parsing them."""
    return spark.read.text(path).toDF("document")
