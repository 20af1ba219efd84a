"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. `sf_dir` is the
directory containing `documents.parquet` and `benchmark.parquet`.

Every stage accepts arbitrary rows. Null text is treated as empty, long texts are not truncated, and empty input
produces empty output. Rows with a null or duplicate `doc_id` are evaluated on their own text. All stages except
the last preserve every input column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from driftline.llm.decontamination import drop_contaminated
from driftline.llm.jobs import packing_plan
from driftline.llm.pii import fit_pii_model, redact_pii
from driftline.llm.pii_examples import generate_examples
from driftline.llm.quality import drop_low_quality
from driftline.llm.simhash import drop_near_duplicates
from driftline.sources.files import escape_glob
from driftline.sources.scratch import output_folder
from driftline.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents and per-language perplexity outliers. Null counts as its own language."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group, retaining one copy if that row is repeated."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    redacted = redact_pii(docs, fit_pii_model(generate_examples(spark)))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the final stage's output.

    Each stage's output is written as Parquet to a directory named after the stage, then read back. These
    are created under `output`, which must be unused, or by default under a new directory in `spark.checkpoint.dir`.
    """
    output_dir = output_folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{output_dir}/{name}"))
    return docs
