"""Build a Spark session tuned for this library. Any other Spark 4.1 session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes to few partitions, so concurrent writers can avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Allow CSV files of only a few megabytes to be split across cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Skip whole-stage codegen when the generated method is too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # ICU takes seconds to load in every JVM, and the built-in case mappings lowercase names equally well.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under `spark-submit`."""
    builder = SparkSession.builder.appName("driftline")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
