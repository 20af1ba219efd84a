"""Replay a stored table as a stream to backfill a streaming job from historical data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, percentile_approx, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from driftline.sources.files import FileSystem
from driftline.sources.scratch import temporary_folder


class Replay:
    """A table range-partitioned by `order` into slices that are released to `stream` one at a time."""

    def __init__(
        self,
        rows: DataFrame,
        order: Column,
        n_slices: int = 3,
        min_rows_per_task: int = 20_000,
    ) -> None:
        spark = rows.sparkSession
        self.n_slices = n_slices
        self._folder = temporary_folder(spark)
        self._files = FileSystem(spark, self._folder)

        quantiles = [i / n_slices for i in range(1, n_slices + 1)]
        self.n_rows, upper_bounds = rows.agg(
            count("*"), percentile_approx(order, quantiles, 100)
        ).first()
        if upper_bounds:
            slice_index = zeroifnull(
                sum(
                    ((order > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
                )
            )
            n_files = n_slices * spark.sparkContext.defaultParallelism
            rows_per_file = max(min_rows_per_task, self.n_rows // n_files + 1)
            writer = rows.withColumn("_slice", slice_index).write.option(
                "maxRecordsPerFile", rows_per_file
            )
            writer.partitionBy("_slice").parquet(f"{self._folder}/held")
        else:
            # An unpartitioned write produces a file even for an empty table, so the job still creates its output.
            rows.write.parquet(f"{self._folder}/held/_slice=0")
        self._files.make_folder(f"{self._folder}/released")
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(f"{self._folder}/released")

    def release(self, slice_index: int) -> None:
        """Move all of a slice's files into the stream's source folder at once."""
        staged_path = f"{self._folder}/held/_slice={slice_index}"
        if self._files.exists(staged_path):
            self._files.move(staged_path, f"{self._folder}/released/{slice_index}")


def run_replays(
    replays: Sequence[Replay],
    start_query: Callable[[], StreamingQuery],
    slices_per_run: int | None = None,
) -> None:
    """Feed all slices to the query returned by `start_query`, waiting for each to be processed.

    If `slices_per_run` is set, the query is stopped after that many slices and resumed from its checkpoint.
    """
    slices = range(max(replay.n_slices for replay in replays))
    run_size = slices_per_run or len(slices)
    for run_start in slices[::run_size]:
        query = None
        try:
            for slice_index in slices[run_start : run_start + run_size]:
                for replay in replays:
                    replay.release(slice_index)
                query = query or start_query()
                _process_available(query)
        finally:
            if query is not None:
                query.stop()


def _process_available(query: StreamingQuery) -> None:
    # The first call can return early because of a file listing that began before the slice was released.
    query.processAllAvailable()
    query.processAllAvailable()
