"""File stream sources, and helpers to replay stored rows through them for backfills and tests."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.runtime import new_scratch_path, task_count
from linkloom.sources.tables import SCHEMAS
from linkloom.sources.text import escape_leading_bom
from linkloom.streaming.base import FileStreamJob


@dataclass(frozen=True)
class FileStreamSource:
    """The file format and declared schema of a streaming input directory."""

    file_format: str
    schema: str

    def read(self, spark: SparkSession, path: str, **options) -> DataFrame:
        """Read ``path`` as a stream, passing ``options`` (e.g. ``maxFilesPerTrigger``) to Spark."""
        return spark.readStream.load(path, self.file_format, self.schema, **options)

    def deliver(self, df: DataFrame, path: str) -> None:
        """Append ``df`` to the input directory as new files."""
        if self.file_format == "text":
            df = escape_leading_bom(df)
        df.write.save(path, self.file_format, mode="append")


EVENT_SOURCE = FileStreamSource("parquet", SCHEMAS["link_events"])
FETCH_SOURCE = FileStreamSource("parquet", SCHEMAS["link_lists"])
LINE_SOURCE = FileStreamSource("text", "line string")


def split_by_arrival(
    df: DataFrame, arrival: Column, num_batches: int = 3
) -> list[DataFrame]:
    """Split ``df`` into roughly equal batches, ordered by the numeric, non-null ``arrival``."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(F.percentile_approx(arrival, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    batches, remaining_df = [], df
    for boundary in sorted(set(boundaries or [])):
        batches.append(remaining_df.filter(arrival <= boundary))
        remaining_df = df.filter(arrival > boundary)
    return [*batches, remaining_df]


def replay(
    batches: list[DataFrame],
    source: FileStreamSource,
    job_factory: Callable[[SparkSession, str], FileStreamJob],
) -> DataFrame:
    """Replay ``batches`` through a new input directory and return the job's final result.

    The job is stopped after each batch, and a new instance resumes from its checkpoint.
    """
    spark = batches[0].sparkSession
    root = new_scratch_path(spark, "replay")
    partitions = task_count(spark, batches[0].count() * len(batches))
    for batch_df in batches:
        source.deliver(batch_df, f"{root}/feed")
        job_factory(spark, f"{root}/job").catch_up(
            source.read(spark, f"{root}/feed"), partitions
        )
    return job_factory(spark, f"{root}/job").result()
