"""Output table helpers for streaming jobs: running aggregates and upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.sources.logs import MergeFunction, MergeOnReadTable


def make_sum_merger(
    *keys: str, **agg_overrides: Callable[[str], Column]
) -> MergeFunction:
    """Return a merge function that sums non-key columns per key, apart from ``agg_overrides``."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(
            *[agg_overrides.get(name, F.sum)(name).alias(name) for name in value_cols]
        )

    return merge


class UpsertTable:
    """A keyed table in which each batch can upsert or delete rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.keys = list(keys)
        schema = f"{schema}, batch_id bigint, deleted boolean"
        self._changes = MergeOnReadTable(spark, path, schema, self._newest)

    def upsert(
        self, df: DataFrame, batch_id: int, deleted: Column | bool = False
    ) -> None:
        """Upsert one row per key. Rows matching ``deleted`` delete their key instead."""
        metadata_cols = {
            "batch_id": F.lit(batch_id).cast("bigint"),
            "deleted": F.lit(deleted),
        }
        self._changes.merge(df.withColumns(metadata_cols), batch_id)

    def read(self, where: Column | None = None) -> DataFrame:
        """Return the current rows.

        ``where`` is pushed down to the scan, so once it is true for a key it must remain true for
        all later versions of that key.
        """
        scan_filter = None if where is None else where | F.col("deleted")
        return (
            self._changes.read(scan_filter)
            .filter(~F.col("deleted"))
            .drop("batch_id", "deleted")
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        """Return the latest row per key. Tombstones stay, as older segments may hold the key."""
        value_cols = [name for name in changes.columns if name not in self.keys]
        latest_values = [F.max_by(name, "batch_id").alias(name) for name in value_cols]
        return changes.groupBy(*self.keys).agg(*latest_values)
