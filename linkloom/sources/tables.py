"""Schemas and readers for the Parquet tables in a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.numbers import is_valid_score
from linkloom.operators.adjacency import parse_link_lines, filter_well_formed
from linkloom.operators.ordering import add_row_numbers
from linkloom.runtime import materialize, new_scratch_path, scaled_shuffle_partitions
from linkloom.sources.dump import DumpPaths
from linkloom.sources.text import save_lines, save_named_files

SCHEMAS = {
    "link_lines": "line_no bigint, line string",
    "title_lines": "file_name string, byte_offset bigint, title string",
    "report_lines": "file_name string, byte_offset bigint, line string",
    "page_links": "src bigint, dst bigint",
    "page_titles": "page_id bigint, title string",
    "link_lists": "fetch_id bigint, src bigint, dsts array<bigint>, fetched_at timestamp",
    "link_events": (
        "event_id bigint, event_time timestamp, logged_at timestamp,"
        " src bigint, dst bigint, edit_kind string, editor_id bigint"
    ),
    "page_scores": "page_id bigint, score double",
    "page_topics": "page_id bigint, topic string",
    "page_reviews": "page_id bigint, is_spam boolean",
    "campaigns": "campaign_id bigint, keyword string, target_pattern string",
}

# Sort key that restores the original line order of archived text files.
FILE_ORDER = ("file_name", "byte_offset")


@dataclass(frozen=True)
class DataFolder:
    """A directory that stores each table in :data:`SCHEMAS` as ``<name>.parquet``.

    The ``*_lines`` tables archive raw text files, one row per line. The rest form the typed store.
    """

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, without filtering."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def links(self) -> DataFrame:
        """Read the ``page_links`` rows with non-null ``src`` and ``dst``."""
        return self.table("page_links").filter(
            F.col("src").isNotNull() & F.col("dst").isNotNull()
        )

    def titles(self) -> DataFrame:
        """Read the ``page_titles`` table."""
        return self.table("page_titles")

    def dump_lists(self) -> DataFrame:
        """Lazily parse well-formed archived link lines as ``(line_no, src, dsts)`` for one pass."""
        return filter_well_formed(parse_link_lines(self.table("link_lines")))

    def dump_adjacency(self) -> DataFrame:
        """Return :meth:`dump_lists`, checkpointed so that multiple passes parse it only once."""
        return materialize(self.dump_lists())

    def dump_titles(self) -> DataFrame:
        """Read the archived dump's titles, using line numbers as ``page_id``."""
        lines_df = self.table("title_lines")
        with scaled_shuffle_partitions(self.spark, lines_df.count()):
            return add_row_numbers(lines_df, FILE_ORDER, "page_id").select(
                "page_id", "title"
            )

    def scores(self) -> DataFrame:
        """Read the finite, non-negative external scores, renaming ``score`` to ``rank``."""
        valid_df = self.table("page_scores").filter(is_valid_score(F.col("score")))
        return valid_df.withColumnRenamed("score", "rank")

    def restore(self, name: str) -> str:
        """Export an archived ``*_lines`` table as text to a new scratch path and return the path.

        File boundaries and line order are preserved where the table records them, though a large
        file is split into consecutive part files.
        """
        lines_df = self.table(name)
        output_dir = new_scratch_path(self.spark, name)
        text_col = lines_df.columns[-1]
        if set(FILE_ORDER) <= set(lines_df.columns):
            save_named_files(
                lines_df, text_col, FILE_ORDER[0], FILE_ORDER[1:], output_dir
            )
        else:
            save_lines(lines_df.select(text_col), output_dir)
        return output_dir

    def restore_dump(self) -> DumpPaths:
        """Export the archived dump as link and title files."""
        return DumpPaths(self.restore("link_lines"), self.restore("title_lines"))
