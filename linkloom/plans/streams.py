"""Plans that run the streaming jobs by replaying stored tables in arrival order."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.sources.tables import DataFolder
from linkloom.streaming.abuse import (
    LinkBombAlertJob,
    EditorSessionJob,
    RevertedLinksJob,
)
from linkloom.streaming.activity import DailyActivityJob, KeywordMonitorJob
from linkloom.streaming.base import FileStreamJob
from linkloom.streaming.feeds import (
    EVENT_SOURCE,
    FETCH_SOURCE,
    LINE_SOURCE,
    replay,
    split_by_arrival,
)
from linkloom.streaming.links import LinkFileIngestJob, LinkStateJob, RankRefreshJob


def _replay_events(
    data: DataFolder, job_factory: Callable[[SparkSession, str], FileStreamJob]
) -> DataFrame:
    batches = split_by_arrival(data.table("link_events"), F.unix_micros("logged_at"))
    return replay(batches, EVENT_SOURCE, job_factory)


def stream_link_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest link files as they arrive and incrementally update each page's link counts."""
    batches = split_by_arrival(
        DataFolder(spark, data_dir).table("link_lines"), F.col("line_no")
    )
    return replay(
        [batch.select("line") for batch in batches], LINE_SOURCE, LinkFileIngestJob
    )


def stream_link_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state of each edited link, handling late and duplicate events."""
    return _replay_events(DataFolder(spark, data_dir), LinkStateJob)


def stream_daily_link_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily link additions and removals, counting events over a day late separately."""
    return _replay_events(DataFolder(spark, data_dir), DailyActivityJob)


def stream_bomb_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when the hourly count of pages adding links to a target spikes."""
    data = DataFolder(spark, data_dir)
    return _replay_events(data, partial(LinkBombAlertJob, titles=data.titles()))


def stream_keyword_link_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate links added by pages matching a campaign keyword, by keyword and destination."""
    data = DataFolder(spark, data_dir)
    job_factory = partial(
        KeywordMonitorJob, titles=data.titles(), keywords=data.table("campaigns")
    )
    return _replay_events(data, job_factory)


def stream_reverted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each link addition to the first removal of that link within 24 hours."""
    return _replay_events(DataFolder(spark, data_dir), RevertedLinksJob)


def stream_editor_sprees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each editor's link additions."""
    return _replay_events(DataFolder(spark, data_dir), EditorSessionJob)


def stream_rank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the published top 100 pages as refetched adjacency lists arrive."""
    data = DataFolder(spark, data_dir)
    batches = split_by_arrival(data.table("link_lists"), F.col("fetch_id"))
    job_factory = partial(RankRefreshJob, links=data.links(), titles=data.titles())
    return replay(batches, FETCH_SOURCE, job_factory)
