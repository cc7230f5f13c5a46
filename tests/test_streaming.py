"""Tests for streaming jobs with out-of-order events, duplicates, restarts and replayed batches."""

import random
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from linkloom.plans import streams_sql
from linkloom.runtime import get_shared_dir
from linkloom.sources import logs
from linkloom.sources.tables import SCHEMAS, DataFolder
from linkloom.streaming.abuse import (
    LinkBombAlertJob,
    EditorSessionJob,
    RevertedLinksJob,
)
from linkloom.streaming.activity import DailyActivityJob, KeywordMonitorJob
from linkloom.streaming.feeds import EVENT_SOURCE, LINE_SOURCE
from linkloom.streaming.links import LinkFileIngestJob, LinkStateJob
from tests.support import (
    create_arrow_table,
    assert_same_table,
    at,
    collect_by_key,
    create_df,
    run_duckdb_query,
    read_table_rows,
    collect_tuples,
)

# Maps each job class to the reference SQL for its final result and its lookup table names.
JOBS = {
    LinkStateJob: (streams_sql.STREAM_LINK_STATE, []),
    DailyActivityJob: (streams_sql.STREAM_DAILY_LINK_ACTIVITY, []),
    KeywordMonitorJob: (
        streams_sql.STREAM_KEYWORD_LINK_WATCH,
        ["page_titles", "campaigns"],
    ),
    LinkBombAlertJob: (streams_sql.STREAM_BOMB_ALERTS, ["page_titles"]),
    RevertedLinksJob: (streams_sql.STREAM_REVERTED_LINKS, []),
    EditorSessionJob: (streams_sql.STREAM_EDITOR_SPREES, []),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends events to the source, runs a job and returns its result."""

    def run_job(job, events):
        EVENT_SOURCE.deliver(
            create_df(spark, events, "link_events"), str(tmp_path / "feed")
        )
        job.catch_up(EVENT_SOURCE.read(spark, str(tmp_path / "feed")), partitions=2)
        return job.result()

    return run_job


def add(event_id, minute, src, dst):
    return (event_id, at(minutes=minute), at(minutes=minute), src, dst, "add", 1)


@pytest.mark.parametrize("job_type", JOBS)
def test_result_is_unaffected_by_event_order_duplicates_and_batch_replay(
    spark, awkward_dir, tmp_path, deliver, job_type
):
    sql, lookup_names = JOBS[job_type]
    lookup_dfs = [DataFolder(spark, awkward_dir).table(name) for name in lookup_names]
    events = read_table_rows(awkward_dir, "link_events")
    random.Random(0).shuffle(events)
    job_dir = tmp_path / "job"
    deliver(job_type(spark, str(job_dir), *lookup_dfs), events[:70])
    deliver(job_type(spark, str(job_dir), *lookup_dfs), events[50:120])
    # Simulate a crash between the table writes and the commit so that Spark replays the batch.
    for commit_file in job_dir.glob("checkpoint/commits/*1*"):
        commit_file.unlink()
    result_df = deliver(
        job_type(spark, str(job_dir), *lookup_dfs), events[120:] + events[:20]
    )
    assert_same_table(result_df.toArrow(), run_duckdb_query(sql, awkward_dir))


@pytest.mark.parametrize(
    "job_type",
    [
        pytest.param(job, marks=() if job is LinkStateJob else pytest.mark.thorough)
        for job in JOBS
    ],
)
def test_many_batches_with_very_late_events(spark, awkward_dir, tmp_path, job_type):
    sql, lookup_names = JOBS[job_type]
    events = read_table_rows(awkward_dir, "link_events")
    random.Random(1).shuffle(events)
    source_dir = tmp_path / "feed"
    source_dir.mkdir()
    for batch_id in range(18):
        batch_table = create_arrow_table(
            events[batch_id::18] + events[:3], SCHEMAS["link_events"]
        )
        pq.write_table(batch_table, source_dir / f"{batch_id}.parquet")
    lookup_dfs = [DataFolder(spark, awkward_dir).table(name) for name in lookup_names]
    job = job_type(spark, str(tmp_path / "job"), *lookup_dfs)
    job.catch_up(
        EVENT_SOURCE.read(spark, str(source_dir), maxFilesPerTrigger=1), partitions=1
    )
    assert_same_table(job.result().toArrow(), run_duckdb_query(sql, awkward_dir))
    batch_ranges = [
        (int(segment.tag), segment.number) for segment in job.history.segments()
    ]
    assert batch_ranges == [(17, 17), (16, 16), (8, 15), (0, 7)]
    assert not (tmp_path / "job/checkpoint/state").exists()


def test_log_compacts_segments_and_prunes_date_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(logs, "SEGMENTS_PER_COMPACTION", 2)
    schema = "number bigint, time timestamp"
    log = logs.DatePartitionedLog(spark, str(tmp_path), schema, "time")
    for batch_id in (0, 1, 1, 2, 3, 4):
        log.append(
            create_df(spark, [(batch_id, at(days=batch_id % 2))], schema), batch_id
        )
    assert [segment.tag for segment in log.segments()] == ["4", "0"]
    assert sorted(collect_by_key(log.read())) == [0, 1, 2, 3, 4]
    single_day_df = log.read_days([at(days=1).date(), at(days=9).date()])
    assert (
        sorted(collect_by_key(single_day_df)) == [1, 3]
        and len(single_day_df.inputFiles()) == 1
    )


def test_late_event_retracts_alert_and_new_source_raises_it_again(
    spark, tmp_path, deliver
):
    titles_df = create_df(spark, [(99, "Target")], "page_titles")
    job = LinkBombAlertJob(
        spark, str(tmp_path / "job"), titles_df, min_sources=2, growth=3
    )
    window_start = at(hours=1)
    burst_events = [add(1, 60, 1, 99), add(2, 119, 2, 99)]
    assert collect_tuples(deliver(job, burst_events)) == [
        (99, window_start, "Target", 2, 0)
    ]
    assert collect_tuples(deliver(job, [add(3, 59, 1, 99)])) == []
    assert collect_tuples(deliver(job, [add(4, 70, 3, 99)])) == [
        (99, window_start, "Target", 3, 1)
    ]


def test_late_event_merges_two_sessions(spark, tmp_path, deliver):
    job = EditorSessionJob(spark, str(tmp_path / "job"))
    assert deliver(job, [add(1, 0, 1, 9), add(2, 60, 1, 9)]).count() == 2
    assert collect_tuples(deliver(job, [add(3, 30, 2, 9)])) == [
        (1, at(), at(hours=1), 3, 2, 1)
    ]


def test_late_events_are_written_to_side_output_once(
    spark, awkward_dir, tmp_path, deliver
):
    job = DailyActivityJob(spark, str(tmp_path / "job"))
    events = read_table_rows(awkward_dir, "link_events")
    deliver(job, events)
    valid_events = [
        event
        for event in events
        if event[4] is not None and event[5] in ("add", "remove")
    ]
    late_events = {
        event for event in valid_events if event[2] - event[1] > timedelta(days=1)
    }
    assert sorted(collect_tuples(job.late_events.read())) == sorted(late_events)


def test_running_ingest_job_picks_up_new_files(spark, tmp_path):
    source_dir = tmp_path / "feed"
    source_dir.mkdir()
    job = LinkFileIngestJob(spark, str(tmp_path / "job"))
    query = job.start(LINE_SOURCE.read(spark, str(source_dir)))
    try:
        # The second line is malformed on purpose.
        for name, text in {"a": "1: 2 2\noops\n", "b": "1: 2 2\n2: 1\n"}.items():
            (tmp_path / name).write_text(text)
            (tmp_path / name).rename(source_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_by_key(job.result()) == {1: (2, 4, 1, 1.0), 2: (1, 1, 4, 2.0)}
    assert sorted(collect_tuples(job.adjacency.read())) == [
        (1, [2, 2]),
        (1, [2, 2]),
        (2, [1]),
    ]
    assert collect_tuples(job.quarantine.read()) == [("oops", "no_colon")]


def test_batch_leaves_only_checkpoints_spark_can_clean_up(spark, tmp_path, deliver):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_paths = set(shared_dir.iterdir())
    assert (
        deliver(LinkStateJob(spark, str(tmp_path / "job")), [add(1, 0, 1, 2)]).count()
        == 1
    )
    assert all(
        path.name.startswith("rdd-")
        for path in set(shared_dir.iterdir()) - existing_paths
    )
