"""Tests for replacing reports in place and merging duplicate pages in stores."""

import logging

import pytest

from linkloom.cli import main
from linkloom.jobs.ranking import (
    REPORT_NAMES,
    run_all_reports,
    run_idealized,
    run_taxed,
)
from linkloom.plans import jobs, steps_sql
from linkloom.sources import publishing
from linkloom.sources.report import resolve_current_version_path
from linkloom.sources.text import save_lines
from tests.support import (
    assert_same_rows,
    create_df,
    run_duckdb_query,
    collect_tuples,
    read_output_lines,
)


@pytest.fixture
def paths(tmp_path):
    (tmp_path / "links").write_text("1: 2 3\n2: 3\n3: 1\n4: 1\n")
    (tmp_path / "titles").write_text("A\nB\nC\nD\n")
    return [str(tmp_path / name) for name in ("links", "titles", "report")]


def collect_report_lines(report_df):
    return [row.line for row in report_df.orderBy("place").collect()]


def snapshot_folder(folder):
    return {path: path.is_file() and path.read_bytes() for path in folder.rglob("*")}


def one_file_per_line(lines, path):
    lines.write.option("maxRecordsPerFile", 1).text(path)


def test_replace_exposes_only_the_new_report_and_archives_the_old_one(
    spark, paths, tmp_path
):
    folder = tmp_path / "report"
    old_lines = collect_report_lines(
        run_idealized(spark, *paths, steps=1, replace=True, sink=one_file_per_line)
    )
    assert (
        read_output_lines(folder) == old_lines and len(list(folder.glob("part-*"))) == 4
    )
    new_lines = collect_report_lines(run_taxed(spark, *paths, steps=2, replace=True))
    assert [path.name for path in folder.glob("[!._]*")] == ["part-00000"]
    assert (
        [row.value for row in spark.read.text(str(folder)).collect()]
        == new_lines
        != old_lines
    )
    assert (folder / "_SUCCESS").exists()
    assert read_output_lines(max(folder.glob("_runs/*/superseded"))) == old_lines


@pytest.mark.parametrize("name", ["notes.txt", "part-00000", "part-00001"])
def test_replace_fails_without_changes_if_folder_has_unmanaged_files(
    spark, paths, tmp_path, name
):
    folder = publishing.ReportFolder(spark, paths[2])
    save_lines(
        create_df(spark, [("(A,1)",)], "line string"),
        staging_path := folder.new_draft(),
    )
    folder.publish(staging_path)
    (tmp_path / "report" / name).write_text("Written by hand.")
    before = snapshot_folder(tmp_path)
    assert (
        main(["taxed", *paths, "--replace", "--quarantine", str(tmp_path / "bad")]) == 1
    )
    assert snapshot_folder(tmp_path) == before


@pytest.mark.parametrize("moves", range(7))
def test_interrupted_publish_never_mixes_reports_and_next_publish_recovers(
    spark, tmp_path, monkeypatch, moves
):
    folder, allowed_moves, original_move = (
        publishing.ReportFolder(spark, str(tmp_path)),
        [],
        publishing.move_file,
    )

    def publish(lines):
        staging_path = folder.new_draft()
        one_file_per_line(
            create_df(spark, zip(lines), "line string").coalesce(1), staging_path
        )
        folder.publish(staging_path)

    publish("abc")
    allowed_moves += [original_move] * moves
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(publishing, "move_file", lambda *args: allowed_moves.pop()(*args))
        publish("xyz")
    visible = "".join(read_output_lines(tmp_path))
    assert (
        visible == "abc"
        if (tmp_path / "_SUCCESS").exists()
        else visible in "abc" or visible in "xyz"
    )
    publish("n")
    assert read_output_lines(tmp_path) == ["n"]


def test_republish_logs_stale_file_warning_with_new_report_path(spark, paths, caplog):
    run_taxed(spark, *paths, steps=0)
    with caplog.at_level(logging.WARNING, "linkloom"):
        run_taxed(spark, *paths, steps=1, republish=True)
    [warning] = caplog.messages
    assert "stale" in warning and warning.endswith(
        resolve_current_version_path(spark, paths[2])
    )


def test_all_three_reports_can_be_replaced_in_place(spark, paths, tmp_path):
    run_taxed(spark, *paths[:2], f"{paths[2]}/taxed", steps=0, replace=True)
    top_rows = collect_tuples(
        run_all_reports(spark, *paths, keyword="D", target="B", steps=2, replace=True)
    )
    for name in REPORT_NAMES:
        lines = [
            line[1:-1].split(",")
            for line in read_output_lines(tmp_path / "report" / name)
        ]
        assert [row[2:4] for row in top_rows if row[0] == name] == [
            (t, float(r)) for t, r in lines
        ]
        assert len(lines) == 4 and lines[0][1] != lines[-1][1]


def test_read_after_each_sample_run_returns_its_complete_report(spark, sample_dir):
    titles = dict(collect_tuples(run_duckdb_query(steps_sql.READ_TITLES, sample_dir)))
    report_rows = sorted(
        collect_tuples(jobs.job_rerun_for_plain_readers(spark, sample_dir))
    )
    for run, sql in ((1, steps_sql.LINK_BOMB), (2, steps_sql.PAGERANK_TAXED)):
        ranks = collect_tuples(run_duckdb_query(sql, sample_dir))
        _, positions, *columns = zip(*[row for row in report_rows if row[0] == run])
        assert_same_rows(
            zip(*columns), [(titles.get(page, "null"), rank) for page, rank in ranks]
        )
        assert list(positions) == list(range(1, len(ranks) + 1))
        assert list(columns[1]) == sorted(columns[1], reverse=True)
