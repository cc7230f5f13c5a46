"""Tests for file readers and writers. The malformed lines and partial writes are synthetic."""

import gzip
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from linkloom.operators.editions import export_pages
from linkloom.plans import loading, steps
from linkloom.runtime import sql_settings
from linkloom.sources import logs, versions
from linkloom.sources.dump import (
    MalformedLineError,
    read_adjacency,
    read_titles,
    write_dump,
)
from linkloom.sources.report import read_report_lines, write_ranking
from linkloom.sources.tables import DataFolder
from linkloom.sources.text import save_ordered_lines
from linkloom.streaming.tables import UpsertTable, make_sum_merger
from tests.support import (
    collect_by_key,
    create_df,
    read_links,
    read_table_rows,
    collect_tuples,
    write_tables,
    read_output_lines,
)


def test_titles_are_numbered_across_files_and_splits(spark, tmp_path):
    titles = [f"T{n}" for n in range(1, 85_001)]
    for name, lines in {
        "a": titles[:5000],
        "b": titles[5000:65_000],
        "c": titles[65_000:],
    }.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    small_splits = {
        "spark.sql.files.maxPartitionBytes": 65536,
        "spark.sql.files.openCostInBytes": 1,
    }
    with sql_settings(spark, small_splits):
        assert collect_by_key(read_titles(spark, str(tmp_path))) == dict(
            enumerate(titles, 1)
        )


def test_read_titles_handles_mixed_line_endings_and_unusual_file_names(spark, tmp_path):
    (tmp_path / "t 1").write_bytes("Ash,_Kent\r\n\r\n Café \r\n".encode())
    (tmp_path / "t!2").write_bytes(b'"d\'Or"\n\nno_final_end')
    (tmp_path / "t3").write_bytes(b"")
    (tmp_path / "t4.gz").write_bytes(gzip.compress(b"packed\n"))
    expected = ["Ash,_Kent", "", " Café ", '"d\'Or"', "", "no_final_end", "packed"]
    assert collect_by_key(read_titles(spark, str(tmp_path))) == dict(
        enumerate(expected, 1)
    )


def test_title_with_leading_byte_order_mark_round_trips(spark, tmp_path):
    titles = {1: "\ufeffFirst", 2: "\ufeffSecond", 3: "Third"}
    folder = str(tmp_path / "titles")
    save_ordered_lines(
        create_df(spark, titles.items(), "page_titles"), "title", ["page_id"], folder
    )
    assert collect_by_key(read_titles(spark, folder)) == titles


def test_malformed_lines_fail_a_strict_load_or_are_quarantined(spark, tmp_path):
    links_path = tmp_path / "links.txt"
    quarantine_path = str(tmp_path / "quarantine")
    links_path.write_text("1: 2 3\n2: 1  3\n1: 2 3\n")
    with pytest.raises(MalformedLineError, match="bad_destination.*'2: 1  3'"):
        read_adjacency(spark, str(links_path))
    assert (
        collect_tuples(read_adjacency(spark, str(links_path), "drop", quarantine_path))
        == [(1, [2, 3])] * 2
    )
    assert collect_tuples(spark.read.parquet(quarantine_path)) == [
        ("2: 1  3", "bad_destination")
    ]


def test_write_ranking_sorts_across_part_files_and_never_overwrites(spark, tmp_path):
    pages = [(n, None if n == 5 else f"P,({n})", n % 40 / 8) for n in range(300)]
    ranking_df = create_df(spark, pages, "page_id bigint, title string, rank double")
    folder = tmp_path / "report"
    with sql_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        written_df = write_ranking(ranking_df, str(folder))
    pages.sort(key=lambda page: (-page[2], page[0]))
    expected = [f"({title or 'null'},{rank:g})" for _, title, rank in pages]
    assert len(list(folder.glob("part-*"))) > 1
    assert read_output_lines(folder) == expected
    assert collect_by_key(written_df.select("place", "line")) == dict(
        enumerate(expected, 1)
    )
    assert collect_by_key(read_report_lines(spark, str(folder))) == dict(
        enumerate(expected, 1)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_ranking(ranking_df, str(folder))


def test_only_valid_scores_are_published(spark, awkward_dir):
    expected = [
        "(_CAFÉ_NOIR,1234567.5)",
        "(Windsurfing,1)",
        "(null,0.5)",
        "(null,0.5)",
        "(Ash,_Kent_(draft),0.3)",
        "(Main_Page,0.25)",
        "(Surfing,0.25)",
        "(Cafe_Noir,0.1)",
        "(Kite_surfing,0.00000000000000000001)",
        "(Rocky_Mountain_National_Park,0)",
        "(Rocky_Mountain_National_Park_(film),0)",
    ]
    for query in (loading.publish_score_report, steps.write_ranking):
        lines_df = query(spark, awkward_dir).select("place", "line")
        assert collect_by_key(lines_df) == dict(enumerate(expected, 1))


def test_stored_scores_are_formatted_to_twenty_decimal_places(spark, sample_dir):
    for _, rank, text in collect_tuples(steps.format_ranks(spark, sample_dir)):
        assert abs(Decimal(text) - Decimal(repr(rank))) <= Decimal("0.5e-20")


def test_exported_dump_round_trips_to_the_same_graph(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    pages = export_pages(data.links(), data.titles())
    paths = write_dump(pages, pages, ["dump_id"], str(tmp_path))
    original_ids = collect_by_key(pages.select("dump_id", "page_id"))
    titles_by_id = dict(
        row for row in read_table_rows(awkward_dir, "page_titles") if None not in row
    )
    assert {
        original_ids[n]: title
        for n, title in collect_tuples(read_titles(spark, paths.titles))
    } == titles_by_id
    adjacency_lists = collect_tuples(read_adjacency(spark, paths.links))
    loaded = [
        (original_ids[src], original_ids[dst])
        for src, dsts in adjacency_lists
        for dst in dsts
    ]
    exportable = [
        link for link in read_links(awkward_dir) if titles_by_id.keys() >= set(link)
    ]
    assert sorted(loaded) == sorted(exportable)


def test_versioned_table_ignores_uncommitted_versions_and_skips_replayed_writes(
    spark, tmp_path
):
    table = versions.VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.write(spark.range(1), 0)
    table.write(spark.range(2), 1)
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert table.read().count() == 1
    table.write(spark.range(3), 1)
    table.write(spark.range(4), 1)
    assert table.read().count() == 3


def test_compaction_preserves_data_and_bounds_input_file_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(logs, "SEGMENTS_PER_COMPACTION", 2)
    schema = "key bigint, n bigint"
    table = logs.MergeOnReadTable(spark, str(tmp_path), schema, make_sum_merger("key"))
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.merge(
            create_df(spark, [(0, 1), (batch_id + 1, 1)], schema).coalesce(1), batch_id
        )
    assert collect_by_key(table.read()) == {0: 5, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1}
    assert len(table.read().inputFiles()) <= 2


def test_compaction_rewrites_each_row_once_per_tier(spark, tmp_path):
    schema, rows_written = "key bigint, n bigint", {}
    table = logs.MergeOnReadTable(spark, str(tmp_path), schema, make_sum_merger("key"))
    for batch_id in range(80):
        table.merge(create_df(spark, [(batch_id, 1)], schema), batch_id)
        rows_written[batch_id + 1] = sum(
            pq.read_metadata(f).num_rows for f in tmp_path.glob("*/*.parquet")
        )
    assert collect_by_key(table.read()) == dict.fromkeys(range(80), 1)
    assert [rows_written[num_batches] for num_batches in (7, 8, 56, 64, 80)] == [
        7,
        15,
        105,
        176,
        206,
    ]


def test_tombstone_survives_compaction_of_recent_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(logs, "SEGMENTS_PER_COMPACTION", 2)
    schema = "key bigint, n bigint"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"])
    for batch_id, key in enumerate([1, 2, 3, 2, 1, 4]):
        table.upsert(
            create_df(spark, [(key, batch_id)], schema), batch_id, deleted=batch_id == 4
        )
    assert collect_by_key(table.read()) == {2: 3, 3: 2, 4: 5}


def test_restoring_archived_files_preserves_file_boundaries(spark, tmp_path):
    files = {
        "": ["\ufeffA"],
        "a": ["", "B"],
        "a b/é": ["\ufeffC", "\ufeffD"],
        "b": ["E"],
    }
    rows = [
        (name, 9 * n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines)
    ]
    data = DataFolder(spark, write_tables(tmp_path, {"title_lines": rows[::-1]}))
    folder = data.restore("title_lines")
    assert len(spark.read.text(folder).inputFiles()) == len(files)
    assert collect_by_key(read_titles(spark, folder)) == {
        n: row[2] for n, row in enumerate(rows, 1)
    }
