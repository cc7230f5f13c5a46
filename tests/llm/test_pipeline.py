"""Test the pipeline end to end and each query on edge-case and empty tables, using synthetic text."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from linkloom import runtime
from linkloom.llm.__main__ import main
from linkloom.llm.queries import QUERIES
from linkloom.runtime import save_table, scratch_table
from tests.llm.support import generate_text, records, write_corpus

# Column names that the operators use for output or intermediate results.
CONFLICTING_COLUMN_NAMES = (
    "doc row score Words size rows lines fingerprint origin copies epoch place a.b _shard"
    " digest node maybe leaf root tree position conversation segment cost"
)

# Expected values of one column per query for null, empty, blank, two-character, one-word and long text.
EDGE_CASE_RESULTS = {
    "quality_rules": ("kept", [False] * 5 + [True]),
    "line_dedup": ("text", [None, "", " \n\t", "\x00😀", "x" * 500_000]),
    "html_extraction": ("n_chars", [0, 0, 0, 2, 500_000]),
    "simhash_near_dedup": ("component_id", [0, 0, 0, 3, 4, 5]),
    "secret_scan": ("spans", [""] * 6),
    "warc_round_trip": ("payload_bytes", [0, 0, 3, 5, 500_000]),
    "source_mixing": ("size", [0, 0, 0, 1, 1, 80_000]),
    "quality_classifier": ("predicted", [1] * 6),
    "language_id": ("lang_pred", ["und"] * 4 + ["north"] * 2),
    "decontamination": ("n_words", [0, 0, 0, 1, 1, 80_000]),
    "minhash_near_dedup": ("n_shingles", [0, 0, 0, 1, 1, 79_997]),
    "dataset_manifest": ("verified", [True] * 6),
    "conversation_repair": ("audit", ["D"] * 5 + ["IK"]),
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    """Write a corpus with nulls, empty and huge texts, duplicate rows and IDs, and conflicting columns."""
    long_text = "\n".join(generate_text(n, 40) for n in range(2000))
    texts = [None, "", " \n\t", "\x00😀", "x" * 500_000, long_text]
    rows = [(n, text, "north", "a", None) for n, text in enumerate(texts)]
    rows += [(10, generate_text(4999, 30), None, None, 1)] * 2 + [
        (10, generate_text(5000, 30), "north", "b", 1)
    ]
    rows += [
        (None, generate_text(5001, 30), "north", "b", 1),
        (None, None, None, None, None),
    ]
    tables = {
        "documents": rows,
        "pages": [(row[0], row[2], row[1]) for row in rows],
        "conversations": [(row[0], row[4], row[3], row[1]) for row in rows],
        "labels": [(n, 1) for n in (1, 2, 3, 4, 5, 10, 10, None)] + [(0, None)],
        "benchmark": [
            (None, None),
            (1, ""),
            (2, generate_text(6000, 12)),
            (2, generate_text(6000, 12)),
        ],
    }
    data_dir = write_corpus(tmp_path_factory.mktemp("odd"), tables)
    for name in tables:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        for column in CONFLICTING_COLUMN_NAMES.split():
            table = table.append_column(column, pa.array(["mine"] * len(table)))
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return data_dir


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_result_for_every_edge_case_row(spark, odd_dir, name):
    result = QUERIES[name](spark, odd_dir).toArrow()
    ids, (column, expected_values) = (
        result.column(0).to_pylist(),
        EDGE_CASE_RESULTS[name],
    )
    values_by_id = dict(zip(ids, result[column].to_pylist()))
    assert [
        values_by_id[doc_id] for doc_id in range(len(expected_values))
    ] == expected_values
    expected_ids = [0, 1, 10, 10, 10, 2, 3, 4, 5, None, None]
    one_row_per_id = name == "conversation_repair"
    assert sorted(ids, key=str) == (
        list(dict.fromkeys(expected_ids)) if one_row_per_id else expected_ids
    )


@pytest.mark.parametrize(
    "name", ["quality_rules", "line_dedup", "source_mixing", "decontamination"]
)
def test_native_operators_do_not_move_data_through_python(
    spark, odd_dir, hot_keys, monkeypatch, name
):
    empty_df, plans = spark.range(0), []

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(
        runtime, "save_table", lambda df, path: save_table(capture_plan(df), path)
    )
    for instance, method in [
        (empty_df, "toArrow"),
        (empty_df, "toPandas"),
        (spark, "createDataFrame"),
    ]:
        monkeypatch.setattr(type(instance), method, None)
    capture_plan(QUERIES[name](spark, odd_dir))
    assert not re.search("EvalPython|InArrow|InPandas", "".join(plans))


def test_cli_writes_output_and_rejects_existing_directory(spark, odd_dir, tmp_path):
    args = ["html_extraction", odd_dir, str(tmp_path / "result")]
    main(args)
    assert pq.read_table(args[-1]).num_rows == 11
    pytest.raises(FileExistsError, main, args)


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, {})).collect() == []


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_preserves_columns(spark, odd_dir, name):
    documents_df = spark.read.parquet(f"{odd_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, odd_dir)
    assert result_df.columns == documents_df.columns + ["epoch_"] * (
        name == "source_mixing"
    )
    rows = records(result_df)
    assert {
        row[column] for row in rows for column in CONFLICTING_COLUMN_NAMES.split()
    } == {"mine"}
    ids = [row["doc_id"] for row in rows]
    if name == "simhash_near_dedup":
        assert ids == [None, 0, 3, 4, 5, 10, 10]
    elif name == "source_mixing":
        assert set(ids) == {None, 3, 4, 5, 10}
    else:
        assert ids == [None, None, 0, 1, 2, 3, 4, 5, 10, 10, 10]


def test_stages_drop_targeted_documents_and_preserve_clean_ones(spark, tmp_path):
    clean_texts = {
        n: "\n".join(generate_text(10 * n + line, 25) for line in range(4))
        for n in range(60)
    }
    clean_texts[60] = generate_text(7000, 4000)
    clean_texts[61] = "\n".join(generate_text(7001 + line, 25) for line in range(12))
    junk_texts = {
        100 + n: generate_text(8000 + n, 60).replace(" ", " | ") for n in range(20)
    }
    benchmark_text = generate_text(9000, 15)
    unique_line = generate_text(9001, 40)
    injected_texts = {
        200: f"{unique_line}\n{clean_texts[0]}",
        201: clean_texts[1],
        202: clean_texts[60].replace(" ", " edited ", 1),
        203: f"{generate_text(9002, 50)} {benchmark_text}",
        204: clean_texts[61].replace(" ", " edited ", 1),
    }
    texts = clean_texts | junk_texts | injected_texts
    tables = {
        "documents": [
            (n, text, "north", f"s{n % 3}", len(text)) for n, text in texts.items()
        ],
        "labels": [(n, int(n in clean_texts)) for n in clean_texts | junk_texts],
        "benchmark": [(0, benchmark_text)],
    }
    data_dir = write_corpus(tmp_path, tables)
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = set(texts)
    dropped_ids_per_stage = [set(junk_texts), {201, 204}, {202}, {203}]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_per_stage
    ):
        documents_df, remaining_ids = (
            scratch_table(stage(spark, documents_df, data_dir), name),
            remaining_ids - dropped_ids,
        )
        assert {row["doc_id"] for row in records(documents_df)} == remaining_ids, name
    expected = {
        n: (text, len(text)) for n, text in (clean_texts | {200: unique_line}).items()
    }
    assert {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in records(documents_df)
    } == expected

    mixed_rows = records(corpus_pipeline.run(spark, data_dir))
    assert all(
        (row["text"], row["n_chars"]) == expected[row["doc_id"]] for row in mixed_rows
    )
    assert {row["epoch"] for row in mixed_rows} == {0, 1}
    word_count = sum(len(text.split()) for text, _ in expected.values())
    assert sum(len(row["text"].split()) for row in mixed_rows) == pytest.approx(
        1.5 * word_count, rel=0.15
    )
