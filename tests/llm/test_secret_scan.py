"""Test secret scanning. All credentials are random or synthetic and grant no access."""

import math
import random
import string
from itertools import product

import pytest

from linkloom.llm import queries
from linkloom.llm.automata import infer_automaton
from linkloom.llm.credential_formats import (
    SEPARATOR_BYTE,
    NON_SECRET_KIND,
    FormatModel,
    generate_synthetic_tokens,
)
from linkloom.llm.secret_scan import (
    extract_labelled_tokens,
    learn_formats,
    scan_secrets,
)
from tests.llm import brute_force
from tests.llm.support import (
    generate_text,
    records,
    read_corpus_table,
    create_documents_df,
    write_corpus,
)
from tests.support import create_df

LONG_WORDS = [generate_text(n, 4).replace(" ", "").rstrip(".") for n in range(200)]


def generate_internal_token(seed):
    rng = random.Random(seed)
    digits = rng.choices("0123456789", k=8)
    letters = rng.choices("GHJKLMNPQRSTVWXYZ", k=12)
    return f"acme-{''.join(digits)}-{''.join(letters)}"


def test_state_merging_recovers_loop_and_transition_probabilities():
    rng = random.Random(0)
    examples = [
        "x" + "ab" * int(rng.expovariate(math.log(2))) + "y" for _ in range(3000)
    ]
    automaton = infer_automaton(examples)
    assert len(automaton.states) == 4
    assert math.exp(automaton.log_likelihood("xaby")) == pytest.approx(0.25, abs=0.02)
    assert automaton.log_likelihood("x" + "ab" * 50 + "y") > -math.inf
    assert all(
        automaton.log_likelihood(invalid) == -math.inf
        for invalid in ("", "xay", "xab", "xyy")
    )


def test_distinguishes_unseen_tokens_of_known_formats_from_non_secrets():
    model = FormatModel.infer(
        {**generate_synthetic_tokens(), NON_SECRET_KIND: LONG_WORDS[:100]}
    )
    for kind, values in generate_synthetic_tokens(100, seed=1).items():
        predictions = list(map(model.best_format, values))
        assert (
            sum(
                predicted_kind == kind and log_odds >= 12
                for predicted_kind, log_odds in predictions
            )
            >= 95
        ), kind
    non_secrets = [
        "ghp_" + "x" * 36,
        "0" * 40,
        "AbstractSingletonProxyFactoryBeanBuilder",
    ]
    non_secrets += ["123e4567-e89b-12d3-a456-426614174000", *LONG_WORDS[100:]]
    assert {model.best_format(value)[0] for value in non_secrets} == {None}


def test_format_learned_from_assignments_matches_unlabelled_tokens(spark):
    texts = [
        f"{word} api_key = {generate_internal_token(n)} "
        for n, word in enumerate(LONG_WORDS)
    ]
    unlabelled_texts = [
        f"é😀 {generate_internal_token(500)} end",
        f"see example.org/v1/{generate_internal_token(501)}/list",
    ]
    documents_df = create_documents_df(
        spark, [*texts, *unlabelled_texts, "acme-products-and-services"]
    )
    rows = records(
        scan_secrets(documents_df, learn_formats(extract_labelled_tokens(documents_df)))
    )
    matches = [
        [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["secrets"]
        ]
        for row in rows
    ]
    assert matches[:-3] == [
        [("assign", generate_internal_token(n))] for n in range(len(texts))
    ]
    assert matches[-3:] == [
        [("inferred", generate_internal_token(500))],
        [("inferred", generate_internal_token(501))],
        [],
    ]


def test_training_sample_size_is_bounded(spark):
    rows = [("house", generate_internal_token(n)) for n in range(50)] + [
        ("house", "z" * 300),
        (None, "x"),
    ]
    examples_df = create_df(
        spark, [*rows, ("other", None), ("other", "a")], "kind string, value string"
    )
    internal_format, _ = learn_formats(examples_df, per_kind=1).formats
    assert internal_format.prefix in [generate_internal_token(n) for n in range(50)]
    assert learn_formats(examples_df).formats[0].lengths == range(26, 301)
    assert learn_formats(examples_df, chars_per_kind=1000).formats[0].lengths == range(
        26, 27
    )


@pytest.mark.parametrize(
    "layout", ["tk_{:.10}", "{:.300}", "SG.{:.8}.{:.12}", "{:.32}"]
)
def test_query_detects_frequently_leaked_tokens_in_varied_formats(
    spark, tmp_path, layout
):
    rng = random.Random(layout)
    alphabet = string.ascii_letters + string.digits
    parts = [
        ["".join(rng.choices(alphabet, k=300)) for _ in range(2)] for _ in range(300)
    ]
    tokens = [layout.format(*pair) for pair in parts]
    non_secrets = [
        *LONG_WORDS,
        *map(str.title, LONG_WORDS),
        generate_text(0, 5000),
        "2024-01-15T10:30:00",
    ]
    non_secrets += [
        "AbstractSingletonProxyFactoryBuilder"[:length] for length in range(10, 37)
    ]
    non_secrets += [
        "tk_settings.1",
        "1234567890123",
        "www.example.org/some/long/path/index.html",
    ]
    texts = [f"é {token}." for token in tokens[:100]] + non_secrets
    texts += [f"token = {token}" for token in tokens[100:]]
    documents = [(n, text, None, None, None) for n, text in enumerate(texts)]
    rows = records(
        queries.secret_scan(spark, write_corpus(tmp_path, {"documents": documents}))
    )
    assert (
        sum(row["spans"] == f"inferred:2:{2 + len(tokens[0])}" for row in rows[:100])
        >= 90
    )
    assert not any(row["n_inferred"] for row in rows[100:])


def test_labelled_format_supports_arbitrary_characters(spark):
    keys = [f"ключ:{generate_internal_token(n)[5:]}~ü" for n in range(101)]
    model = FormatModel.infer({"local": keys[:100]})
    [row] = records(
        scan_secrets(create_documents_df(spark, [f"см.{keys[100]}же"]), model)
    )
    assert [row["text"][span["start"] : span["end"]] for span in row["secrets"]] == [
        keys[100]
    ]


def test_scan_matches_exhaustive_span_search():
    rng = random.Random(2)
    values = ["".join(rng.choices("az09.=", k=rng.randint(3, 12))) for _ in range(300)]
    model = FormatModel.infer(
        {"loose": values, "keyed": [f"k/{value[:4]}" for value in values]}
    )
    text = "".join(rng.choices([*"az09.= ", "k/"], k=400))
    starts = [pos for pos in range(len(text)) if not text[pos - 1 : pos].isalnum()]
    ends = [pos for pos in range(len(text) + 1) if not text[pos : pos + 1].isalnum()]
    class_by_char = {
        "a": "abcdef",
        "z": string.ascii_lowercase[6:],
        "k": string.ascii_lowercase[6:],
    }
    expected = set()
    for start, end, token_format in product(starts, ends, model.formats):
        value = text[start:end]
        if len(value) in token_format.lengths and value.startswith(token_format.prefix):
            body = value.removeprefix(token_format.prefix)
            char_classes = [
                string.digits if c.isdigit() else class_by_char.get(c, c) for c in body
            ]
            log_likelihood_per_byte = token_format.body.log_likelihood(
                char_classes
            ) / len(value)
            if (
                log_likelihood_per_byte >= token_format.min_likelihood_per_byte
                and len(set(value)) >= token_format.min_variety
            ):
                expected.add((start, end, token_format.kind))
    assert {
        match[:3] for match in model.find(text.encode() + SEPARATOR_BYTE, -math.inf)
    } == expected
    assert {kind for _, _, kind in expected} == {"loose", "keyed"}


def assert_patterns_match_brute_force(spark, data_dir):
    rows = records(queries.secret_scan(spark, data_dir))
    for row, document in zip(
        rows, read_corpus_table(data_dir, "documents"), strict=True
    ):
        expected = brute_force.find_secrets_by_pattern(document["text"])
        pattern_spans = [
            span for span in row["spans"].split(",") if span and "inferred" not in span
        ]
        assert (pattern_spans, row["base_sha256"]) == (
            expected,
            brute_force.sha256(expected),
        )
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_patterns_match_brute_force_on_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
    ]
    fragments += ["AKIA", "ABCDEFG1", "0123456789ab", "f", "token=", "secret:"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        None,
        "",
        "a" * 23,
        "a" * 24,
        "token=AKIA" + "0" * 24,
        "token=abcdef " * 20_000,
    ]
    documents = [(n, text, None, None, None) for n, text in enumerate(texts)]
    assert_patterns_match_brute_force(
        spark, write_corpus(tmp_path, {"documents": documents})
    )


def test_patterns_match_brute_force_on_sample_corpus(spark, sample_dir):
    assert_patterns_match_brute_force(spark, sample_dir)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    documents = [(1, f'é😀 Token = "{"0a" * 12}" secret=short', None, None, None)]
    [row] = records(
        queries.secret_scan(spark, write_corpus(tmp_path, {"documents": documents}))
    )
    assert row["spans"] == "assign:3:36,hex:12:36"
    assert row["base_sha256"] == brute_force.sha256(["assign:3:36", "hex:12:36"])
    assert (row["n_assign"], row["n_access"], row["n_hex"]) == (1, 0, 1)
