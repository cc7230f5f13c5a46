"""Tests for column expressions. The malformed lines are synthetic."""

import random
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import functions as F

from linkloom.functions import clock, report_lines
from linkloom.functions.numbers import (
    plain_decimal,
    significance_key,
    deterministic_uniform,
)
from linkloom.functions.titles import title_key
from linkloom.operators.adjacency import parse_link_lines
from linkloom.operators.titles import match_title_patterns, resolve_title
from tests.support import at, collect_by_key, create_df, collect_tuples


def evaluate_expression(spark, values, data_type, expression):
    df = create_df(spark, enumerate(values), f"n bigint, value {data_type}")
    results = collect_by_key(df.select("n", expression(F.col("value"))))
    return [results[n] for n in range(len(results))]


def test_link_lines_are_parsed_or_rejected_with_a_reason(spark):
    valid = {
        "1: 2 3": (1, [2, 3]),
        "1: 2:3": (1, [2]),
        "1: +2 -3:x": (1, [2, -3]),
        "\t007 :\x01 7 7 \x1f": (7, [7, 7]),
        "1:3000000000": (1, [3000000000]),
        "-9223372036854775808: 9223372036854775807": (-(2**63), [2**63 - 1]),
        "4: " + " ".join(["12"] * 200_000): (4, [12] * 200_000),
    }
    malformed = {
        "blank": ["", " \t"],
        "no_colon": ["7", "7 8"],
        "bad_source": [
            "x: 1",
            ": 1",
            "1.0: 2",
            "1 2: 3",
            "9223372036854775808: 1",
            "+:",
        ],
        "empty_list": ["5:", "5: ", "5::6"],
        "bad_destination": [
            f"1: {entries}"
            for entries in ("2  3", "2\t3", "2,3", "1e3", "2 -", "\u0663", "2\xa0")
        ],
    }
    lines = [*valid, *(line for group in malformed.values() for line in group)]
    parsed = collect_by_key(
        parse_link_lines(create_df(spark, zip(lines), "line string"))
    )
    assert {line: parsed[line] for line in valid} == {
        line: (*valid[line], None) for line in valid
    }
    for reason, group in malformed.items():
        assert [parsed[line][2] for line in group] == [reason] * len(group)


def test_scores_are_formatted_without_scientific_notation(spark):
    cases = [
        (0.0, "0"),
        (-0.0, "0"),
        (1.0, "1"),
        (0.25, "0.25"),
        (1e-21, "0"),
        (6e-21, "0.00000000000000000001"),
        (1.2345678901234567e-10, "0.00000000012345678901"),
        (1234567.5, "1234567.5"),
        (1e7, "10000000"),
        (2e23, "2" + "0" * 23),
    ]
    scores, expected = zip(*cases)
    assert evaluate_expression(spark, scores, "double", plain_decimal) == list(expected)


def test_formatted_scores_match_shortest_decimal_at_every_magnitude(spark):
    rng = random.Random(0)
    scores = [rng.random() * 10.0 ** rng.randint(-24, 40) for _ in range(5000)]
    for score, text in zip(
        scores, evaluate_expression(spark, scores, "double", plain_decimal)
    ):
        assert abs(Decimal(text) - Decimal(repr(score))) <= Decimal("0.5e-20"), score


def test_significance_key_ignores_floating_point_noise(spark):
    ties = [
        [0.0],
        [1e-300],
        [0.1, 0.09999999999],
        [0.3, 0.1 + 0.2],
        [0.300000001],
        [7.0],
        [1e300],
    ]
    keys = iter(evaluate_expression(spark, sum(ties, []), "double", significance_key))
    groups = [{next(keys) for _ in tie} for tie in ties]
    assert [len(group) for group in groups] == [1] * len(ties)
    assert [min(group) for group in groups] == sorted(set.union(*groups))


def test_deterministic_uniform_is_uniform_and_independent_of_partitioning(spark):
    def collect_samples(num_partitions):
        return collect_by_key(
            spark.range(4000, numPartitions=num_partitions).select(
                "id", deterministic_uniform("id")
            )
        )

    assert collect_samples(1) == collect_samples(5)
    assert (
        0.22
        < sum(0 <= value < 0.25 for value in collect_samples(1).values()) / 4000
        < 0.28
    )


def test_report_lines_round_trip(spark):
    titles = ["Plain", "Ash,_Kent_(1,2)", "", " ", "Café\u2028)", None]
    lines = evaluate_expression(
        spark, titles, "string", partial(report_lines.report_line, score=F.lit(0.5))
    )
    assert lines[0] == "(Plain,0.5)"
    assert evaluate_expression(spark, lines, "string", report_lines.line_title) == [
        *titles[:-1],
        "null",
    ]
    assert evaluate_expression(spark, lines, "string", report_lines.line_score) == [
        0.5
    ] * len(titles)


def test_title_keys_ignore_case_spacing_and_unicode_form(spark):
    titles = ["Café Noir", "__CAFE\u0301 _ NOIR ", "Cafe_Noir", " _", None]
    keys = ["café_noir", "café_noir", "cafe_noir", "", None]
    assert evaluate_expression(spark, titles, "string", title_key) == keys


def test_patterns_match_whole_titles_and_invalid_patterns_match_nothing(spark):
    titles = create_df(
        spark, [(4, "ab"), (2, "a"), (3, "a.b"), (1, None), (5, "b")], "page_titles"
    )
    patterns = ["a|b", "a(", "a)(b", r"\Qa.b", "(?x) a b # comment", "null"]
    matches_df = match_title_patterns(
        titles, create_df(spark, zip(patterns), "target_pattern string")
    )
    assert {row[:2] for row in collect_tuples(matches_df)} == {
        ("a|b", 2),
        ("a|b", 5),
        (r"\Qa.b", 3),
        ("(?x) a b # comment", 4),
    }
    assert collect_tuples(resolve_title(titles, "a.*")) == [(2, "a")]
    assert resolve_title(titles, "a(").isEmpty()


def test_timestamps_are_truncated_in_utc(spark):
    times = [at(days=31, microseconds=-1), at(days=31), at(days=-20090, hours=5)]
    days = [date(2025, 1, 31), date(2025, 2, 1), date(1969, 12, 31)]
    assert evaluate_expression(spark, times, "timestamp", clock.utc_date) == days
    months = [day.replace(day=1) for day in days]
    assert evaluate_expression(spark, times, "timestamp", clock.utc_month) == months
    hours = evaluate_expression(
        spark,
        times,
        "timestamp",
        lambda time: clock.truncate_to_period(time, clock.HOUR),
    )
    assert hours == [at(days=31, hours=-1), *times[1:]]
