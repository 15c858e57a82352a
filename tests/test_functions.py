import hashlib
import itertools
import json
import math
import random
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from learnlake.functions.identifiers import hash_id, record_id, row_json
from learnlake.functions.scores import Ratio, mean_score, weighted_mean, weighted_ratio
from learnlake.functions.strict_json import parse_json_strict, parse_json_lenient
from learnlake.functions.text import normalized, slug_to_name
from learnlake.functions.times import (
    parse_iso_date,
    parse_iso_timestamp,
    minutes_between,
    seconds_between,
)
from learnlake.operators.frames import create_literal_df
from tests.support.frames import get_physical_plan, records_of
from tests.support.records import time_at

# Intentionally invalid inputs: none is a single well-formed JSON object.
MALFORMED_JSON = [
    None,
    "",
    "   ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"n": 1}]',
    "gateway timeout",
    '{"n": 1',
    '{"n": 1,}',
    '{"n": 1}}',
    '{"n": 1} and more',
    '{"n": 1},{"n": 2}',
    '{"n": 1}]}}',
    '{"n": 1}],"values":[{"n": 2}',
    '{"n": 1}],"other":[2',
    "{'n': 1}",
    '{"other": NaN}',
    '{"other": 01}',
    '{"other": "raw\ttab"}',
]


def evaluate_expression(spark, expression, texts) -> dict:
    df = create_literal_df(spark, ([text] for text in texts), "text string").withColumn(
        "result", expression
    )
    return {record["text"]: record["result"] for record in records_of(df)}


def test_names_are_normalized(spark):
    expected = {
        " Core\t\n NOTATION ": "core notation",
        "ÉCOLE": "école",
        "a\u00a0b": "a\u00a0b",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, normalized("text"), expected) == expected


def test_slug_to_name_strips_one_case_sensitive_prefix(spark):
    expected = {
        "topic_Core_notation_": "core notation",
        "topic_topic_a": "topic a",
        "Topic_a": "topic a",
        None: None,
    }
    assert evaluate_expression(spark, slug_to_name("text"), expected) == expected


def test_hash_id_skips_nulls_but_not_empty_strings(spark):
    expected = {
        text: hashlib.sha256(hash_input).hexdigest()
        for text, hash_input in {None: b"e", "": b"e||"}.items()
    }
    assert evaluate_expression(spark, hash_id(lit("e"), "text"), expected) == expected


def test_record_id_encodes_nulls_and_fractional_seconds(spark):
    df = create_literal_df(
        spark,
        [("u", time_at()), ("u", time_at(microseconds=1500)), (None, None)],
        "name string, time timestamp",
    )
    assert [row[0] for row in df.select(record_id(["name", "time"])).collect()] == [
        "u||2025-03-03 09:00:00",
        "u||2025-03-03 09:00:00.0015",
        "__NULL__||__NULL__",
    ]


def test_row_json_keeps_microseconds_and_nulls(spark):
    df = create_literal_df(
        spark, [(None, time_at(microseconds=1))], "name string, time timestamp"
    )
    assert json.loads(df.select(row_json(df.columns)).first()[0]) == {
        "name": None,
        "time": "2025-03-03T09:00:00.000001Z",
    }


def test_parse_iso_timestamp_accepts_only_valid_iso_strings(spark):
    base_time = datetime(2025, 3, 1, 8, tzinfo=UTC)
    expected = {
        "2025-03-01T08:00:00Z": base_time,
        "2025-03-01T08:00:00": base_time,
        "2025-03-01T10:30+02:30": base_time,
        "2025-03-01T03:00:00-0500": base_time,
        "2025-03-01T08:00:00.123456789Z": base_time.replace(microsecond=123456),
        "2025-03-01T08:00:00,5Z": base_time.replace(microsecond=500_000),
        "20250301T080000Z": base_time,
        "20250301T1030+0230": base_time,
        "2025-03-01": base_time.replace(hour=0),
        **dict.fromkeys(
            ["2025", "10:30", "2025-02-30T08:00:00Z", "just now", "now", "", None]
        ),
    }
    assert evaluate_expression(spark, parse_iso_timestamp("text"), expected) == expected


def test_parse_iso_date_accepts_only_valid_iso_dates(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["2025-02-29", "2025-1-1", "2025-01-01 10:00", ""]),
    }
    assert evaluate_expression(spark, parse_iso_date("text"), expected) == expected


def test_time_differences_truncate_timestamps_to_seconds(spark):
    intervals = [
        (time_at(seconds=0.9), time_at(seconds=30.1)),
        (time_at(seconds=0.1), time_at(seconds=29.9)),
        (time_at(seconds=0.9), time_at()),
    ]
    df = create_literal_df(spark, intervals, "start timestamp, end timestamp")
    actual = df.select(
        seconds_between("start", "end"), minutes_between("start", "end")
    ).collect()
    assert actual == [(30, 1), (29, 0), (0, 0)]


def test_strict_parsing_rejects_malformed_json_and_type_mismatches(spark):
    mistyped_json = [
        '{"n": "1"}',
        '{"n": 1.5}',
        '{"flag": 1}',
        '{"items": {}}',
        '{"items": [3]}',
        '{"items": [{"n": ""}]}',
    ]
    parse_expr = parse_json_strict(
        "text", "struct<n int, flag boolean, items array<struct<n int>>>"
    )
    assert evaluate_expression(
        spark, parse_expr, MALFORMED_JSON + mistyped_json
    ) == dict.fromkeys(MALFORMED_JSON + mistyped_json)


def test_strict_parsing_accepts_missing_null_and_unknown_fields(spark):
    expected = {
        " {} \n": {"n": None, "items": None},
        '{"n": null, "corrupt": "x", "values": false, "items": [null, {}]}': {
            "n": None,
            "items": [None, {"n": None}],
        },
    }
    assert (
        evaluate_expression(
            spark,
            parse_json_strict("text", "struct<n int, items array<struct<n int>>>"),
            expected,
        )
        == expected
    )


def test_lenient_parsing_nulls_only_mistyped_fields(spark):
    expected = {
        '{"n": "two", "x": 1, "name": "kept"}': {"n": None, "x": 1.0, "name": "kept"},
        '{"n": {"deep": [1]}, "x": "NaN", "name": "kept"}': {
            "n": None,
            "x": None,
            "name": "kept",
        },
        '{"n": "two", "name": "cut off"': None,
        **dict.fromkeys(MALFORMED_JSON),
    }
    assert (
        evaluate_expression(
            spark, parse_json_lenient("text", "n int, x double, name string"), expected
        )
        == expected
    )


def test_json_is_parsed_once_with_multiple_filters(spark):
    df = spark.range(3).selectExpr("string(id) AS text")
    filtered_df = df.withColumn(
        "doc", parse_json_strict("text", "struct<a int, b int>")
    ).filter("doc.a > 0 AND doc.b > 0")
    assert get_physical_plan(filtered_df).count("from_json") == 1


def round_half_away_from_zero(value: Fraction) -> float:
    return (
        math.copysign(math.floor(abs(value) * 10_000 + Fraction(1, 2)), value) / 10_000
    )


def test_ratios_round_exactly(spark):
    pairs = [
        (numerator, denominator)
        for denominator in (3, 32, 160, 20_000)
        for numerator in range(-70, 70)
    ]
    pairs += [(10**17 // 20_000 - 1, 10**17), (10**17 // 20_000, 10**17)]
    df = create_literal_df(spark, pairs, "top bigint, bottom bigint")
    actual = [row[0] for row in df.select(Ratio("top", "bottom").rounded()).collect()]
    assert actual == [round_half_away_from_zero(Fraction(*pair)) for pair in pairs]


def test_weighted_ratio_renormalizes_weights_for_every_input_subset(spark):
    rng = random.Random(1)
    weights = (5, 3, 2)
    cases = []
    for observed_mask, max_count in itertools.product(
        itertools.product([True, False], repeat=3), [8, 16, 10**9] * 20
    ):
        counts = [
            rng.randint(1, max_count) if is_observed else 0
            for is_observed in observed_mask
        ]
        cases.append(
            [(rng.randint(0, count) if count else None, count) for count in counts]
        )

    def compute_expected_ratio(case):
        terms = [
            (Fraction(*ratio), weight)
            for ratio, weight in zip(case, weights, strict=True)
            if ratio[1]
        ]
        total_weight = sum(weight for _, weight in terms)
        return (
            round_half_away_from_zero(
                sum(ratio * weight for ratio, weight in terms) / total_weight
            )
            if terms
            else None
        )

    schema = ", ".join(f"sum{index} bigint, count{index} bigint" for index in range(3))
    df = create_literal_df(
        spark, (list(itertools.chain(*case)) for case in cases), schema
    )
    combined_ratio = weighted_ratio(
        [
            (Ratio(f"sum{index}", f"count{index}"), weight)
            for index, weight in enumerate(weights)
        ]
    )
    assert [row[0] for row in df.select(combined_ratio.rounded()).collect()] == [
        compute_expected_ratio(case) for case in cases
    ]


def test_weighted_mean_skips_nulls(spark):
    df = create_literal_df(
        spark, [(1.0, 0.0), (None, 0.5), (None, None)], "a double, b double"
    )
    actual = [
        row[0]
        for row in df.select(
            weighted_mean([(col("a"), 0.3), (col("b"), 0.1)])
        ).collect()
    ]
    assert actual == [pytest.approx(0.75), pytest.approx(0.5), None]


def test_mean_score_does_not_depend_on_partitioning(spark):
    scores_df = spark.range(5000).selectExpr("(id * 7919 % 10001) / 10000 AS score")
    assert (
        len(
            {
                scores_df.repartition(num_partitions)
                .agg(mean_score("score"))
                .first()[0]
                for num_partitions in (1, 3, 7)
            }
        )
        == 1
    )
