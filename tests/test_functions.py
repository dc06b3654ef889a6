"""Tests comparing column functions with plain Python results. Malformed inputs are synthetic."""

import json
from datetime import datetime
from fractions import Fraction
from math import copysign, floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, lit
from pyspark.sql.types import TimestampNTZType

from siltflow.functions.means import rounded_ratio
from siltflow.functions.naming import column_name, column_name_expr, snake_case
from siltflow.functions.times import (
    parse_iso_timestamp,
    coerce_to_timestamp,
    timestamp_to_utc_ntz,
)
from siltflow.functions.variants import (
    as_text,
    field,
    parse_document,
    parse_object,
    as_typed_value,
)
from tests.helpers import table


def evaluate(spark, expression, values, data_type="string"):
    df = table(spark, f"x {data_type}", *[(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def test_parses_only_valid_complete_iso_timestamps(spark):
    expected = {
        "2024-01-01T23:30:00-05:00": datetime(2024, 1, 2, 4, 30),
        "2024-02-29T00:00:00.000001Z": datetime(2024, 2, 29, microsecond=1),
        "1969-12-31T23:59:59.5+00:00": datetime(1969, 12, 31, 23, 59, 59, 500000),
        "2023-02-29T00:00:00Z": None,
        "2024-01-01T00:00:60Z": None,
        "2024-01-01T00:00:00": None,
        "2024-01-01T00:00:00+0100": None,
        "2024-01-01T00:00:00+25:00": None,
        "0000-01-01T00:00:00Z": None,
        " 2024-01-01T00:00:00Z": None,
        "2024-01-01": None,
        None: None,
    }
    assert evaluate(
        spark, timestamp_to_utc_ntz(parse_iso_timestamp("x")), expected
    ) == list(expected.values())


def test_ntz_timestamps_round_trip_across_dst_transitions(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30),
        datetime(1, 1, 1, 0, 0, 0, 1),
    ]
    assert (
        evaluate(
            spark,
            timestamp_to_utc_ntz(coerce_to_timestamp("x", TimestampNTZType())),
            timestamps,
            "timestamp_ntz",
        )
        == timestamps
    )


@pytest.mark.parametrize("digits", [0, 1, 2])
def test_rounded_ratio_matches_exact_fraction_rounding(spark, digits):
    small_ratios = [
        (total, count)
        for total in range(-60, 61)
        for count in (1, 2, 3, 4, 7, 8, 20, 40, 200)
    ]
    near_ties = [(25 * 10**12 + offset, 10**14) for offset in (-1, 0, 1)] + [
        (2**63 - 1, 2),
        (-(2**63), 1),
    ]
    ratios_df = table(
        spark, "total bigint, count bigint", *small_ratios, *near_ties
    ).select(
        "*",
        rounded_ratio("total", "count", digits),
        rounded_ratio("total", "count", digits, "half_away"),
    )
    for total, count, half_even, half_away in ratios_df.collect():
        exact = Fraction(total, count)
        assert half_even == float(round(exact, digits))
        assert half_away == copysign(
            floor(abs(exact) * 10**digits + Fraction(1, 2)) / 10**digits, total
        )


def test_rounded_ratio_is_null_for_zero_denominator(spark):
    assert evaluate(spark, rounded_ratio("x", lit(0), 1), [0, None], "bigint") == [
        None,
        None,
    ]


def test_snake_case_examples():
    keys = [
        "pushedAt",
        "docsURL",
        "SLA-Tier",
        "level2Paged",
        "on  call",
        "a__b",
        "naïve",
        "",
    ]
    expected = [
        "pushed_at",
        "docs_url",
        "sla_tier",
        "level2_paged",
        "on_call",
        "a_b",
        "na_ve",
        "",
    ]
    assert [snake_case(key) for key in keys] == expected


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("abAB09_- .éİ\U0001f600"), min_size=1, max_size=3), min_size=20
    )
)
def test_spark_and_python_column_names_match(spark, paths):
    assert evaluate(spark, column_name_expr("x"), paths, "array<string>") == [
        column_name(p) for p in paths
    ]


def test_parse_document_requires_exactly_one_json_value(spark):
    valid = ['{"a": 1}', " [\n] ", "7", '"x"', "null"]
    invalid = [
        None,
        "",
        "[",
        '{"a": 1} x',
        "{}{}",
        "1,2",
        "[]]",
        "[],0]",
        "[1,]",
        "{'a': 1}",
        "NaN",
        "01",
    ]
    assert evaluate(spark, parse_document("x").isNotNull(), valid + invalid) == [
        True
    ] * 5 + [False] * len(invalid)
    assert evaluate(
        spark, parse_object("x").isNotNull(), ["\n\t {}", "[{}]", '"{}"']
    ) == [True, False, False]


@pytest.mark.parametrize("element", ["variant", "boolean"])
def test_parse_document_as_array_preserves_length_and_rejects_invalid_input(
    spark, element
):
    valid = [" [\n] ", '[{"a": [1]}, null, "x", 1e99, [2], true]']
    # Synthetic inputs: non-array values and deliberately malformed arrays.
    invalid = [None, "null", "{}", '"[1]"', "[1] x", "[{'a': 1}]", '[{"a": 1}']
    assert evaluate(
        spark, array_size(parse_document("x", f"array<{element}>")), valid + invalid
    ) == ([0, 6] + [None] * len(invalid))


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        ("bigint", [17, None, None, None, None, None, None, None]),
        ("double", [17.0, None, 17.0, 100.0, 2.0**63, None, None, None]),
        ("text", [None, "17", None, None, None, None, None, None]),
        ("bool", [None, None, None, None, None, True, None, None]),
    ],
)
def test_as_typed_value_returns_null_on_type_mismatch(spark, data_type, expected):
    texts = ["17", '"17"', "17.0", "1e2", str(2**63), "true", "null", "[17]"]
    assert (
        evaluate(spark, as_typed_value(parse_document("x"), data_type), texts)
        == expected
    )


def test_as_text_distinguishes_integral_floats_from_integers(spark):
    texts = ["2", "2.0", "2.5", str(2**63), '"a\\nb"', "true", "[1, null]", "null"]
    expected = ["2", "2.0", "2.5", str(2**63), "a\nb", "true", "[1,null]", None]
    assert evaluate(spark, as_text(parse_document("x")), texts) == expected


@pytest.mark.parametrize(
    "key", ["plain", "on call", " padded ", "", "a.b", 'it\'s "?"', "*", "0"]
)
def test_field_lookup_matches_arbitrary_keys_exactly(spark, key):
    text = json.dumps(
        {"outer": {key: 1, key + "x": 2, "PLAIN": 3, "padded": 4, "padded ": 5}}
    )
    assert evaluate(
        spark,
        as_typed_value(field(parse_document("x"), "outer", key), "bigint"),
        [text],
    ) == [1]
