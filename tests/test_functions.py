"""Tests for column functions, using hand-computed expected values. All names are fictional."""

import datetime
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions import conditions, dates, keys, text
from tests.records import parse_timestamp
from tests.support import make_df


def evaluate(spark, column, schema, *rows):
    return [value for (value,) in make_df(spark, schema, rows).select(column).collect()]


@pytest.mark.parametrize(
    ("function", "results"),
    [
        (
            text.title_case,
            {
                "o'NEIL-on-sea": "O'Neil-On-Sea",
                "ST.ASAPH": "St.Asaph",
                "3RD avenue": "3rd Avenue",
                "Ann  O'Lee-2nd": "Ann  O'Lee-2nd",
                "Ann McLee": "Ann Mclee",
                "Ann O'lee": "Ann O'Lee",
                "Ann\nlee": "Ann\nLee",
                "a_b": "A_B",
                " ŵyn\u00a0ÉLAN\t": " Ŵyn\u00a0Élan\t",
                "𐐨𐐀 x": "𐐀𐐨 X",
                "  ": "  ",
                "": None,
                None: None,
            },
        ),
        (text.empty_to_null, {"": None, " ": " ", "a": "a"}),
        (
            text.trim_to_null,
            {" a b ": "a b", "a\t ": "a\t", "\u00a0": "\u00a0", "  ": None, None: None},
        ),
        (text.upper_case, {"straße ": "STRASSE ", "": None}),
        (text.clean_name, {" ann  LEE ": "Ann  Lee", " ": None}),
        (text.match_key, {" théft ": "THÉFT", " ": None}),
        (text.collapse_spaces, {"a   b \t c": "a b \t c"}),
        (text.spaceless_key, {" Ann  Lee": "ANNLEE", "  ": None}),
        (
            text.folded_key,
            {
                " Léa  O'Nŵl\t": "LEA O NWL",
                "Le\u0301a": "LEA",
                "1, Mill-Row": "1 MILL ROW",
                " - ": None,
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_text_function(spark, function, results):
    assert evaluate(spark, function("x"), "x string", *zip(results)) == list(
        results.values()
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aZéŴ9 '-.\t\n\u00a0", min_size=1, max_size=30), min_size=1, max_size=30
    )
)
def test_title_case_capitalises_each_alphanumeric_token(spark, texts):
    expected = [
        "".join(
            "".join(chars).capitalize()
            for _, chars in itertools.groupby(value, str.isalnum)
        )
        for value in texts
    ]
    assert evaluate(spark, text.title_case("x"), "x string", *zip(texts)) == expected


def test_title_case_handles_very_long_strings(spark):
    raw, expected = "ab-" * 100_000, "Ab-" * 100_000
    assert evaluate(spark, text.title_case("x"), "x string", (raw,), (expected,)) == [
        expected,
        expected,
    ]


def test_full_name_keeps_two_spaces_for_missing_middle_name(spark):
    rows = [
        ("ann", "jo", "LEE"),
        ("ann", None, "lee"),
        (None, None, "lee"),
        (None, "", None),
    ]
    names = evaluate(
        spark, text.full_name("a", "b", "c"), "a string, b string, c string", *rows
    )
    assert names == ["Ann Jo Lee", "Ann  Lee", "Lee", None]


def test_concat_text_treats_null_and_empty_string_as_equivalent(spark):
    assert evaluate(
        spark, text.concat_text("a", "b"), "a string, b string", ("x", None), (None, "")
    ) == ["x", None]


def test_bucketize_uses_first_matching_bucket_and_default_for_null(spark):
    bucket = conditions.bucketize("x", [(2, 1), (4, 3)], 5)
    assert evaluate(spark, bucket, "x long", *zip([-1, 2, 3, 4, 5, None])) == [
        1,
        1,
        3,
        3,
        5,
        5,
    ]


def test_recode_uses_default_for_null_and_unmapped_values(spark):
    assert evaluate(
        spark, conditions.recode("x", {"a": 1}, 0), "x string", *zip(["a", "A", None])
    ) == [1, 0, 0]


def test_concat_matching_names_lists_true_conditions_in_order(spark):
    names = conditions.concat_matching_names(
        {"big": F.col("x") > 5, "even": F.col("x") % 2 == 0}
    )
    assert evaluate(spark, names, "x long", *zip([8, 2, 1, None])) == [
        "big,even",
        "even",
        None,
        None,
    ]


def test_modulo_preserves_sign_and_handles_zero_divisor(spark):
    rows = [(7, 3), (-7, 3), (7, 0), (7, None)]
    assert evaluate(spark, keys.modulo("a", F.col("b")), "a long, b long", *rows) == [
        1,
        -1,
        7,
        None,
    ]


def test_round_robin_key_wraps_to_base(spark):
    assert evaluate(
        spark, keys.round_robin_key("x", 2, base=101), "x long", *zip([1, 2, 3])
    ) == [101, 102, 101]


def test_offset_keys_may_exceed_32_bits(spark):
    assert evaluate(
        spark, keys.offset_key("x", 1000), "x int", (2**31 - 1,), (None,)
    ) == [2**31 + 999, None]


def test_add_days_preserves_wall_clock_time_across_dst(spark):
    timestamps = [
        parse_timestamp("2020-01-31 10:11:12"),
        parse_timestamp("2021-02-26 01:30:00"),
    ]
    actual = evaluate(
        spark, dates.add_days("x", 30), "x timestamp_ntz", *zip(timestamps)
    )
    assert actual == [
        parse_timestamp("2020-03-01 10:11:12"),
        parse_timestamp("2021-03-28 01:30:00"),
    ]


def test_durations_are_exact_and_ignore_dst(spark):
    row = (
        parse_timestamp("2021-03-27 13:30:00"),
        parse_timestamp("2021-03-28 01:30:00.000001"),
    )
    assert evaluate(
        spark, dates.micros_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", row
    ) == [43_200_000_001]


def test_calendar_fields(spark):
    timestamps = [
        parse_timestamp("2024-03-31 23:59:59"),
        parse_timestamp("2024-04-01 00:00:00"),
    ]
    parts = evaluate(
        spark, F.struct(*dates.date_parts("x")), "x timestamp_ntz", *zip(timestamps)
    )
    assert parts == [(2024, 3, 31, 1), (2024, 4, 1, 2)]


def test_month_number_round_trip_returns_month_start(spark):
    month = dates.month_from_number(dates.month_number("x"))
    month_starts = evaluate(
        spark,
        month,
        "x timestamp_ntz",
        (parse_timestamp("1969-12-31"),),
        (parse_timestamp("2024-02-29"),),
    )
    assert month_starts == [datetime.date(1969, 12, 1), datetime.date(2024, 2, 1)]
