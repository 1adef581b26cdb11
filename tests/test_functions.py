"""Tests for strict parsing of timestamps, numbers and JSON objects. The malformed inputs are synthetic."""

from datetime import datetime

from pyspark.sql.functions import array, col

from skyledger.functions import times
from skyledger.functions.json_text import parse_number, with_json_object
from tests.building import make_df

TIMESTAMP_CASES = {
    "2026-01-01T00:00": datetime(2026, 1, 1),
    "2026-03-08T02:30": datetime(2026, 3, 8, 2, 30),
    "2026-01-01T10:20:30Z": datetime(2026, 1, 1, 10, 20, 30),
    "2026-01-01T10:20:30.000123+00:00": datetime(2026, 1, 1, 10, 20, 30, 123),
    "2026-01-01T01:00+03:30": datetime(2025, 12, 31, 21, 30),
    "2026-03-07T21:30:00-05:00": datetime(2026, 3, 8, 2, 30),
    "2026-01-01T01:00+0100": datetime(2026, 1, 1),
    "2026-01-01": datetime(2026, 1, 1),
    "2026-03-01T10": datetime(2026, 3, 1, 10),
    "2026-03-01T10-02": datetime(2026, 3, 1, 12),
    "2026-03-01T10:00:00,5": datetime(2026, 3, 1, 10, 0, 0, 500_000),
    "2026-03-01T10:00:00,123456789+01:00": datetime(2026, 3, 1, 9, 0, 0, 123_456),
    **dict.fromkeys(
        [
            "2026-03-01x10:00",
            "2026-03-01 10:00",
            "2026-03-01T10:00:60",
            "2026-03-01Z",
            "0000-01-01",
        ]
    ),
    **dict.fromkeys(
        [
            "20260301T1000",
            "2026-W09-7",
            "2026-03-01T10:00+01:00:30",
            "2026-03-01T10:00\n",
        ]
    ),
    **dict.fromkeys(
        [
            "2026-02-30T00:00",
            "2026-01-01T25:00",
            "2026-1-1",
            "01/02/2026 10:00",
            "now",
            "2026",
            "",
            None,
        ]
    ),
}

NUMBER_CASES = {
    "0": 0.0,
    "-3": -3.0,
    "12.5": 12.5,
    "1.25e+01": 12.5,
    **dict.fromkeys(
        [
            "",
            "n/a",
            "12,5",
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            " 1",
            "1\n",
            "+1",
            ".5",
            "01",
            "true",
            None,
        ]
    ),
}


def apply_to_inputs(spark, column_fn, data_type, inputs):
    input_df = make_df(
        spark, {"input": data_type}, [{"input": value} for value in inputs]
    )
    return dict(input_df.select("input", column_fn(col("input"))).collect())


def test_parse_time_accepts_only_valid_iso_timestamps(spark):
    assert (
        apply_to_inputs(spark, times.parse_time, "string", TIMESTAMP_CASES)
        == TIMESTAMP_CASES
    )


def test_parse_number_accepts_only_json_numbers(spark):
    assert apply_to_inputs(spark, parse_number, "string", NUMBER_CASES) == NUMBER_CASES


def test_timestamp_conversions_are_exact_in_any_time_zone_and_before_epoch(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 0, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2026, 1, 1),
    ]

    def apply_conversions(ts_col):
        round_trip = times.from_epoch_micros(times.epoch_micros(ts_col))
        return array(
            times.parse_time(times.format_time(ts_col)),
            round_trip,
            times.truncate_to_seconds(ts_col),
        )

    expected = {ts: [ts, ts, ts.replace(microsecond=0)] for ts in timestamps}
    assert (
        apply_to_inputs(spark, apply_conversions, "timestamp_ntz", timestamps)
        == expected
    )


def test_with_json_object_requires_exactly_one_object(spark):
    valid_cases = {
        '{"a": 1}': ("1",),
        ' {\n"a": "\\u00e9"}\n': ("é",),
        "{}": (None,),
        '{"A": 1}': (None,),
    }
    invalid_inputs = [
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]}',
        '[{"a": 1}]',
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid_inputs += [
        '{"a": 1}],"whole":true} junk',
        '{"a": 1}],"b":[1',
        '{"a": 1},{"b":[1',
        '{"a": 1},null',
        '{"a": 1},',
    ]
    expected = {
        **valid_cases,
        **dict.fromkeys([*invalid_inputs, "null", "7", '"a"', "", None]),
    }
    input_df = make_df(spark, {"text": "string"}, [{"text": text} for text in expected])
    assert (
        dict(with_json_object(input_df, "found", col("text"), ["a"]).collect())
        == expected
    )
