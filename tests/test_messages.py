"""Tests for decoding topic messages. All messages, including the malformed ones, are synthetic."""

import json
from datetime import datetime
from random import Random

from pyspark.sql.functions import col

from skyledger import schemas
from skyledger.sources.kafka import to_kafka_rows, from_kafka_rows
from skyledger.sources.messages import dead_letters, decode, decode_metric_records
from skyledger.sources.plain_messages import parse_plain_fields
from tests.building import to_multiset, column, make_df, message


def test_decode_assigns_first_matching_rejection_reason(spark):
    valid_json = message(0)["msg_value"]
    cases = [
        *[
            (None, overrides)
            for overrides in (
                {},
                {"msg_key": None},
                {"unit": ...},
                {"value": "1e1"},
                {"extra": [1]},
            )
        ],
        ("no_value", {"msg_value": None}),
        *[
            ("bad_json", {"msg_value": value})
            for value in (b"", b"7", valid_json[:-1], valid_json + valid_json)
        ],
        ("bad_json", {"msg_value": valid_json.replace(b"Aldby", b"Ald\xffby")}),
        ("missing_field", {"run_id": ..., "value": "junk"}),
        ("missing_field", {"latitude": None}),
        ("bad_number", {"value": "", "event_time": "junk"}),
        ("bad_time", {"ingested_at": ""}),
        ("bad_time", {"event_time": "2026-02-30T00:00"}),
    ]
    messages = [
        message(offset, **overrides) for offset, (_, overrides) in enumerate(cases)
    ]
    decoded_df = decode(make_df(spark, schemas.MESSAGE, messages))
    assert [row.reason for row in decoded_df.orderBy("msg_offset").collect()] == [
        reason for reason, _ in cases
    ]
    expected_dead_letters = {
        (msg["msg_key"], msg["msg_value"])
        for msg, (reason, _) in zip(messages, cases)
        if reason
    }
    assert (
        set(to_multiset(dead_letters(decoded_df), "msg_key", "msg_value"))
        == expected_dead_letters
    )


def test_batch_parser_reads_plain_messages_in_any_field_order_in_mixed_batch(spark):
    valid_json = message(0)["msg_value"]
    reordered = json.dumps(
        dict(reversed(json.loads(valid_json).items())),
        separators=(",", ":"),
        ensure_ascii=False,
    ).encode()
    values = [
        valid_json,
        None,
        valid_json[:-1] + b', "value": 1}',
        reordered,
        valid_json + b"\n" + valid_json,
        b"\xff",
    ]
    messages_df = make_df(
        spark,
        schemas.MESSAGE,
        [message(offset, msg_value=value) for offset, value in enumerate(values)],
    )
    parsed_df = messages_df.coalesce(1).select(
        "msg_offset", parse_plain_fields(col("msg_value"))["value"]
    )
    assert dict(parsed_df.collect()) == {
        0: 12.5,
        1: None,
        2: None,
        3: 12.5,
        4: None,
        5: None,
    }


def test_batch_parser_matches_per_message_parser(spark):
    valid_json = message(0)["msg_value"]
    rng = Random(1)
    numbers = [
        "-0",
        "-0.0",
        "0e0",
        "01",
        "1.",
        "1E+99",
        "1e999",
        "9007199254740993",
        "9" * 18,
        "NaN",
        "null",
        '"1"',
    ]
    numbers += [
        repr(rng.uniform(-1, 1) * 10 ** rng.randint(-30, 30)) for _ in range(200)
    ]
    dates = [
        f"{year}-{day}"
        for year in ("0000", "1000", "1900", "2000", "2024")
        for day in ("02-29", "04-31", "12-31")
    ]
    times = [
        "",
        "T23:59",
        "T24:00",
        "T01:02:60",
        "T01:02:03.5Z",
        "T01:02:03.1234567",
        "T02:30+00:00",
        "T02:30-01:00",
    ]
    cities = [
        b"",
        rb"\"\\\/\b\n",
        rb"\u0000",
        rb"\ud83d\ude00",
        rb"\ud83d",
        rb"\x",
        b"\t",
        "湖😀".encode(),
    ]
    cities += [b"\xc0\x80", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b'a", "city": "b']
    values = [
        *(valid_json.replace(b"12.5", number.encode()) for number in numbers),
        *(
            message(0, event_time=date + time)["msg_value"]
            for date in [*dates, "2026-03-08"]
            for time in times
        ),
        *(valid_json.replace(b"Aldby", city) for city in cities),
        *(message(0, **{name: ...})["msg_value"] for name in schemas.RECORD),
    ]

    def decode_with_suffix(suffix):
        messages = [
            message(offset, msg_value=value + suffix)
            for offset, value in enumerate(values)
        ]
        table = (
            decode(make_df(spark, schemas.MESSAGE, messages))
            .drop("msg_value")
            .toArrow()
            .sort_by("msg_offset")
        )
        return [repr(row) for row in table.to_pylist()]

    # A trailing space is insignificant in JSON, but it bypasses the batch fast path for plain messages.
    assert decode_with_suffix(b"") == decode_with_suffix(b" ")


def test_prefilter_keeps_all_matching_messages(spark):
    escaped_json = message(0)["msg_value"].replace(b"pm2_5", b"pm2\\u005F5")
    messages = [
        message(0),
        message(1, msg_value=escaped_json),
        message(2, metric="ozone", note="pm2_5"),
        message(3, metric="PM2_5"),
        message(4, topic="other_raw"),
    ]
    records_df = decode_metric_records(
        make_df(spark, schemas.MESSAGE, messages), {"air_quality_raw": "pm2_5"}
    )
    assert column(records_df, "msg_offset") == [0, 1]


def test_kafka_rows_round_trip_through_messages(spark):
    kafka_df = spark.sql(
        "SELECT 't' topic, 3 `partition`, 9L `offset`, timestamp'2026-03-08 02:30:00Z' timestamp, "
        "x'41' key, x'42' value"
    )
    messages_df = from_kafka_rows(kafka_df)
    assert dict(messages_df.dtypes) == schemas.MESSAGE
    assert to_multiset(messages_df) == {
        ("t", 3, 9, datetime(2026, 3, 8, 2, 30), b"A", b"B"): 1
    }
    assert to_multiset(to_kafka_rows(messages_df), "topic", "key", "value") == {
        ("t", b"A", b"B"): 1
    }
