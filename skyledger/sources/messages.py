"""Encode and decode records as topic messages. The key is the city and the value is a JSON object, both UTF-8."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    floor,
    from_json,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    rtrim,
    struct,
    to_json,
    when,
)

from skyledger import schemas
from skyledger.functions.expressions import built_once, let, alias_columns
from skyledger.functions.json_text import parse_json_object, parse_number
from skyledger.functions.times import parse_time
from skyledger.session import spread
from skyledger.sources.feeds import topic_for_feed
from skyledger.sources.plain_messages import parse_plain_fields

MESSAGE_ID = ("topic", "partition_no", "msg_offset")
ARRIVAL_ORDER = ("appended_at", "partition_no", "msg_offset")

MESSAGES_PER_SEGMENT = 256

_NUMERIC_FIELDS = ("latitude", "longitude", "value")
_TIMESTAMP_FIELDS = ("event_time", "ingested_at")
_STRING_FIELDS = tuple(
    name for name in schemas.RECORD if name not in _NUMERIC_FIELDS + _TIMESTAMP_FIELDS
)
_REQUIRED_FIELDS = tuple(name for name in schemas.RECORD if name != "unit")
# Prefix of a JSON Unicode escape that could encode a letter, digit or underscore.
_ESCAPED_ASCII = r"\\u00[3-7]"


def list_topics(messages: DataFrame) -> list[str]:
    """Return the distinct topic names. Each topic has its own tables, so there are few enough to collect."""
    return sorted(row.topic for row in messages.select("topic").distinct().collect())


def offset_segment() -> Column:
    """Bucket consecutive offsets into a partition key that avoids skew but keeps similar messages together."""
    return floor(col("msg_offset") / MESSAGES_PER_SEGMENT)


def encode(records: DataFrame) -> DataFrame:
    """Encode records as ``topic``, ``msg_key`` and ``msg_value``. Expects ``feed`` and ISO 8601 timestamp strings."""
    return records.select(
        *_topic_and_key_columns(),
        to_json(struct(*schemas.RECORD)).cast("binary").alias("msg_value"),
    )


def encode_series(series: DataFrame) -> DataFrame:
    """Like ``encode``, for rows with arrays of valid ``times`` and finite ``values``. Null values are skipped.

    The other nine fields are constant within a series, so they are serialized to JSON once per series.
    """

    def to_json_fragment(field_names: list[str]) -> Column:
        """Serialize non-null fields, each prefixed by a comma. Braces in strings are quoted, so are not trimmed."""
        return rtrim(
            concat(lit(","), btrim(to_json(struct(*field_names)), lit("{}"))), lit(",")
        )

    names = list(schemas.RECORD)
    before_value = to_json_fragment(names[1 : names.index("value")])
    after_value = to_json_fragment(names[names.index("value") + 1 :])
    middle = concat(lit('"'), before_value, lit(',"value":'))
    end = concat(after_value, lit("}"))
    fragments = series.select(
        *_topic_and_key_columns(),
        middle.alias("middle"),
        end.alias("end"),
        "times",
        "values",
    )
    points = fragments.select(
        "*", inline(arrays_zip("times", "values")).alias("time", "value")
    )
    json_text = concat(
        lit('{"event_time":"'), "time", "middle", col("value").cast("string"), "end"
    )
    return points.where(col("value").isNotNull()).select(
        "topic", "msg_key", json_text.cast("binary").alias("msg_value")
    )


def _topic_and_key_columns() -> list[Column]:
    return [
        topic_for_feed("feed").alias("topic"),
        col("city").cast("binary").alias("msg_key"),
    ]


def decode(messages: DataFrame) -> DataFrame:
    """Decode messages, adding the record columns and a rejection ``reason`` that is null for valid messages.

    The reason is the first of ``no_value``, ``bad_json``, ``missing_field``, ``bad_number`` and
    ``bad_time`` that applies. Only ``unit`` is optional. The raw key and value are kept only for invalid messages.
    """
    parsed = messages.withColumn(
        "_plain", parse_plain_fields(col("msg_value"))
    ).withColumn("_record", _record())
    # The generator blocks predicate pushdown, so filtering on the fields does not parse the message again.
    flattened = parsed.select(*messages.columns, inline(array("_record")))
    return flattened.withColumn("reason", _rejection_reason()).withColumns(
        _dead_letter_columns()
    )


@built_once
def _record() -> Column:
    """Build a struct of the record fields (null if unparseable), with a ``reason`` if a required field is missing."""
    plain_fields = {
        name: col("_plain")[name]
        for name in _NUMERIC_FIELDS + _TIMESTAMP_FIELDS + _STRING_FIELDS
    }
    with_defaults = {
        **plain_fields,
        "unit": coalesce(plain_fields["unit"], lit("")),
        "reason": lit(None).cast("string"),
    }
    fallback = let(
        parse_json_object(_utf8_value(), list(schemas.RECORD)),
        _parse_and_validate_record,
    )
    return when(
        _any_null(plain_fields[name] for name in _REQUIRED_FIELDS), fallback
    ).otherwise(struct(*alias_columns(with_defaults)))


def _parse_and_validate_record(json: Column) -> Column:
    fields = {
        **{name: parse_number(json[name]) for name in _NUMERIC_FIELDS},
        **{name: parse_time(json[name]) for name in _TIMESTAMP_FIELDS},
        **{name: json[name] for name in _STRING_FIELDS},
        "unit": coalesce(json["unit"], lit("")),
        "reason": when(isnull("msg_value"), "no_value")
        .when(json.isNull(), "bad_json")
        .when(_any_null(json[name] for name in _REQUIRED_FIELDS), "missing_field"),
    }
    return struct(*alias_columns(fields))


@built_once
def _rejection_reason() -> Column:
    return coalesce(
        "reason",
        when(_any_null(_NUMERIC_FIELDS), "bad_number").when(
            _any_null(_TIMESTAMP_FIELDS), "bad_time"
        ),
    )


def _utf8_value() -> Column:
    text = col("msg_value").cast("string")
    return when(is_valid_utf8(text), text)


def _any_null(columns: Iterable[Column | str]) -> Column:
    return reduce(or_, map(isnull, columns))


def _dead_letter_columns() -> dict[str, Column]:
    return {
        name: when(isnotnull("reason"), col(name)) for name in ("msg_key", "msg_value")
    }


def filter_valid(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation."""
    return decoded.where(col("reason").isNull()).drop("reason", "msg_key", "msg_value")


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages in their original form, with the rejection ``reason``."""
    return decoded.where(col("reason").isNotNull()).select(*schemas.MESSAGE, "reason")


def decode_valid_records(messages: DataFrame, *topics: str) -> DataFrame:
    """Decode a batch or stream and return the valid messages, optionally filtered by topic."""
    filtered = messages.where(col("topic").isin(*topics)) if topics else messages
    return filter_valid(decode(spread(filtered, offset_segment())))


def with_trusted_fields(messages: DataFrame, *field_names: str) -> DataFrame:
    """Add the named record fields to messages straight from ``encode``, skipping the expensive validation."""
    json_schema = {
        name: "string" if name in _TIMESTAMP_FIELDS else schemas.RECORD[name]
        for name in field_names
    }
    fields = from_json(
        col("msg_value").cast("string"),
        schemas.to_ddl(json_schema),
        {"mode": "FAILFAST"},
    )
    flattened = messages.select("*", inline(array(fields)))
    return flattened.withColumns(
        {
            name: parse_time(col(name))
            for name in field_names
            if name in _TIMESTAMP_FIELDS
        }
    )


def decode_metric_records(
    messages: DataFrame, metric_by_topic: Mapping[str, str]
) -> DataFrame:
    """Decode the valid messages that match the given metric for each topic.

    A prefilter skips parsing messages that contain neither the metric name nor an escape that could encode it
    (Palkar et al., "Filter Before You Parse", 2018).
    """
    text = col("msg_value").cast("string")
    prefilters, exact_filters = [], []
    for topic, metric in metric_by_topic.items():
        can_prefilter = re.fullmatch(r"\w+", metric, re.ASCII)
        matches_topic = col("topic") == topic
        prefilters.append(
            matches_topic & (text.contains(metric) | text.rlike(_ESCAPED_ASCII))
            if can_prefilter
            else matches_topic
        )
        exact_filters.append(matches_topic & (col("metric") == metric))
    return decode_valid_records(messages.where(reduce(or_, prefilters))).where(
        reduce(or_, exact_filters)
    )
