"""Tests for parsing API responses into records. All responses, including the malformed ones, are synthetic."""

import json

import pytest

from skyledger import schemas
from skyledger.sources.feeds import read_feeds
from skyledger.sources.messages import decode, encode
from tests.building import CITIES, make_df

T0 = "2026-01-01T00:00"
T1 = "2026-01-01T01:00"
T2 = "2026-01-01T02:00"


def validate_payloads(spark, parser, payloads):
    return parser.vet(
        make_df(spark, schemas.PAYLOAD, payloads), make_df(spark, schemas.CITY, CITIES)
    )


def parse_payloads(spark, parser, *payloads):
    return parser.records(validate_payloads(spark, parser, payloads))


def test_read_feeds_rejects_feed_with_multiple_sections(spark):
    fields = [
        dict.fromkeys(schemas.FEED_FIELD, "x") | {"section": section}
        for section in ("current", "hourly")
    ]
    with pytest.raises(ValueError, match="more than one section"):
        read_feeds(make_df(spark, schemas.FEED_FIELD, fields))
