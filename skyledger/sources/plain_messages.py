"""Fast path that parses typical messages in batches with Arrow's JSON reader.

The reader is several times faster than ``from_json``, but it accepts some invalid input and fails the whole batch
on other input. It is therefore only given "plain" messages: a flat object of record fields, in any order, with
quoted strings, unquoted finite numbers and valid UTC timestamps.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import json as arrow_json
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from skyledger.schemas import RECORD, TIMESTAMP_TYPE, to_ddl
from skyledger.session import ship_modules_with_tasks

# Matches the bytes of one JSON string character: well-formed UTF-8 or a non-surrogate escape sequence.
_CHARACTER_PATTERN = (
    r"[\x20\x21\x23-\x5b\x5d-\x7f]|(?:[\xc2-\xdf]|\xe0[\xa0-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]|\xed[\x80-\x9f]"
    r"|(?:\xf0[\x90-\xbf]|[\xf1-\xf3][\x80-\xbf]|\xf4[\x80-\x8f])[\x80-\xbf])[\x80-\xbf]"
    r'|\\["\\/bfnrt]|\\u(?:[0-9a-cefA-CEF][[:xdigit:]]|[dD][0-7])[[:xdigit:]]{2}'
)
_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_DATE_PATTERN = (
    rf"[1-9]\d(?:\d\d-(?:{_MONTH_DAY_PATTERN})|(?:0[48]|[2468][048]|[13579][26])-02-29)"
)
_VALUE_PATTERNS = {
    "string": rf'"(?:{_CHARACTER_PATTERN})*"',
    "double": r"(?:0|-?0\.\d{1,30}|-?[1-9]\d{0,17}(?:\.\d{1,30})?)(?:[eE][+-]?\d\d?)?",
    TIMESTAMP_TYPE: rf'"{_DATE_PATTERN}T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{{1,6}})?)?(?:Z|\+00:00)?"',
}
_MEMBER_PATTERN = "|".join(
    f'"(?:{"|".join(name for name in RECORD if RECORD[name] == data_type)})" *: *{pattern}'
    for data_type, pattern in _VALUE_PATTERNS.items()
)
_PLAIN_MESSAGE_PATTERN = (
    rf"\A\{{ *(?:{_MEMBER_PATTERN})(?: *, *(?:{_MEMBER_PATTERN}))* *\}}\z"
)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    TIMESTAMP_TYPE: pa.timestamp("us"),
}
_SCHEMA = pa.schema(
    {name: _ARROW_TYPES[data_type] for name, data_type in RECORD.items()}
)


def parse_plain_fields(value: Column) -> Column:
    """Parse a plain message into a struct of record fields. All fields are null for any other message."""
    ship_modules_with_tasks(_parse_batch)
    return arrow_udf(_parse_batch, f"struct<{to_ddl(RECORD)}>")(value)


def _parse_batch(values: pa.Array) -> pa.Array:
    values = values.cast(pa.large_binary())
    is_plain = pc.match_substring_regex(values, _PLAIN_MESSAGE_PATTERN).fill_null(False)
    try:
        return _parse_plain_json(values, is_plain)
    except pa.ArrowInvalid:
        # The pattern allows duplicate keys, which Arrow rejects. Retry without those messages.
        for name in RECORD:
            is_plain = pc.and_kleene(
                is_plain, pc.less(pc.count_substring(values, f'"{name}"'), 2)
            )
        return _parse_plain_json(values, is_plain)


def _parse_plain_json(values: pa.Array, is_plain: pa.Array) -> pa.Array:
    if not is_plain.true_count:
        return pa.nulls(len(values), pa.struct(_SCHEMA))
    empty_object, empty_bytes, newline = (
        pa.scalar(text, values.type) for text in (b"{}", b"", b"\n")
    )
    lines = pc.binary_join_element_wise(
        pc.if_else(is_plain, values, empty_object), empty_bytes, newline
    )
    num_bytes = lines.total_values_length
    table = arrow_json.read_json(
        pa.BufferReader(lines.buffers()[2][:num_bytes]),
        arrow_json.ReadOptions(use_threads=False, block_size=num_bytes),
        arrow_json.ParseOptions(explicit_schema=_SCHEMA),
    )
    return table.to_struct_array().combine_chunks()
