"""Strict JSON parsing.

Leaf values are parsed as strings unless they are known to be numeric. With a numeric schema, a single quoted
element makes Spark return null for the whole array, so callers could not distinguish invalid from missing data.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from skyledger.functions.expressions import built_once, with_columns_evaluated_once, let

JSON_NUMBER_PATTERN = r"^-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"
# Matches an array containing only nulls and unquoted numbers too short to overflow a double.
_SIMPLE_NUMBER_ARRAY_PATTERN = r"^\[(?:(?:[-.\d]{1,40}+|null)[,\]])++\z"

# Randomly generated so that input data cannot collide with it.
_SENTINEL = f"m{uuid4().hex[:16]}"
_CORRUPT_RECORD_COLUMN = f"{_SENTINEL}_corrupt"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Matches the start of a string field value whose content begins like a JSON array or object.
_NESTED_JSON_STRING_PATTERN = (
    r""":\s*+"(?=(?: |\\[nrt]|\\u00(?:20|0[9aAdD]))*+(?:[\[{]|\\u00[57][bB]))"""
)


def with_json_object(
    df: DataFrame, output_col: str, text: Column, fields: Sequence[str]
) -> DataFrame:
    """Add the struct ``output_col`` with ``fields`` as strings; null unless ``text`` is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed as the first
    element of a two-element array, using a sentinel key and a sentinel second element that the input cannot forge.
    """
    # ``from_json`` disables codegen for its whole operator, so wrap the text in a separate projection.
    parsed = with_columns_evaluated_once(
        df.withColumn("_wrapped", _wrapped(text)),
        _wrapper=_parse_wrapped_column(tuple(fields)),
    )
    return parsed.withColumn(output_col, _extract_single_object(col("_wrapper"))).drop(
        "_wrapped", "_wrapper"
    )


def parse_json_object(text: Column, fields: Sequence[str]) -> Column:
    """Return the same struct as ``with_json_object``, as a single expression that can be evaluated conditionally."""
    return let(_parse_wrapped_json(_wrapped(text), fields), _extract_single_object)


def _wrapped(text: Column) -> Column:
    return concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":""}}]}}'))


def _parse_wrapped_json(wrapped: Column, fields: Sequence[str]) -> Column:
    schema = StructType(
        [StructField(field, StringType()) for field in (*fields, _SENTINEL)]
    )
    return from_json(
        wrapped,
        StructType()
        .add(_SENTINEL, ArrayType(schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType()),
        _STRICT_JSON_OPTIONS,
    )


@built_once
def _parse_wrapped_column(fields: tuple[str, ...]) -> Column:
    return _parse_wrapped_json(col("_wrapped"), fields)


def _extract_single_object(wrapper: Column) -> Column:
    is_single_object = (
        wrapper[_CORRUPT_RECORD_COLUMN].isNull()
        & get(wrapper[_SENTINEL], 1)[_SENTINEL].isNotNull()
    )
    return when(is_single_object, get(wrapper[_SENTINEL], 0).dropFields(_SENTINEL))


def escape_nested_json_strings(text: Column) -> Column:
    """Escape string field values so that ``parse_json_map`` and ``parse_json_array`` cannot parse them as JSON.

    Spark returns the same text for the array ``[1]`` and the string ``"[1]"``, so such strings get a sentinel prefix.
    """
    return regexp_replace(text, _NESTED_JSON_STRING_PATTERN, f"$0{_SENTINEL}")


def unescape_json_leaf(leaf: Column) -> Column:
    """Restore a leaf's original value by removing the sentinel added by ``escape_nested_json_strings``."""
    return replace(leaf, lit(_SENTINEL))


def parse_json_map(text: Column) -> Column:
    """Parse a JSON object into a map of strings; return null for any other input."""
    return from_json(text, "map<string,string>")


def parse_json_array(text: Column) -> Column:
    """Parse a JSON array into an array of strings; return null for any other input."""
    return from_json(text, "array<string>")


def parse_json_number_array(text: Column) -> Column:
    """Parse a JSON array into doubles with ``number_or_nan`` semantics; return null for any other input."""
    parsed_elementwise = transform(parse_json_array(text), number_or_nan)
    return when(
        text.rlike(_SIMPLE_NUMBER_ARRAY_PATTERN), from_json(text, "array<double>")
    ).otherwise(parsed_elementwise)


def number_or_nan(text: Column) -> Column:
    """Parse like ``parse_number``, but return NaN for invalid numbers so that null always means missing."""
    return when(text.isNotNull(), coalesce(parse_number(text), lit(float("nan"))))


def parse_number(text: Column) -> Column:
    """Parse a JSON number as a double; return null if it is invalid or out of range."""
    number = text.try_cast("double")
    return when(
        text.rlike(JSON_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
    )
