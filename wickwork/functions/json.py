"""Strict JSON parsing with case-sensitive keys and no implicit type coercion.

Values are parsed as variants, which preserve whether a value was a string, an integer or null.
"""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import MINUTE, column
from wickwork.functions.json_limits import sanitize_json
from wickwork.operators.rows import evaluate_once

_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "damage",
}
_OBJECT_PATTERN = r"(?s)\A\s*+\{.*\}\s*+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# Captures the local time and the sign, hours and minutes of its UTC offset.
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d)(?::?([0-5]\d))?)?\z"


def with_parsed_object(
    df: DataFrame, output_col: str, text: Column, keys: Mapping[str, str]
) -> DataFrame:
    """Add a struct of variants parsed from a JSON object, or null if ``text`` is not an object.

    ``keys`` maps output field names to top-level JSON keys, allowing keys that differ only by case.

    Spark's parser rejects some valid JSON, such as very deep nesting or duplicate nested keys.
    Only rejected text enclosed in braces is sent to a Python UDF to be sanitized for a retry.
    """

    @F.arrow_udf("string")
    def sanitize_batch(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return texts
        return pa.array(
            [text and sanitize_json(text) for text in texts.to_pylist()], texts.type
        )

    df = evaluate_once(df, output_col, _parse_object(text, keys))
    rejected_text = F.when(F.isnull(output_col) & text.rlike(_OBJECT_PATTERN), text)
    df = evaluate_once(df, "_restated", sanitize_batch(rejected_text))
    fallback = _parse_object(F.col("_restated"), keys)
    return evaluate_once(df, output_col, F.coalesce(output_col, fallback)).drop(
        "_restated"
    )


def _parse_object(text: Column, keys: Mapping[str, str]) -> Column:
    """Parse exactly one JSON object, returning null for any other input.

    Spark's parser stops after the first value and would accept trailing garbage. The text is
    therefore wrapped in an array between two sentinels, which keep their positions only if it
    is exactly one value.
    """
    sentinel = F.xxhash64(text).cast("string")
    sentinel_json = F.concat(F.lit('{"_seal":"'), sentinel, F.lit('"}'))
    comma = F.lit(",")
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel_json,
        comma,
        text,
        comma,
        sentinel_json,
        F.lit("]}"),
    )

    def build_schema(names: Iterable[str]) -> str:
        fields = ", ".join(f"`{name}`: variant" for name in names)
        return f"struct<items: array<struct<{fields}, _seal: string>>, damage: string>"

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = (
            parsed["damage"].isNull()
            & (F.size(items) == 3)
            & (F.get(items, 0)["_seal"] == sentinel)
            & (F.get(items, 2)["_seal"] == sentinel)
        )
        return F.when(is_valid, F.get(items, 1))

    parsed = F.from_json(
        wrapped, build_schema(keys.values()), _STRICT_PARSER_OPTIONS
    ).cast(build_schema(keys))
    return F.when(text.isNotNull(), F.transform(F.array(parsed), unwrap)[0])


def get_field(value: Column | str, key: str) -> Column:
    """Extract ``key`` from a JSON object; return null if ``value`` is not an object."""
    return F.try_variant_get(value, f"$.{key}", "variant")


def is_present(value: Column | str) -> Column:
    return F.isnotnull(value) & ~F.is_variant_null(value)


def as_string(value: Column | str) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(
        F.schema_of_variant(value) == "STRING", column(value).try_cast("string")
    )


def as_integer(value: Column | str) -> Column:
    """Return an unquoted integer that fits in 64 bits, or null for anything else."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", column(value).try_cast("bigint")
    )


def as_number(value: Column | str) -> Column:
    """Return an unquoted number as a double, or null for any other type."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, column(value).try_cast("double"))


def as_decimal_number(value: Column | str) -> Column:
    """Parse a finite decimal number, quoted or unquoted, as a double.

    Returns null for anything else, including text such as ``7d`` that a plain cast accepts.
    """
    text = column(value).try_cast("string")
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def as_utc_timestamp(value: Column | str) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC, assuming UTC if it has no offset."""
    text = column(value).try_cast("string")
    local, sign, hours, minutes = (
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, n) for n in (1, 2, 3, 4)
    )

    def to_signed_int(digits: Column) -> Column:
        return F.coalesce(F.concat(sign, digits).try_cast("int"), F.lit(0))

    offset = F.when(text.endswith("Z"), 0).otherwise(
        to_signed_int(hours) * 60 + to_signed_int(minutes)
    )
    return local.try_cast("timestamp_ntz") - F.lit(MINUTE) * offset


def as_array(value: Column | str) -> Column:
    """Return a JSON array as an array of variants, or null for any other type."""
    return column(value).try_cast("array<variant>")


def as_map(value: Column | str) -> Column:
    """Return a JSON object as a map of variants, or null for any other type."""
    return column(value).try_cast("map<string, variant>")
