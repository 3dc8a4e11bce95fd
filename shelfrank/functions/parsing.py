"""Strict parsers for string columns. Each returns null for invalid input.

Spark's casts are too lenient for validation: they skip control characters, truncate fractions and
accept a bare year as a timestamp. Values are therefore validated with a regex before casting.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.times import timestamp_literal

# Epoch values above this magnitude are treated as milliseconds, all others as seconds.
MAX_EPOCH_SECONDS = 20_000_000_000

_EPOCH = datetime(1970, 1, 1)
_MIN_EPOCH_MICROS = (datetime.min - _EPOCH) // timedelta(microseconds=1)
_MAX_EPOCH_MICROS = (datetime.max - _EPOCH) // timedelta(microseconds=1)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_WHOLE_NUMBER_PATTERN = r"\A *([+-]?[0-9]+)(?:\.0+)? *\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9])?)?)?\z"
)
_LOCAL_DATETIME_PATTERN = r"\A.{10}[^Z+-]*"
_CSV_FIELD_PATTERN = r',("(?:[^"]|"")*+"(?=,|\z)|[^,]*)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A variant stores a number as a double if it has an exponent or more than 38 digits. In
# _NEXT_DOUBLE_PATTERN, group 1 skips strings and other numbers, and group 2 captures such a number.
_MAYBE_DOUBLE_PATTERN = r"[0-9][eE]|[0-9.]{38}"
_NEXT_DOUBLE_PATTERN = (
    r'\G((?:"(?:[^"\\]|\\.)*+"|[^"0-9-]|[0-9.-]{1,38}+(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
)
_HUGE_EXPONENT_PATTERN = r"[eE][+-]?0*[1-9][0-9]{3}"


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, allowing an optional sign and surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, allowing an all-zero fractional part such as ``12.0``."""
    return F.regexp_extract(text, _WHOLE_NUMBER_PATTERN, 1).try_cast("bigint")


def timestamp_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    return _timestamp_from_micros(F.try_multiply(millis, F.lit(1000)))


def flexible_time(text: Column) -> Column:
    """Parse an ISO date or datetime, or epoch seconds or milliseconds, as a UTC timestamp."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), _parse_iso_timestamp(text)).when(
        text.rlike(_DECIMAL_PATTERN), _parse_epoch_timestamp(text)
    )


def split_csv_line(line: Column) -> Column:
    """Split a CSV line with any number of fields. Quoted fields keep their quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN))
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ","))


def unquote_csv_field(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape doubled quotes."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def with_parsed_json(
    rows: DataFrame, name: str, text: Column, fields: Sequence[str]
) -> DataFrame:
    """Add a JSON object's top-level ``fields`` as a struct of variants, or null if it is invalid.

    To preserve precision, a number that would become a double is first wrapped as ``[0e0,"text"]``.
    No doubles from the input remain, so a double is a sentinel that the input cannot spoof.

    Spark stops parsing after the first value, so the text is parsed as the first element of an
    array, followed by a sentinel. The sentinel is only reached if there is no trailing content.
    """
    schema = ", ".join(f"`{field}`: variant" for field in [*fields, "_end_of_text"])
    escaped = F.regexp_replace(text, _NEXT_DOUBLE_PATTERN, '$1[0e0,"$2"]')
    lossless_json = F.when(text.rlike(_MAYBE_DOUBLE_PATTERN), escaped).otherwise(text)
    wrapped = F.concat(F.lit("["), lossless_json, F.lit(',{"_end_of_text":0e0}]'))
    parsed = F.from_json(wrapped, f"array<struct<{schema}>>", _STRICT_JSON_OPTIONS)
    values = F.col(name)
    is_complete = (F.size(values) == 2) & _is_double(F.get(values, 1)["_end_of_text"])
    parsed_df = with_pushdown_barrier(rows, **{name: parsed})
    return parsed_df.withColumn(name, F.when(is_complete, F.get(values, 0)))


def variant_to_string(value: Column) -> Column:
    """Convert a variant to a string, with strings unquoted and numbers in plain notation."""
    return F.coalesce(_format_decimal(_unwrap_number(value)), value.try_cast("string"))


def variant_to_integer(value: Column) -> Column:
    """Convert a whole-number variant to a 64-bit integer. Strings yield null."""
    unwrapped = whole_number(_format_decimal(_unwrap_number(value)))
    return F.coalesce(whole_number(F.to_json(value)), unwrapped)


def variant_to_number(value: Column) -> Column:
    """Convert a numeric variant to a double. Strings and booleans yield null."""
    unwrapped = _unwrap_number(value).try_cast("double")
    return F.coalesce(F.to_json(value).try_cast("double"), unwrapped)


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator to block predicate pushdown.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which
    would re-parse the text for every field that the filter checks. A generator prevents this.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline_outer(F.array(F.struct(*fields))))


def _is_double(value: Column) -> Column:
    return F.schema_of_variant(value) == "DOUBLE"


def _unwrap_number(value: Column) -> Column:
    is_wrapped = _is_double(F.try_variant_get(value, "$[0]", "variant"))
    return F.when(is_wrapped, F.try_variant_get(value, "$[1]", "string"))


def _format_decimal(number: Column) -> Column:
    """Format a number with 18 decimal places, appending a 1 if rounding lost any digits."""

    def significant_digits(text: Column) -> Column:
        return F.btrim(F.regexp_replace(text, "[eE].*|[.-]", ""), F.lit("0"))

    rounded = number.try_cast("decimal(38,18)").try_cast("string")
    suffix = F.when(
        significant_digits(rounded) == significant_digits(number), ""
    ).otherwise("1")
    return F.when(~number.rlike(_HUGE_EXPONENT_PATTERN), F.concat(rounded, suffix))


def _timestamp_from_micros(micros: Column) -> Column:
    timestamp = F.timestamp_add(
        "MICROSECOND", micros.cast("bigint"), timestamp_literal(_EPOCH)
    )
    return F.when(micros.between(_MIN_EPOCH_MICROS, _MAX_EPOCH_MICROS), timestamp)


def _parse_epoch_timestamp(text: Column) -> Column:
    number = text.try_cast("decimal(24,7)")
    micros_per_unit = F.when(F.abs(number) > MAX_EPOCH_SECONDS, 1_000).otherwise(
        1_000_000
    )
    return _timestamp_from_micros(F.round(number * micros_per_unit))


def _parse_iso_timestamp(text: Column) -> Column:
    local = F.regexp_extract(text, _LOCAL_DATETIME_PATTERN, 0).try_cast("timestamp_ntz")
    utc_offset = F.regexp_replace(text, f"{_LOCAL_DATETIME_PATTERN}|[Z:]", "")
    signed_hhmm = F.rpad(utc_offset, 5, "0").try_cast("int")
    offset_minutes = (signed_hhmm / 100).cast("int") * 60 + signed_hhmm % 100
    utc = F.timestamp_add("MINUTE", -offset_minutes, local)
    return F.when(
        utc.between(timestamp_literal(datetime.min), timestamp_literal(datetime.max)),
        utc,
    )
