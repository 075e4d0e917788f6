"""Strict parsing and casting of CSV fields.

Spark's ``from_csv`` and casts are permissive: they accept stray quotes, parse a bare year as a
timestamp and drop time zones. To reject such input, validate its format before casting.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# A quoted or unquoted field. Possessive quantifiers keep matching linear on very long comments.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_UNTERMINATED_RECORD = rf'\A(?:(?:{_FIELD}),)*+"(?:[^"]++|"")*+\z'
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"


@dataclass(frozen=True)
class ValuePatterns:
    """Regexes for valid numbers and timestamps. ``SCALE`` is replaced by the column's scale."""

    integer: str
    decimal: str
    time: str

    def of(self, data_type: DataType) -> str:
        if isinstance(data_type, IntegralType):
            return self.integer
        if isinstance(data_type, DecimalType):
            scale = data_type.scale
            return self.decimal.replace("SCALE", str(scale)) if scale else self.integer
        if isinstance(data_type, TimestampNTZType):
            return self.time
        raise TypeError(
            f"CSV columns of type {data_type.simpleString()} are not supported"
        )


# Formats used in database and spreadsheet exports. Decimals are rounded to the column's scale.
EXPORT_PATTERNS = ValuePatterns(
    integer=r" *[-+]?\d++ *",
    decimal=r" *[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d{1,3})? *",
    time=_DATE + r"(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)?",
)
# The exact formats agreed with the producers of record batches.
STRICT_PATTERNS = ValuePatterns(
    integer=r"-?\d{1,9}",
    decimal=r"-?\d{1,9}(?:\.\d{1,SCALE})?",
    time=_DATE + r" \d{2}:\d{2}:\d{2}",
)


class EmptyFieldPolicy(Enum):
    """How to interpret an empty field. An empty string is invalid as a number or timestamp."""

    NULL = "null"
    TEXT = "empty text"
    BY_QUOTING = "null if bare, empty text if quoted"


@dataclass(frozen=True)
class FieldRules:
    """Accepted value formats and empty-field policies for a CSV load."""

    spelling: ValuePatterns
    empty_text: EmptyFieldPolicy = EmptyFieldPolicy.BY_QUOTING
    empty_number: EmptyFieldPolicy = EmptyFieldPolicy.BY_QUOTING
    empty_time: EmptyFieldPolicy = EmptyFieldPolicy.BY_QUOTING

    def read_empty(self, text: Column, data_type: DataType) -> Column:
        """Apply the empty-field policy for ``data_type`` to a field's text."""
        policy_by_type = {
            StringType: self.empty_text,
            TimestampNTZType: self.empty_time,
        }
        policy = policy_by_type.get(type(data_type), self.empty_number)
        if policy is EmptyFieldPolicy.NULL:
            return F.nullif(text, F.lit(""))
        return F.coalesce(text, F.lit("")) if policy is EmptyFieldPolicy.TEXT else text

    def convert(self, text: Column, data_type: DataType) -> Column:
        """Cast a field's text to ``data_type``; null if the text is null or invalid."""
        if isinstance(data_type, StringType):
            return text
        is_valid_format = text.rlike(rf"\A{self.spelling.of(data_type)}\z")
        return F.when(is_valid_format, text.try_cast(data_type))


def split_record(record: Column) -> Column:
    """Split a record into fields, preserving quotes; null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_RECORD), quoted_fields
    )


def ends_inside_quotes(text: Column) -> Column:
    """Return whether the text is a valid record prefix ending in an unterminated quoted field."""
    return text.rlike(_UNTERMINATED_RECORD)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_record`; null if it is empty and unquoted."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).when(field != "", field)
