"""Strict parsing of delimited text and numeric fields.

Spark's CSV reader silently repairs malformed quoting. A load has to account for every line, so lines
are validated against the field grammar with regular expressions instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"
NULL_FIELDS = ["", "NULL"]

_INTEGER_PATTERN = r"\A *([+-]?[0-9]+)(?:\.0+)? *\z"
_STRICT_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
_LENIENT_DECIMAL_PATTERN = (
    r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
)


def whole_number(text: Column) -> Column:
    """Parse text as an int, accepting both ``18`` and ``18.0``. Return null for non-integers and on overflow."""
    digits = F.regexp_extract(text, _INTEGER_PATTERN, 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and fractional part as a finite double. Return null for anything else."""
    return _parse_finite_double(text, _STRICT_DECIMAL_PATTERN)


def any_decimal(text: Column) -> Column:
    """Parse like :func:`plain_decimal`, but allow exponents and surrounding spaces."""
    return _parse_finite_double(text, _LENIENT_DECIMAL_PATTERN)


def _parse_finite_double(text: Column, pattern: str) -> Column:
    value = text.try_cast("double")
    return F.when(text.rlike(pattern) & (F.abs(value) < float("inf")), value)


def trim_ascii(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def _field_pattern(separator: str) -> str:
    # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
    return rf'(?:"(?:[^"\\]++|\\.)*+"|[^"{re.escape(separator)}]*+)'


def is_delimited(line: Column, separator: str, n_fields: int | None = None) -> Column:
    """Return true where the line consists of unquoted or fully quoted fields, exactly ``n_fields`` if given."""
    field = _field_pattern(separator)
    quantifier = "*" if n_fields is None else f"{{{n_fields - 1}}}"
    return line.rlike(rf"(?s)\A{field}(?:{re.escape(separator)}{field}){quantifier}+\z")


def split_fields(line: Column, separator: str) -> Column:
    """Split a well-formed line into fields, preserving their quotes."""
    pattern = rf"(?s)\G({_field_pattern(separator)}){re.escape(separator)}"
    return F.regexp_extract_all(F.concat(line, F.lit(separator)), F.lit(pattern), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its contents."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return (
        F.when(~field.startswith('"'), field)
        .when(field.contains("\\"), F.regexp_replace(inner, r'\\(["\\])', "$1"))
        .otherwise(inner)
    )


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast field text to ``data_type``. Missing and unparsable values become null."""
    if isinstance(data_type, IntegerType):
        return whole_number(text)
    if isinstance(data_type, DoubleType):
        return any_decimal(text)
    return F.when(~text.isin(NULL_FIELDS), text)
