"""Strict field-level parsing and formatting for landing CSV files.

Fields are comma-delimited and optionally double-quoted, with embedded quotes escaped by doubling. Spark's
CSV reader tolerates misplaced quotes, and its casts trim spaces and accept many formats, so a malformed line
would load with incorrect values. These expressions reject anything outside the landing format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from aislewise.functions.text import empty_to_null
from aislewise.functions.times import iso_text
from aislewise.schemas import DATE, DOUBLE, INT, STRING, STRING_ARRAY, TIMESTAMP

LIST_SEPARATOR = "|"

# Possessive quantifiers keep the regex engine from recursing once per character on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

# Regex for the accepted text format of each data type.
VALUE_FORMATS = {
    INT: r"-?\d+",
    DOUBLE: r"-?\d+(\.\d+)?",
    DATE: _DATE_PATTERN,
    TIMESTAMP: rf"{_DATE_PATTERN}T\d\d:\d\d:\d\d(\.\d{{1,6}})?",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if a quote is unclosed or misplaced."""
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, fields
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if the result is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return empty_to_null(F.when(field.startswith('"'), unquoted).otherwise(field))


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it does not match that type's format."""
    if data_type == STRING:
        return text
    if data_type == STRING_ARRAY:
        return F.split(text, "\\" + LIST_SEPARATOR)
    castable = F.concat(text, F.lit("Z")) if data_type == TIMESTAMP else text
    return F.when(
        text.rlike(rf"\A{VALUE_FORMATS[data_type]}\z"), castable.try_cast(data_type)
    )


def format_value(value: Column, data_type: DataType) -> Column:
    """Serialize ``value`` so it round-trips through ``parse_value``. Empty strings and arrays become null."""
    if data_type == TIMESTAMP:
        return iso_text(value)
    if data_type == DOUBLE:
        return _expand_scientific_notation(value.cast("string"))
    return empty_to_null(
        F.array_join(value, LIST_SEPARATOR)
        if data_type == STRING_ARRAY
        else value.cast("string")
    )


def _expand_scientific_notation(number: Column) -> Column:
    """Convert Spark's scientific notation for large and small doubles (``1.25E7``, ``1.25E-4``) to plain decimal."""
    sign = F.when(number.startswith("-"), "-").otherwise("")
    digits = F.translate(F.substring_index(number, "E", 1), "-.", "")
    decimal_pos = F.substring_index(number, "E", -1).try_cast("int") + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), decimal_pos + 1), "0")
    large_form = F.concat(
        sign, F.left(padded, decimal_pos), F.lit("."), F.substr(padded, decimal_pos + 1)
    )
    small_form = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits)
    return (
        F.when(~number.contains("E"), number)
        .when(decimal_pos > 0, large_form)
        .otherwise(small_form)
    )
