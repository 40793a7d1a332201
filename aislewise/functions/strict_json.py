"""Strict parsing of unvalidated JSON.

``from_json`` accepts single quotes, coerces numbers to strings and ignores trailing content after the first
value. These functions use ``VARIANT`` instead and return null for malformed input or for any field that does
not have the requested type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json(text: Column | str) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value."""
    # The parser stops after the first value. To reject trailing content, require the text to parse both as
    # an array element and as an object member.
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(
        as_element.isNotNull(), F.try_variant_get(as_member, "$.value", "variant")
    )


def is_object(value: Column) -> Column:
    """Check whether the variant is a JSON object."""
    return value.try_cast("map<string,variant>").isNotNull()


def get_array(value: Column | str, path: str = "$") -> Column:
    """Return the array at ``path`` as an array of variants, or null if it is missing or not an array."""
    return F.try_variant_get(value, path, "array<variant>")


def get_string(value: Column | str, path: str) -> Column:
    """Return the string at ``path``, or null if it is missing or not a string."""
    return F.when(
        _get_type(value, path) == "STRING", F.try_variant_get(value, path, "string")
    )


def get_number(value: Column | str, path: str) -> Column:
    """Return the number at ``path`` as a double, or null if it is missing or not numeric."""
    is_number = _get_type(value, path).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, F.try_variant_get(value, path, "double"))


def to_json(value: Column | str) -> Column:
    """Serialize to JSON, keeping null fields and formatting timestamps in UTC."""
    return F.to_json(value, {"ignoreNullFields": "false", "timeZone": "UTC"})


def _get_type(value: Column | str, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(value, path, "variant"))
