"""String expressions for trimming, tokenization, wildcard matching, UUIDs and display formatting."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the four ASCII separator control characters that ``str.strip`` also removes.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip_space(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace, unlike ``trim``, which only removes spaces."""
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def tokens(text: Column | str) -> Column:
    """Split text into lowercase ASCII alphanumeric tokens, keeping duplicates."""
    return F.regexp_extract_all(ascii_lower(text), F.lit("[a-z0-9]+"), 0)


def wildcard_to_regex(pattern: Column) -> Column:
    """Convert a wildcard pattern to a "contains" regex, where ``_`` matches one character and ``%`` zero or more.

    Each ``%``-delimited segment becomes an atomic group that commits to its earliest match. This prevents
    catastrophic backtracking on patterns with many ``%`` without missing any matches.
    """
    escaped = F.regexp_replace(pattern, r"[\\.\[\]{}()*+?^$|]", r"\\$0")
    segments = F.replace(
        F.replace(escaped, F.lit("_"), F.lit(".")), F.lit("%"), F.lit(")(?>.*?")
    )
    return F.concat(F.lit(r"(?s)\A(?>.*?"), segments, F.lit(")"))


def char_ngrams(text: Column, length: Column) -> Column:
    """Return all character n-grams of the given ``length``, from left to right."""
    starts = F.sequence(F.lit(1), F.length(text) - length + 1)
    ngrams = F.transform(starts, lambda start: text.substr(start, length))
    return F.when(F.length(text) >= length, ngrams).otherwise(F.array())


def is_uuid(text: Column) -> Column:
    """Check whether the text is a UUID in 8-4-4-4-12 hex format (case-insensitive)."""
    return text.rlike(r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z")


def stable_uuid(*natural_key: Column | str) -> Column:
    """Hash the natural key into a deterministic UUID, so row IDs are stable across task and job retries."""
    digest = F.sha2(F.to_json(F.array(*natural_key)), 256)
    return F.regexp_replace(
        digest, r"\A(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-4$3-8$4-$5"
    )


def format_decimal(number: Column | str, decimals: int) -> Column:
    """Format a number to ``decimals`` decimal places with half-even rounding and no thousands separators."""
    return F.replace(F.format_number(number, decimals), F.lit(","))


def dollars(amount: Column) -> Column:
    """Format an amount like ``$1,234.50``, or as ``$0`` if it is null or its magnitude is under half a cent."""
    return F.when(
        F.abs(amount) >= 0.005, F.concat(F.lit("$"), F.format_number(amount, 2))
    ).otherwise("$0")
