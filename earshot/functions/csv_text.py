"""Validate and split individual CSV lines according to RFC 4180.

Spark's CSV parser silently repairs malformed quoting, which input validation needs to detect. The patterns use
possessive quantifiers only, so they run in linear time and constant stack space on lines of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

DECIMAL_PATTERN = r"\A-?\d++(?:\.\d++)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def count_quotes(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))


def has_valid_quoting(record: Column) -> Column:
    """Check whether a record's quoting conforms to RFC 4180."""
    return ~record.contains('"') | record.rlike(_LINE_PATTERN)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from ``split_fields`` without trimming whitespace."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def get_field(fields: Column, position: Column) -> Column:
    """Return the unquoted field at a 1-based position, or null if it is missing or empty."""
    return F.nullif(unquote(F.get(fields, position - 1)), F.lit(""))


def parse_truncated_int(text: Column) -> Column:
    """Parse a plain decimal string and truncate it to an int. Return null on invalid input or 32-bit overflow."""
    return F.when(
        text.rlike(DECIMAL_PATTERN), F.substring_index(text, ".", 1).try_cast("int")
    )
