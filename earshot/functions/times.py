"""Expressions for timezone-naive timestamps.

Log timestamps have no time zone. They are stored as ``timestamp_ntz`` and never converted to instants, so they are
unaffected by the session time zone and daylight saving time.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

_TIME_FIELDS = ("yyyy", "MM", "dd", "HH", "mm", "ss")
_FORMAT_TOKEN_PATTERN = "|".join([*_TIME_FIELDS, "'[A-Za-z]+'(?!')", "[-/.:, ]"])


def _matches_log_time_format(column: str) -> Column:
    """Check whether a string exactly matches ``LOG_TIME_FORMAT``, assuming Spark can cast it to a timestamp.

    The cast also accepts short fields, padding, signs, year 0, a 'T', fractional seconds and time zones. In a 19-byte
    string, each of these alters a separator or the leading or trailing characters. A regex would be equivalent, but
    doubles the cost of scanning the log.
    """
    text, raw = f"`{column}`", f"binary(`{column}`)"
    return F.expr(
        f"""
        octet_length({text}) = 19 AND {text} >= '0001'
        AND substr({raw}, 5, 1) = binary('-')
        AND substr({raw}, 11, 1) = binary(' ')
        AND substr({raw}, 17, 1) = binary(':')
        AND substr({raw}, 19, 1) >= binary('0') AND substr({raw}, 19, 1) <= binary('9')"""
    )


def _parse_fixed_width_time(column: str, fmt: str) -> Column | None:
    """Build a ``when`` expression, with no ``otherwise``, that parses timestamp fields by position.

    Return None unless ``fmt`` consists only of the six ``_TIME_FIELDS``, once each, and supported literal text.
    """
    tokens = re.findall(_FORMAT_TOKEN_PATTERN, fmt)
    if "".join(tokens) != fmt or any(
        tokens.count(field) != 1 for field in _TIME_FIELDS
    ):
        return None
    pattern, field_cols, position = "", {}, 1
    for token in tokens:
        text = token.strip("'")
        if token in _TIME_FIELDS:
            field_cols[token] = F.substring(column, position, len(text))
        pattern += "[0-9]" * len(text) if token in _TIME_FIELDS else re.escape(text)
        position += len(text)
    year, month, day, *time_parts = (field_cols[field] for field in _TIME_FIELDS)
    normalized = F.concat_ws(
        " ", F.concat_ws("-", year, month, day), F.concat_ws(":", *time_parts)
    )
    return F.when(
        F.col(column).rlike(rf"\A{pattern}\z") & (year != "0000"),
        normalized.try_cast("timestamp_ntz"),
    )


def parse_time(column: str, fmt: str = LOG_TIME_FORMAT) -> Column:
    """Parse a string column as ``timestamp_ntz``. Values that are invalid or do not match ``fmt`` exactly give null."""
    if fmt == LOG_TIME_FORMAT:
        return F.when(
            _matches_log_time_format(column), F.col(column).try_cast("timestamp_ntz")
        )
    # Spark's parser matches quoted literals case-insensitively and accepts signed years and year 0.
    matches_format = F.try_to_timestamp(column, F.lit(fmt)).isNotNull()
    for literal in re.findall("'([^']+)'", re.sub(r"\[.*\]", "", fmt)):
        matches_format &= F.col(column).contains(literal)
    timestamp = F.to_timestamp_ntz(column, F.lit(fmt))
    parsed = F.when(
        matches_format, F.when(F.year(timestamp).between(1, 9999), timestamp)
    )
    # The expression above parses each value several times, so use it only as a fallback to fixed-width parsing.
    fast_path = _parse_fixed_width_time(column, fmt)
    return parsed if fast_path is None else fast_path.otherwise(parsed)


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a ``timestamp_ntz`` on the same clock."""
    return F.unix_timestamp(timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``. Inverse of ``to_epoch_seconds``."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return F.floor(to_epoch_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its period. Unlike ``date_trunc``, this is independent of time zone."""
    return from_epoch_seconds(period_index(timestamp, period_seconds) * period_seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, rounded down."""
    return F.floor((end - start).cast("decimal(19,6)")).cast("long")


def ceil_to_second(timestamp: Column) -> Column:
    """Round a timestamp up to a whole second."""
    return from_epoch_seconds(-seconds_between(timestamp, F.expr(_EPOCH)))


def date_of(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def week_start(timestamp_col: str) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return F.trunc(date_of(timestamp_col), "week")
