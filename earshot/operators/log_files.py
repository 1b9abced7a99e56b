"""Parse and validate incoming CSV files, given as a table of ``file_path, line_no, line_text``.

Empty lines are ignored. A file's first non-empty line is its header and the rest are records. A line is malformed if
its quoting violates RFC 4180 or it has more fields than the header. No step collects a file's lines in one partition:
file-level metadata is aggregated first and then joined back to the lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.csv_text import (
    DECIMAL_PATTERN,
    get_field,
    split_fields,
    parse_truncated_int,
    unquote,
)
from earshot.functions.times import parse_time
from earshot.plans.skew import lookup_join
from earshot.plans.workspace import materialize

# Column types in order of preference. Each numeric type is wider than the ones before it.
_INFERENCE_TYPES = ["int", "bigint", "double", "timestamp", "string"]


def file_headers(lines: DataFrame) -> DataFrame:
    """Return ``header_line`` and ``header_text`` for every file that has a header."""
    return (
        lines.filter("line_text != ''")
        .groupBy("file_path")
        .agg(
            F.min("line_no").alias("header_line"),
            F.min_by("line_text", "line_no").alias("header_text"),
        )
    )


def header_names() -> Column:
    """Parse ``header_text`` into an array of column names, or null if its quoting is invalid."""
    return F.transform(split_fields(F.col("header_text")), unquote)


def _inspect_files(lines: DataFrame) -> DataFrame:
    """Compute each file's header, record count and first malformed line in a single pass.

    Lines are grouped by field count first, because the maximum valid count depends on the header.
    """
    non_empty_line_no = F.when(F.col("line_text") != "", F.col("line_no"))
    stats_by_width = (
        lines.withColumns(
            {
                "line_no": non_empty_line_no,
                "width": F.array_size(split_fields(F.col("line_text"))),
            }
        )
        .groupBy("file_path", "width")
        .agg(
            F.count("line_no").alias("lines"),
            F.min("line_no").alias("first_line"),
            F.min_by("line_text", "line_no").alias("first_text"),
        )
        .withColumn(
            "header_width",
            F.min_by("width", "first_line").over(Window.partitionBy("file_path")),
        )
    )
    return stats_by_width.groupBy("file_path").agg(
        F.min("first_line").alias("header_line"),
        F.min_by("first_text", "first_line").alias("header_text"),
        F.expr("greatest(sum(lines) - 1, 0) AS record_count"),
        F.expr(
            "min(first_line) FILTER (WHERE width IS NULL OR width > header_width) AS first_bad_line"
        ),
    )


def file_report(lines: DataFrame) -> DataFrame:
    """Report each file's ``folder`` and load status: 'ignored', 'empty', 'broken' or 'read'.

    A load selects a folder's top-level ``*.csv`` files or, only if it has none, its ``part-*.csv`` files at any depth.
    Files outside any folder are always selected.
    """
    path = F.col("file_path")
    path_columns = {
        "folder": F.when(path.contains("/"), F.substring_index(path, "/", 1)),
        "is_direct": path.rlike(r"\A[^/]*/[^/]*\.csv\z"),
        "is_part": path.rlike(r"/part-[^/]*\.csv\z"),
    }
    file_stats = materialize(_inspect_files(lines).withColumns(path_columns))
    folders_with_direct_files = (
        file_stats.filter("is_direct")
        .selectExpr("folder", "true AS has_direct")
        .distinct()
    )
    return lookup_join(file_stats, folders_with_direct_files, "folder").selectExpr(
        "file_path",
        "folder",
        """CASE WHEN NOT (folder IS NULL OR is_direct OR (is_part AND has_direct IS NULL)) THEN 'ignored'
                WHEN header_text IS NULL THEN 'empty'
                WHEN first_bad_line IS NOT NULL THEN 'broken'
                ELSE 'read' END AS status""",
        "header_line",
        "header_text",
        "record_count",
        "first_bad_line",
    )


def _parse_records(
    lines: DataFrame, headers: DataFrame, **metadata_columns: Column
) -> DataFrame:
    """Split the records of the files in ``headers`` into ``fields`` and attach their file's header metadata."""
    metadata = headers.withColumns(metadata_columns).select(
        "file_path", "header_line", *metadata_columns
    )
    records = lookup_join(
        lines.filter("line_text != ''"), metadata, "file_path", "inner"
    ).filter("line_no > header_line")
    return records.withColumn("fields", split_fields(F.col("line_text")))


def parse_records_by_header(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Extract ``columns`` as strings from the files in ``headers``, using the first header field with each name.

    Missing and empty fields are null. ``is_whole`` is true when the record and its header both have valid quoting and
    the same number of fields.
    """
    parsed_headers = headers.withColumn("names", header_names())
    positions = F.array(
        *[F.array_position("names", name).cast("int") for name in columns]
    )
    values = [
        get_field(F.col("fields"), F.col("positions")[index]).alias(name)
        for index, name in enumerate(columns)
    ]
    return _parse_records(
        lines, parsed_headers, width=F.array_size("names"), positions=positions
    ).select(
        "file_path",
        "line_no",
        "line_text",
        F.expr("coalesce(array_size(fields) = width, false) AS is_whole"),
        *values,
    )


def _filter_csv_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("file_path").endswith(".csv"))


def validate_records(lines: DataFrame) -> DataFrame:
    """Label each record of every ``.csv`` file with an ``outcome``: its first validation error, or 'accepted'."""
    lines = _filter_csv_lines(lines)
    records = parse_records_by_header(
        lines, materialize(file_headers(lines)), schemas.PLAYS.names
    )
    typed = records.withColumns(
        {
            "ts": parse_time("timestamp"),
            "seconds": parse_truncated_int(F.col("duration_sec")),
        }
    )
    return typed.selectExpr(
        "file_path",
        "line_no",
        "line_text",
        """CASE WHEN NOT is_whole THEN 'malformed'
                WHEN user_id IS NULL THEN 'no_user'
                WHEN song_id IS NULL THEN 'no_song'
                WHEN ts IS NULL THEN 'bad_timestamp'
                WHEN duration_sec IS NOT NULL AND seconds IS NULL THEN 'bad_duration'
                ELSE 'accepted' END AS outcome""",
        "user_id",
        "song_id",
        "ts",
        "seconds AS duration_sec",
    )


def _narrowest_type(column: str) -> Column:
    """Return the index in ``_INFERENCE_TYPES`` of the first type that can represent the value."""
    value = F.col(column)
    numeric_type = (
        F.when(value.contains("."), _INFERENCE_TYPES.index("double"))
        .when(
            value.try_cast("bigint").between(-(2**31), 2**31 - 1),
            _INFERENCE_TYPES.index("int"),
        )
        .when(value.try_cast("bigint").isNotNull(), _INFERENCE_TYPES.index("bigint"))
        .otherwise(_INFERENCE_TYPES.index("double"))
    )
    return (
        F.when(value.rlike(DECIMAL_PATTERN), numeric_type)
        .when(parse_time(column).isNotNull(), _INFERENCE_TYPES.index("timestamp"))
        .otherwise(_INFERENCE_TYPES.index("string"))
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest common type for each column of each ``.csv`` file, ignoring malformed records."""
    lines = _filter_csv_lines(lines)
    headers = materialize(file_headers(lines)).withColumn("names", header_names())
    values = (
        _parse_records(lines, headers, width=F.array_size("names"))
        .selectExpr(
            "file_path",
            "posexplode(if(array_size(fields) <= width, fields, NULL)) AS (position, field)",
        )
        .filter("""field NOT IN ('', '""')""")
        .withColumn("value", unquote(F.col("field")))
        .withColumn("type", _narrowest_type("value"))
    )
    type_stats = values.groupBy("file_path", "position").agg(
        F.count("*").alias("value_count"),
        F.min("type").alias("narrowest"),
        F.max("type").alias("widest"),
    )
    has_common_type = (F.col("widest") <= _INFERENCE_TYPES.index("double")) | (
        F.col("widest") == F.col("narrowest")
    )
    columns = headers.selectExpr(
        "file_path", "posexplode(names) AS (position, column_name)"
    )
    return columns.join(type_stats, ["file_path", "position"], "left").select(
        "file_path",
        (F.col("position") + 1).alias("column_no"),
        "column_name",
        F.when(has_common_type, F.get(F.lit(_INFERENCE_TYPES), "widest"))
        .otherwise("string")
        .alias("inferred_type"),
        F.zeroifnull("value_count").alias("value_count"),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files that duplicate another file's lines, whose plays would be double counted on load.

    Among duplicates, ``original_path`` is the shortest path, with ties broken lexicographically. Files are compared by
    a 120-bit digest, the XOR of per-line hashes, so no file has to be reassembled. Files without records are
    excluded.
    """
    digests = lines.filter("line_text != ''").selectExpr(
        "file_path", "md5(concat(line_no, ':', line_text)) AS digest"
    )
    xor_aggs = [
        F.expr(
            f"bit_xor(bigint(conv(substr(digest, {pos}, 15), 16, 10))) AS digest_{pos}"
        )
        for pos in (1, 16)
    ]
    fingerprints = materialize(
        digests.groupBy("file_path")
        .agg((F.count("*") - 1).alias("record_count"), *xor_aggs)
        .filter("record_count > 0")
    )
    join_keys = fingerprints.columns[1:]
    originals = fingerprints.groupBy(*join_keys).agg(
        F.expr(
            "min_by(file_path, struct(length(file_path), file_path)) AS original_path"
        )
    )
    duplicates = lookup_join(fingerprints, originals, join_keys, "inner").filter(
        "file_path != original_path"
    )
    return duplicates.select("file_path", "original_path", "record_count")
