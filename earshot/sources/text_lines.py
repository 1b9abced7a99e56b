"""Readers that load raw delivered files as DataFrames of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.csv_text import has_valid_quoting, count_quotes
from earshot.plans.ordered import with_running_total
from earshot.plans.skew import lookup_join
from earshot.plans.workspace import materialize, release
from earshot.sources import files

_LINES_PER_PART = 1 << 18


def read_lines(
    spark: SparkSession,
    path: str,
    *,
    keep_own_name: bool = True,
    line_end: str | None = None,
) -> DataFrame:
    """Read every line of a file, or of all files under a directory, as ``file_path, line_no, line_text``.

    ``file_path`` starts with the last segment of ``path``. With ``keep_own_name=False`` it is relative to that
    directory, which suits a landing zone with one directory per delivery. Large files are read and numbered per input
    split. As usual in Spark, names that start with ``_`` or ``.`` are ignored. Lines end at any standard line break,
    or only at ``line_end`` if it is given.
    """
    files.require(spark, path)
    prefix_depth = files.depth(spark, path) - (
        1 if keep_own_name or not files.is_folder(spark, path) else 0
    )
    encoded_path = F.regexp_replace(
        "_metadata.file_path", files.path_prefix_pattern(prefix_depth), ""
    )
    lines = spark.read.text(path, lineSep=line_end, recursiveFileLookup=True).select(
        F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_path"
        ),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    numbered_lines = with_running_total(
        lines, ["file_path"], F.col("split_start"), ["position"], F.lit(1)
    )
    return materialize(
        numbered_lines.select(
            "file_path", F.col("running_total").alias("line_no"), "line_text"
        )
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read files like ``read_lines``, but merge each multiline CSV record into one row, numbered by its first line.

    A line ends inside a quoted value if the file's running quote count is odd, so even a single large file can be read
    in parallel. For a file with malformed quoting, only the first invalid line is returned, with its text replaced by
    one quote character. This prevents an unbalanced quote from merging the rest of the file into one record.
    """
    lines = read_lines(spark, path, line_end="\n")
    text = F.col("line_text")
    with_parity = lines.withColumn("flips", count_quotes(text) % 2)
    chunk_id = F.expr(f"line_no DIV {_LINES_PER_PART}")
    with_totals = with_running_total(
        with_parity, ["file_path"], chunk_id, ["line_no"], F.col("flips")
    )
    ends_in_quotes = F.expr("running_total % 2 = 1")
    starts_in_quotes = F.expr("(running_total - flips) % 2 = 1")
    balanced_text = F.concat_ws(
        "", F.when(starts_in_quotes, '"'), text, F.when(ends_in_quotes, '"')
    )
    flagged_lines = materialize(
        with_totals.withColumn(
            "line_text",
            F.when(ends_in_quotes, text).otherwise(F.regexp_replace(text, r"\r\z", "")),
        )
        .withColumn(
            "is_broken",
            ~has_valid_quoting(balanced_text)
            | (ends_in_quotes & F.expr("running_total = group_total")),
        )
        .withColumn(
            "record",
            F.when(
                starts_in_quotes | ends_in_quotes, F.expr("(running_total + 1) DIV 2")
            ),
        )
        .select(*lines.columns, "is_broken", "record")
    )
    malformed_files = materialize(
        flagged_lines.filter("is_broken")
        .groupBy("file_path")
        .agg(F.min("line_no").alias("line_no"))
    )
    valid_lines = lookup_join(
        flagged_lines, malformed_files.select("file_path"), "file_path", "left_anti"
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line_text")))["line_text"],
        "\n",
    )
    multiline = (
        valid_lines.filter("record IS NOT NULL")
        .groupBy("file_path", "record")
        .agg(F.min("line_no"), record_text)
    )
    single_line = valid_lines.filter("record IS NULL").select(*lines.columns)
    records = materialize(
        single_line.union(multiline.drop("record")).union(
            malformed_files.withColumn("line_text", F.lit('"'))
        )
    )
    release(lines, flagged_lines, malformed_files)
    return records
