"""Read and write CSV files and folders of part files, with headers.

Strings round-trip unchanged: quotes are doubled per RFC 4180, backslashes are literal, leading and trailing
whitespace is preserved and values may span lines.
"""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from earshot.functions.csv_text import get_field, split_fields
from earshot.functions.names import quoted_col
from earshot.plans.workspace import run_concurrently
from earshot.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _csv_reader(spark: SparkSession, multiline: bool = True) -> DataFrameReader:
    return spark.read.options(**_CSV_OPTIONS, multiLine=multiline, enforceSchema=False)


def _part_file_options(spark: SparkSession, path: str) -> dict[str, str | bool]:
    """Return reader options that select top-level ``*.csv`` files, falling back to ``part-*.csv`` at any depth."""
    if not files.is_folder(spark, path):
        return {}
    if files.glob_exists(spark, f"{path}/*.csv"):
        return {"pathGlobFilter": "*.csv"}
    recursive_options = {"pathGlobFilter": "part-*.csv", "recursiveFileLookup": True}
    if spark.read.options(**recursive_options).text(path).isEmpty():
        raise FileNotFoundError(f"no CSV file with any content in {path}")
    return recursive_options


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    infer_types: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file with a header, or a folder of part files with the same header.

    With a ``schema``, columns are matched by name, ignoring order and case, and extra columns are dropped. A missing
    column raises ``ValueError``, and values that cannot be cast become null. Without a schema, all columns are strings
    unless ``infer_types`` is set, which takes an extra pass. Empty strings become null. Mismatched headers fail the
    read rather than misalign columns; use ``earshot.jobs.deliveries.load_csv_by_name`` for such files.

    Multiline CSV files are not splittable in Spark, so pass ``multiline=False`` for a very large file
    that has one record per line.
    """
    files.require(spark, path)
    reader = _csv_reader(spark, multiline).options(**_part_file_options(spark, path))
    if schema is None:
        return reader.csv(path, inferSchema=infer_types)
    header = reader.csv(path).columns or schema.names
    fields_by_name = {field.name.lower(): field for field in schema}
    read_schema = StructType(
        [
            fields_by_name.get(name.lower(), StructField(name, StringType()))
            for name in header
        ]
    )
    if missing := [name for name in schema.names if name not in read_schema.names]:
        raise ValueError(f"{path} lacks the columns {missing}; its header is {header}")
    return reader.schema(read_schema).csv(path).select(*schema.names)


def read_if_uniform(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a CSV file or folder as string columns, or return ``None`` if it is not uniform.

    All part files must have the same header and one well-formed, complete record per line. The check takes a single
    pass and does not shuffle the records.
    """
    lines = (
        spark.read.options(**_part_file_options(spark, path))
        .text(path)
        .filter("value != ''")
    )
    (header,) = lines.first() or [""]
    names = header.split(",")
    if (
        '"' in header
        or "" in names
        or len({name.lower() for name in names}) < len(names)
    ):
        return None
    is_header = F.col("value") == header
    fields = split_fields(F.col("value"))
    position = F.when(
        F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
    )
    is_header_first = F.min("position").eqNullSafe(
        F.min(F.when(is_header, F.col("position")))
    )
    is_uniform = (
        is_header_first
        & (F.count_if(is_header) == 1)
        & F.every(F.array_size(fields).eqNullSafe(len(names)))
    )
    lines_by_file = lines.select(
        "_metadata.file_path", position.alias("position"), "value"
    ).groupBy("file_path")
    if (
        not lines_by_file.agg(is_uniform.alias("is_uniform"))
        .filter("NOT is_uniform")
        .isEmpty()
    ):
        return None
    columns = [
        get_field(F.col("fields"), F.lit(index)).alias(name)
        for index, name in enumerate(names, 1)
    ]
    return lines.filter(~is_header).select(fields.alias("fields")).select(*columns)


def empty_text_as_null(table: DataFrame) -> DataFrame:
    """Replace empty strings with nulls, as ``read_csv`` does."""
    string_columns = [name for name, dtype in table.dtypes if dtype == "string"]
    return table.withColumns(
        {name: F.nullif(name, F.lit("")) for name in string_columns}
    )


def write_csv(table: DataFrame, path: str) -> None:
    """Overwrite a CSV folder. Empty tables still get a header, and sort order is preserved across part files."""
    table.write.options(**_CSV_OPTIONS).mode("overwrite").csv(path)


def save_csv(table: DataFrame, path: str) -> DataFrame:
    """Write a table with ``write_csv`` and read it back, keeping empty strings distinct from nulls."""
    write_csv(table, path)
    return read_saved_csv(table.sparkSession, path, table.schema)


def read_saved_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read back a table written by ``write_csv``, preserving its values exactly."""
    # A null sentinel that never occurs in the data stops the reader from parsing quoted empty strings as null.
    return (
        _csv_reader(spark)
        .option("nullValue", uuid.uuid4().hex)
        .schema(schema)
        .csv(path)
    )


def export_csv(table: DataFrame, path: str) -> bool:
    """Write a table with ``write_csv`` and return whether any value has a line break, requiring a multiline read."""
    text = F.concat_ws(
        "", *[quoted_col(name) for name, dtype in table.dtypes if dtype == "string"]
    )
    observation = Observation()
    write_csv(
        table.observe(
            observation, F.max(text.contains("\n") | text.contains("\r")).alias("spans")
        ),
        path,
    )
    return bool(observation.get["spans"])


def write_results(tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Overwrite one CSV folder per named table under ``root`` and return the stored copies."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    save_tasks = [
        partial(save_csv, table, f"{root}/{name}") for name, table in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *save_tasks)))
