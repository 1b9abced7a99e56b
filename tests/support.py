"""Test helpers for building small tables and comparing results."""

import math
import re
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot import schemas

TABLE_SCHEMAS = {
    "plays": schemas.PLAYS,
    "songs": schemas.SONGS,
    "play_feed": schemas.PLAY_FEED,
    "song_updates": schemas.SONG_UPDATES,
    "log_lines": schemas.LOG_LINES,
    "erasure_requests": schemas.ERASURE_REQUESTS,
}


def create_arrow_table(records, schema):
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def create_dataframe(spark, records, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def write_tables(folder, tables):
    for name, records in tables.items():
        pq.write_table(
            create_arrow_table(records, TABLE_SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(df):
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def _sort_key(row):
    return repr([value for value in row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_rows_equal(actual, expected):
    """Assert that both inputs contain the same rows with the same counts, ignoring order."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if not all(_values_equal(a, b) for a, b in zip(*pair, strict=True))
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def connect_duckdb(data_dir):
    """Return an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def assert_matches_sql(columns, rows, statement, data_dir):
    expected = connect_duckdb(data_dir).sql(statement)
    assert columns == list(expected.columns)
    assert_rows_equal(rows, expected.fetchall())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    """Run the query and return the final plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@contextmanager
def recorded_scans(spark, folder=""):
    """Yield a list filled on exit with the columns read by each file scan, optionally only for scans of `folder`."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
                status_store.executionsList()
            )
        )

    previous_ids = {execution.executionId() for execution in list_executions()}
    scans = []
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        yield scans
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for execution_id in {
        execution.executionId() for execution in list_executions()
    } - previous_ids:
        nodes = status_store.planGraph(execution_id).allNodes()
        for node in map(nodes.apply, range(nodes.size())):
            if scan_match := re.match(
                rf"FileScan \w+ \[(.*?)\].*Location: [^]]*{folder}\]", node.desc()
            ):
                scans.append(set(re.findall(r"(\w+)#", scan_match[1])))


def write_file(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def write_csv_file(path, schema, records):
    rows = [
        ",".join("" if value is None else str(value) for value in record)
        for record in records
    ]
    return write_file(path, ",".join(schema.names), *rows)


def read_csv_lines(folder):
    """Return the lines of all CSV part files in `folder`, in file name order."""
    return [
        line
        for part_file in sorted(folder.glob("*.csv"))
        for line in part_file.read_text().splitlines()
    ]


@contextmanager
def stopped_after(owner, name, calls=1):
    """Simulate a crash once the patched function has returned `calls` times, and assert the block is interrupted."""
    original, results = getattr(owner, name), []

    def call_and_interrupt(*args, **kwargs):
        results.append(original(*args, **kwargs))
        if len(results) >= calls:
            raise InterruptedError
        return results[-1]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, name, call_and_interrupt)
        yield


def corrupt_files(paths):
    """Overwrite the files with null bytes so that reads fail, and return a function that restores them."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))

    def restore_files():
        for path, content in original_contents.items():
            assert not any(path.read_bytes())
            path.write_bytes(content)

    return restore_files
