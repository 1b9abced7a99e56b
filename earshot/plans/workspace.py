"""Intermediate tables in the cluster's shared folder.

A result that several steps read, or that ends one iteration of a loop, is written to Parquet under
``spark.checkpoint.dir``. This truncates its lineage, survives executor loss, and gives the optimizer accurate size
statistics, which a plain checkpoint does not.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from earshot.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MOST_ACTIONS_AT_ONCE = 32
_FRUGAL_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_step_scratch_tables: ContextVar[list[DataFrame]] = ContextVar("made_in_step")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="earshot-"))
    return context.getCheckpointDir()


def new_shared_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/earshot/{name}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return the path for a named result under ``output_dir``, which defaults to a new path in the shared folder."""
    return f"{output_dir or new_shared_path(spark, 'output')}/{name}"


def save_parquet(table: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the table and return the stored copy."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly write a table to its own scratch folder, which is deleted on ``release`` or application exit."""
    path = new_shared_path(table.sparkSession, "scratch")
    materialized = save_parquet(table, path)
    fs, hadoop_path = files.resolve_hadoop_path(table.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    _scratch_folders[materialized] = path
    _step_scratch_tables.get([]).append(materialized)
    return materialized


def release(*tables: DataFrame) -> None:
    """Delete the scratch folders that ``materialize`` created for these tables. Other tables are ignored."""
    for table in tables:
        if path := _scratch_folders.pop(table, None):
            fs, hadoop_path = files.resolve_hadoop_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize_step(step: Callable[[], DataFrame]) -> DataFrame:
    """Run a step, ``materialize`` its result, and release the intermediate scratch tables it created."""
    token = _step_scratch_tables.set(scratch_tables := [])
    try:
        result = step()
    finally:
        _step_scratch_tables.reset(token)
    materialized = materialize(result)
    release(*scratch_tables)
    return materialized


@contextmanager
def frugal_scratch(spark: SparkSession) -> Iterator[None]:
    """Temporarily compress Parquet with zstd and delete each table's shuffle files as soon as it is written.

    The peak disk usage of a multi-step job is then that of its largest step rather than the sum of all steps.
    """
    previous_conf = {key: spark.conf.get(key) for key in _FRUGAL_SETTINGS}
    try:
        for key, value in _FRUGAL_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)


def materialize_measured(
    table: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a table and return it with whole-table aggregates observed during the same pass."""
    observation = Observation()
    materialized = materialize(
        table.observe(
            observation, *[value.alias(name) for name, value in aggregates.items()]
        )
    )
    return materialized, observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=_MOST_ACTIONS_AT_ONCE) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
