"""Path utilities built on the Hadoop FileSystem API, so that they work on any storage Spark can read."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def require(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` listing the missing paths, if there are any."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"missing input: {', '.join(missing)}")


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_files(spark: SparkSession, *paths: str, names: str = "*") -> DataFrame:
    """Recursively list ``path, length, modificationTime`` of files matching the ``names`` glob without reading them."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=names
    )
    return reader.load(list(paths)).drop("content")


def version(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes whenever a file under these paths is added, removed or rewritten."""
    return (
        list_files(spark, *paths)
        .selectExpr("hex(zeroifnull(bit_xor(xxhash64(*))))")
        .first()[0]
    )


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of segments in the absolute path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def path_prefix_pattern(num_segments: int) -> str:
    """Build a regex matching a fully qualified path's scheme, host and first ``num_segments`` segments."""
    return rf"\A[^:/]+:(?://[^/]*)?/(?:[^/]+/){{{num_segments}}}"


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent folders, unless the file already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)
