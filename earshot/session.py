"""Spark session setup for the CLI. The rest of the library works with any session it is given."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column expression often takes longer than a small job itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``overrides`` applied on top of ``DEFAULT_SPARK_CONF``."""
    conf = SparkConf().setAll(list({**DEFAULT_SPARK_CONF, **(overrides or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
