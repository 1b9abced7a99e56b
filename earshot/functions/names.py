"""Quoting for externally supplied column names, which may contain dots or backticks."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col("`" + name.replace("`", "``") + "`")
