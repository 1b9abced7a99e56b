"""Date-based train/test splitting and evaluation metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.times import date_of
from earshot.plans.ordered import with_running_total


def split_by_date(plays: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split timestamped plays into those before ``cutoff`` and those on or after it."""
    return plays.filter(date_of("ts") < cutoff), plays.filter(date_of("ts") >= cutoff)


def root_mean_squared_errors(
    df: DataFrame, label_col: str, *prediction_cols: str
) -> dict[str, float | None]:
    """Return the RMSE of each prediction column. Values are None for empty input."""
    rmse_exprs = [
        F.sqrt(F.avg((F.col(name) - F.col(label_col)) ** 2)).alias(name)
        for name in prediction_cols
    ]
    return df.agg(*rmse_exprs).first().asDict()


def area_under_roc(df: DataFrame, label_col: str, probability_col: str) -> float | None:
    """Compute the exact ROC AUC, counting ties as half. Return None unless both classes are present."""
    counts = df.groupBy(probability_col).agg(
        F.count_if(F.col(label_col)).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    ranked = with_running_total(
        counts,
        [],
        F.floor(F.col(probability_col) * 65536),
        [probability_col],
        F.col("negatives"),
    )
    u_statistic = "sum(positives * (running_total - negatives / 2))"
    return ranked.selectExpr(
        f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives))"
    ).first()[0]
