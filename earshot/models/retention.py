"""Predict which listeners will be active in the coming week."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import total
from earshot.operators.night import daily_activity
from earshot.plans.workspace import materialize, materialize_measured

HORIZON_DAYS = 7

# Aggregates over a user's previous active days, with ``age`` in days. Each is capped at about four weeks or decays
# exponentially, so the features stay comparable however much history the log holds.
_FEATURES = (
    "ln(least(min(age), 35))",
    "least(min(age), 35)",
    "ln(least(max(age), 28))",
    "ln(1 + count_if(age <= 7))",
    "ln(1 + count_if(age <= 14))",
    "ln(1 + count_if(age <= 28))",
    "count_if(age <= 28) / (least(max(age), 28) + 7)",
    "ln(1 + sum(play_count * exp(-age / 10)))",
)


def _build_user_snapshot(activity: DataFrame, snapshot_date: date) -> DataFrame:
    """Build features for users seen before ``snapshot_date``, and flag those who played in the week starting on it."""
    days_back = F.datediff(F.lit(snapshot_date), "play_date")
    return (
        activity.withColumns(
            {
                "age": F.when(days_back > 0, days_back),
                "ahead": days_back.between(1 - HORIZON_DAYS, 0),
            }
        )
        .groupBy("user_id")
        .agg(
            F.expr("sum(play_count) FILTER (WHERE age > 0) AS earlier_plays"),
            F.bool_or("ahead").alias("returned"),
            F.expr(f"array({', '.join(_FEATURES)}) AS history"),
        )
        .filter("earlier_plays > 0")
    )


def predict_returns(plays: DataFrame, cutoff: date) -> DataFrame:
    """Predict each user's probability of playing in the week starting at ``cutoff``, alongside the observed outcome.

    Trains a logistic regression on the week before the cutoff, the latest one whose labels are known by then.
    """
    activity = materialize(daily_activity(plays).drop("night_play_count"))
    training_data = _build_user_snapshot(
        activity, cutoff - timedelta(days=HORIZON_DAYS)
    ).selectExpr("history", "double(returned) AS label")
    training_data, metrics = materialize_measured(
        training_data, users=F.count("*"), returners=total("label")
    )
    scoring_data = _build_user_snapshot(activity, cutoff)
    if metrics["returners"] in (0, metrics["users"]):
        smoothed_rate = (metrics["returners"] + 1) / (metrics["users"] + 2)
        return scoring_data.drop("history").withColumn(
            "return_probability", F.lit(smoothed_rate)
        )

    feature_vector = array_to_vector("history")
    regression = GeneralizedLinearRegression(
        family="binomial",
        regParam=1e-3,
        tol=1e-3,
        featuresCol="history",
        predictionCol="return_probability",
    )
    model = regression.fit(training_data.withColumn("history", feature_vector))
    return model.transform(scoring_data.withColumn("history", feature_vector)).drop(
        "history"
    )
