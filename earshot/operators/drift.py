"""Measure data drift between the incoming feed and the historical play log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.prepare import join_weighted_attributes, play_time
from earshot.plans.axes import build_grid
from earshot.plans.skew import lookup_join
from earshot.plans.workspace import materialize

FEATURES = ("user", "song", "duration", "hour", "genre")


def _sum_by_feature_value(values: DataFrame, weight_expr: str = "1") -> DataFrame:
    sums = [
        F.expr(f"sum({source} * {weight_expr}) AS {source}")
        for source in ("log", "feed")
    ]
    return values.groupBy("feature", "value").agg(*sums)


def _extract_feature_values(plays: DataFrame, is_feed: bool) -> DataFrame:
    columns = (
        F.col("user_id"),
        F.col("song_id"),
        F.col("duration_sec"),
        F.hour(play_time(plays)),
    )
    stack_args = [
        arg
        for name, column in zip(FEATURES, columns)
        for arg in (F.lit(name), column.cast("string"))
    ]
    values = plays.select(
        F.stack(F.lit(len(columns)), *stack_args).alias("feature", "value")
    )
    return values.withColumns(
        {"log": F.lit(int(not is_feed)), "feed": F.lit(int(is_feed))}
    )


def _value_counts(plays: DataFrame, events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count each ``value`` of each ``feature`` in the ``log`` and the ``feed``. Genre counts derive from song counts."""
    counts = materialize(
        _sum_by_feature_value(
            _extract_feature_values(plays, is_feed=False).union(
                _extract_feature_values(events, is_feed=True)
            )
        )
    )
    by_song = counts.filter("feature = 'song'").selectExpr(
        "'genre' AS feature", "value AS song_id", "log", "feed"
    )
    by_genre = join_weighted_attributes(by_song, songs, "genre").withColumnRenamed(
        "genre", "value"
    )
    return counts.union(materialize(_sum_by_feature_value(by_genre, "weight")))


def _js_divergence_term(p_col: str, q_col: str) -> Column:
    return F.expr(
        f"if({p_col} = 0, 0, {p_col} * log2(2 * {p_col} / ({p_col} + {q_col})))"
    )


def compute_feed_drift(
    plays: DataFrame, events: DataFrame, songs: DataFrame
) -> DataFrame:
    """Compute the log and feed null rates and two drift metrics for each of the ``FEATURES``.

    ``unseen_share`` is the fraction of the feed with values absent from the log, and ``js_divergence`` is the
    Jensen-Shannon divergence in bits. Null is treated as its own category. All metrics are null if either input is empty.
    """
    counts = _value_counts(plays, events, songs)
    totals = counts.groupBy("feature").agg(
        F.sum("log").alias("all_log"), F.sum("feed").alias("all_feed")
    )
    shares = lookup_join(
        counts,
        materialize(totals.filter("all_log > 0 AND all_feed > 0")),
        "feature",
        "inner",
    ).selectExpr(
        "feature", "value", "log / all_log AS in_log", "feed / all_feed AS in_feed"
    )
    divergence = (
        F.sum(
            _js_divergence_term("in_log", "in_feed")
            + _js_divergence_term("in_feed", "in_log")
        )
        / 2
    )
    metrics = shares.groupBy("feature").agg(
        F.expr("sum(if(value IS NULL, in_log, 0)) AS log_null_share"),
        F.expr("sum(if(value IS NULL, in_feed, 0)) AS feed_null_share"),
        F.expr("least(sum(if(in_log = 0, in_feed, 0)), 1) AS unseen_share"),
        F.least(F.greatest(divergence, F.lit(0)), F.lit(1)).alias("js_divergence"),
    )
    return build_grid(plays.sparkSession, feature=FEATURES).join(
        metrics, "feature", "left"
    )
