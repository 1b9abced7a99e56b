"""Conform saved results with schema drift or malformed values to their expected schemas."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import share, to_bigint_or_zero

log = logging.getLogger(__name__)

# Known names for the night play count column, in order of preference.
NIGHT_COUNT_NAMES = ("night_play_count", "night_count", "night_plays", "count")

# Fallback keywords that identify the score, user or play count column when the expected name is missing.
SCORE_WORDS = ("loyal", "score")
USER_WORDS = ("user",)
PLAY_COUNT_WORDS = ("play", "count")


class UnusableResultError(ValueError):
    """Raised when a required column cannot be resolved in a saved result."""


class _ColumnResolver:
    """Resolves columns by position, because Spark's name resolution ignores case and treats dots as field access."""

    def __init__(self, saved: DataFrame) -> None:
        self.names = saved.columns
        self.table = saved.toDF(
            *[f"column_{position}" for position in range(len(self.names))]
        )
        self._unclaimed = dict(zip(self.table.columns, self.names))

    def claim(
        self, names: Sequence[str], keywords: Sequence[str] = ()
    ) -> Column | None:
        """Return the first exact match for ``names``, else the first column containing a keyword (case-insensitive).

        Each column can be matched only once. Returns ``None`` if nothing matches.
        """
        exact_matches = [
            column
            for candidate in names
            for column, name in self._unclaimed.items()
            if name == candidate
        ]
        partial_matches = [
            column
            for column, name in self._unclaimed.items()
            if any(keyword in name.lower() for keyword in keywords)
        ]
        if not exact_matches and not partial_matches:
            return None
        matched_col = (exact_matches or partial_matches)[0]
        if (source_name := self._unclaimed.pop(matched_col)) != names[0]:
            log.info("taking column %r as %s", source_name, names[0])
        return F.col(matched_col)

    def require(self, name: str, keywords: Sequence[str] = ()) -> Column:
        column = self.claim([name], keywords)
        if column is None:
            raise UnusableResultError(f"no {name} among the columns {self.names}")
        return column


def conform_night(saved: DataFrame) -> DataFrame:
    """A night result as ``user_id, night_play_count, night_play_proportion``.

    Fractional counts are truncated; junk or no count gives 0. A missing share is derived from the repaired count and
    ``total_play_count``, and is 0 without a total.
    """
    resolver = _ColumnResolver(saved)
    user_id = resolver.require("user_id")
    night_count, total_count, proportion = map(
        resolver.claim,
        (NIGHT_COUNT_NAMES, ["total_play_count"], ["night_play_proportion"]),
    )
    night_count = to_bigint_or_zero(F.lit(0) if night_count is None else night_count)
    if proportion is None:
        proportion = (
            F.lit(0.0)
            if total_count is None
            else share(night_count, total_count.try_cast("double"))
        )
    return resolver.table.select(
        user_id.alias("user_id"),
        night_count.alias("night_play_count"),
        proportion.try_cast("double").alias("night_play_proportion"),
    )


def conform_loyalty(saved: DataFrame) -> DataFrame:
    """A loyalty result as ``user_id, loyalty_score``."""
    resolver = _ColumnResolver(saved)
    return resolver.table.select(
        resolver.require("user_id").alias("user_id"),
        resolver.require("loyalty_score", SCORE_WORDS)
        .try_cast("double")
        .alias("loyalty_score"),
    )


def conform_favorites(saved: DataFrame) -> DataFrame:
    """A favorites result as ``user_id, genre, plays``."""
    resolver = _ColumnResolver(saved)
    return resolver.table.select(
        resolver.require("user_id", USER_WORDS).alias("user_id"),
        resolver.require("genre").alias("genre"),
        to_bigint_or_zero(resolver.require("plays", PLAY_COUNT_WORDS)).alias("plays"),
    )


def conform_variants(
    variants: Mapping[str, DataFrame], conform_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Conform and union the variants of a result, adding a ``variant`` column. Log and skip unusable ones."""
    conformed = []
    for name, saved in variants.items():
        try:
            conformed.append(
                conform_fn(saved).select(F.lit(name).alias("variant"), "*")
            )
        except UnusableResultError as exc:
            log.warning("result %r is unusable: %s", name, exc)
    if not conformed:
        raise UnusableResultError(f"none of the results {list(variants)} is usable")
    return reduce(DataFrame.unionByName, conformed)
