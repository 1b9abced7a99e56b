"""Song recommendations: the most popular unplayed songs in the song groups that a user listens to.

Songs are clustered into groups by the transitions between them. The model samples one of a user's groups in proportion
to their interest in it, or jumps to the whole catalogue with a fixed probability, and then samples a song in proportion
to its listener count. A song's score is its selection probability. All plays and transitions are used, and the result
is the exact top N without a user-song cross join: only the top unplayed songs in each group can be candidates.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import total
from earshot.operators.prepare import timed_plays, drop_null_rows
from earshot.operators.sessions import count_song_transitions
from earshot.operators.song_graph import neighbours_by_song
from earshot.plans.ordered import top_n_per_group, with_running_total
from earshot.plans.skew import (
    ROWS_PER_TASK,
    SALT_COLUMN,
    SaltedLayout,
    laid_out,
    lookup_join,
)
from earshot.plans.workspace import (
    materialize,
    materialize_measured,
    materialize_step,
    release,
)

# Sentinel ID of the catalogue-wide chart. Group chart IDs are non-negative.
_OVERALL_CHART_ID = -1
# An upper bound, reached only if every song that a user has played is in a different group.
_CANDIDATES_PER_TASK = 4 * ROWS_PER_TASK

_ScoreFn = Callable[[Column], Column]


def detect_song_groups(transitions: DataFrame, iterations: int = 3) -> DataFrame:
    """Assign a ``group_id`` to each song in ``transitions`` using label propagation.

    Each song starts in its own group and repeatedly joins the group that it shares the most transitions with. A
    self-loop weighted like its strongest edge votes for its current group, which stops pairs of songs from oscillating.
    """
    with neighbours_by_song(transitions) as edges:
        strongest_edge = F.max(
            F.struct("move_count", _initial_group_id("neighbour"))
        ).alias("link")
        self_loops = materialize(
            edges.rows.groupBy("song_id")
            .agg(strongest_edge)
            .select("song_id", "link.*")
        )
        # In the first iteration all groups are singletons, so only the strongest neighbour can tie with the self-loop.
        first_label = (
            F.greatest("group_id", _initial_group_id())
            if iterations > 0
            else _initial_group_id()
        )
        groups = materialize(
            self_loops.select("song_id", first_label.alias("group_id"))
        )
        for _ in range(iterations - 1):
            neighbour_votes = edges.join(groups).selectExpr(
                "neighbour AS song_id", "group_id", "move_count"
            )
            self_votes = groups.join(self_loops.drop("group_id"), "song_id")
            votes = (
                neighbour_votes.unionByName(self_votes)
                .groupBy("song_id", "group_id")
                .agg(F.sum("move_count").alias("votes"))
            )
            top_label = F.expr("max(struct(votes, group_id)).group_id AS group_id")
            previous_groups, groups = groups, materialize(
                votes.groupBy("song_id").agg(top_label)
            )
            release(previous_groups)
    release(self_loops)
    return groups


def _initial_group_id(song_col: str = "song_id") -> Column:
    return F.shiftrightunsigned(F.xxhash64(song_col), 1).alias("group_id")


def _paginate_charts(songs: DataFrame, page_size: int) -> DataFrame:
    """Assign each song a ``page`` by listener count in its group's ``chart`` and the overall one. Break ties by hash."""
    entries = songs.selectExpr(
        "song_id",
        "listeners",
        f"explode(array(group_id, {_OVERALL_CHART_ID})) AS chart",
    )
    sort_key = F.expr("pmod(hash(song_id), 256) - 256 * listeners")
    ranked = with_running_total(
        entries, ["chart"], sort_key, ["song_id"], F.lit(1), in_blocks=True
    )
    return ranked.selectExpr(
        "song_id", "listeners", "chart", f"(running_total - 1) DIV {page_size} AS page"
    )


def _song_chart_positions(pages: DataFrame) -> DataFrame:
    """Return one row per song with its group, its group chart page and its overall chart page."""
    return pages.groupBy("song_id").agg(
        F.max("chart").alias("group_id"),
        F.expr(f"max(if(chart = {_OVERALL_CHART_ID}, NULL, page)) AS group_page"),
        F.expr(f"max(if(chart = {_OVERALL_CHART_ID}, page, NULL)) AS overall_page"),
    )


def _preference_aggregates(page_col: str) -> list[Column]:
    """Build aggregates over played songs: an ``interest`` score, and the IDs on a chart's first page as ``known``."""
    return [
        F.expr("sum(log1p(plays)) AS interest"),
        F.expr(f"collect_list(if({page_col} = 0, song_id, NULL)) AS known"),
    ]


def _user_group_preferences(user_songs: SaltedLayout, users: DataFrame) -> DataFrame:
    """Return the interest ``share`` and ``known`` songs for each of the ``users`` and each group they played from."""
    keys = ["user_id", "all_interest", "group_id"]
    with_total = user_songs.join(
        users.selectExpr("user_id", "interest AS all_interest")
    )
    per_salt = (
        with_total.groupBy(*keys, SALT_COLUMN)
        .agg(*_preference_aggregates("group_page"))
        .drop(SALT_COLUMN)
    )
    merge_aggs = [
        F.sum("interest").alias("interest"),
        F.flatten(F.collect_list("known")).alias("known"),
    ]
    return (
        per_salt.filter(user_songs.slices == 1)
        .unionByName(
            per_salt.filter(user_songs.slices > 1).groupBy(*keys).agg(*merge_aggs)
        )
        .selectExpr(
            "user_id", "group_id AS chart", "interest / all_interest AS share", "known"
        )
    )


def _later_page_candidates(
    user_songs: SaltedLayout, pages: DataFrame, n: int
) -> DataFrame:
    """Return the candidates beyond the first page needed to cover a user's top ``n`` unplayed songs in each chart.

    Pages hold ``2 * n`` songs. If a user has played more than half of a page, the next page is included.
    """
    stack_expr = f"stack(2, group_id, group_page, {_OVERALL_CHART_ID}L, overall_page) AS (chart, page)"
    counts = (
        user_songs.rows.selectExpr("user_id", SALT_COLUMN, stack_expr)
        .groupBy("user_id", SALT_COLUMN, "chart", "page")
        .count()
    )
    required_pages = materialize(
        # Counts are already final for a user with one salt bucket, so filter out the small ones before the shuffle.
        counts.filter((F.col("count") > n) | (user_songs.slices > 1))
        .groupBy("user_id", "chart", "page")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > n)
        .selectExpr("user_id", "chart", "page + 1 AS page")
    )
    candidates = lookup_join(
        required_pages, pages.drop("listeners"), ["chart", "page"], "inner"
    ).select("user_id", "song_id")
    return candidates.subtract(
        user_songs.join(required_pages.select("user_id").distinct()).select(
            "user_id", "song_id"
        )
    )


def _first_page_candidates(
    user_songs: SaltedLayout,
    users: DataFrame,
    charts: DataFrame,
    score_fn: _ScoreFn,
    n: int,
) -> DataFrame:
    """Return the top ``n`` unplayed songs on the first page of each of a user's charts."""
    preferences = _user_group_preferences(user_songs, users)
    played_charts = user_songs.rows.selectExpr("group_id AS chart")
    group_charts = lookup_join(
        preferences,
        charts,
        "chart",
        "inner",
        skewed_like=played_charts,
        rows_per_task=_CANDIDATES_PER_TASK // max(n, 1),
    )
    # The overall chart has an interest share of 0 because it is reached only by a random jump.
    overall_chart = F.broadcast(charts.filter(F.col("chart") == _OVERALL_CHART_ID))
    user_charts = group_charts.unionByName(
        users.selectExpr("user_id", "0D AS share", "known").crossJoin(overall_chart)
    )
    unplayed = F.filter(
        "first_page", lambda song: ~F.array_contains("known", song.song_id)
    )
    scored = F.transform(
        unplayed,
        lambda song: F.struct(
            (-score_fn(song.listeners)).alias("cost"), song.song_id.alias("id")
        ),
    )
    top_songs = user_charts.select(
        "user_id", F.inline(F.slice(F.sort_array(scored), 1, n))
    )
    return top_songs.selectExpr("user_id", "id AS song_id", "-cost AS score")


def _top_unplayed_songs(
    user_songs: SaltedLayout,
    songs: DataFrame,
    pages: DataFrame,
    score_fn: _ScoreFn,
    n: int,
) -> DataFrame:
    """Return each user's top ``n`` songs from their first-page and later-page candidates."""
    first_page = F.expr(
        "collect_list(if(page = 0, struct(song_id, listeners), NULL)) AS first_page"
    )
    charts = materialize(
        pages.groupBy("chart").agg(F.sum("listeners").alias("audience"), first_page)
    )
    users = materialize(
        user_songs.rows.groupBy("user_id").agg(*_preference_aggregates("overall_page"))
    )
    unplayed = materialize(_later_page_candidates(user_songs, pages, n))
    later_candidates = materialize(
        lookup_join(
            unplayed, songs.withColumnRenamed("group_id", "chart"), "song_id", "inner"
        )
    )
    candidates = (
        lookup_join(later_candidates, charts.drop("first_page"), "chart", "inner")
        .join(
            _user_group_preferences(
                user_songs, users.join(later_candidates, "user_id", "left_semi")
            ),
            ["user_id", "chart"],
            "left",
        )
        .select("user_id", "song_id", score_fn(F.col("listeners")).alias("score"))
        .unionByName(_first_page_candidates(user_songs, users, charts, score_fn, n))
    )
    # A song appears at most twice per user. Its overall first-page score omits the group term, so keep the higher one.
    order = [F.desc("score"), "song_id"]
    top_candidates = top_n_per_group(candidates, ["user_id"], order, 2 * n)
    deduplicated = top_candidates.groupBy("user_id", "song_id").agg(
        F.max("score").alias("score")
    )
    return top_n_per_group(deduplicated, ["user_id"], order, n).select(
        "user_id", "place", "song_id", "score"
    )


def _selection_probability(listeners: Column, jump_chance: float, pairs: int) -> Column:
    """Compute a song's selection probability from the ``share`` and ``audience`` of its chart."""
    group_weight = F.zeroifnull(F.col("share") / F.col("audience"))
    per_listener = (1 - jump_chance) * group_weight + jump_chance / max(pairs, 1)
    # Round to single precision so that floating-point summation order doesn't decide ties.
    return (per_listener * listeners).cast("float").cast("double")


def recommend_songs(
    plays: DataFrame, n: int = 10, jump_chance: float = 0.25
) -> DataFrame:
    """Return each user's top ``n`` unplayed songs as ``place, song_id, score``, using plays with valid timestamps."""
    play_log = drop_null_rows(plays, "user_id", "song_id")
    plays = timed_plays(plays, "user_id", "song_id")
    groups = detect_song_groups(count_song_transitions(plays))
    # User-song pairs are shuffled twice, by song and then by user. All other inputs are joined to that partitioning.
    with laid_out(
        plays, "song_id", "user_id", F.count("*").alias("plays"), skewed_like=play_log
    ) as by_song:
        listener_counts = (
            by_song.rows.groupBy("song_id")
            .agg(F.count("*").alias("listeners"))
            .join(groups, "song_id", "left")
        )
        songs, metrics = materialize_measured(
            listener_counts.withColumn(
                "group_id", F.coalesce("group_id", _initial_group_id())
            ),
            pairs=total("listeners"),
        )
        pages = materialize(_paginate_charts(songs, 2 * n))
        score_fn = partial(
            _selection_probability, jump_chance=jump_chance, pairs=metrics["pairs"]
        )
        with laid_out(
            by_song.join(_song_chart_positions(pages)),
            "user_id",
            "song_id",
            skewed_like=by_song.rows,
        ) as user_songs:
            recommendations = materialize_step(
                lambda: _top_unplayed_songs(user_songs, songs, pages, score_fn, n)
            )
    release(groups, songs, pages)
    return recommendations
