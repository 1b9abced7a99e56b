"""Optional cleaning steps for the play log and song catalogue. The analyses do not apply them automatically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.times import parse_time
from earshot.plans.skew import lookup_join
from earshot.plans.workspace import materialize

_DATE = r"(\d{4}-\d\d-\d\d)"
_TIME = r"(\d\d:\d\d:\d\d)"

# Known malformed timestamp formats as (regex, replacement). The replacement is None if the time is unrecoverable.
TIME_DEFECTS = {
    "impossible": (f"{_DATE} {_TIME}", None),
    "padded": (f" *{_DATE} {_TIME} *", "$1 $2"),
    "fraction": (rf"{_DATE} {_TIME}\.\d+", "$1 $2"),
    "iso_8601": (rf"{_DATE}T{_TIME}(?:\.\d+)?Z?", "$1 $2"),
    "month_first": (rf"(\d\d)/(\d\d)/(\d{{4}}) {_TIME}", "$3-$1-$2 $4"),
    "no_seconds": (rf"{_DATE} (\d\d:\d\d)", "$1 $2:00"),
    "date_only": (_DATE, None),
}


def recover_timestamps(plays: DataFrame) -> DataFrame:
    """Add each play's timestamp ``defect`` (null if valid) and a parsed ``ts``, repaired where possible.

    The analyses use the ``ts`` column when it is present. All timestamps are assumed to be in the same time zone.
    """
    raw_ts = F.col("timestamp")
    defect = F.when(F.isnotnull("ts"), None).when(
        raw_ts.isNull() | (raw_ts == ""), "missing"
    )
    rewritten = F.when(F.isnull("defect"), None)
    for name, (pattern, replacement) in TIME_DEFECTS.items():
        defect = defect.when(raw_ts.rlike(rf"\A{pattern}\z"), name)
        if replacement:
            rewritten = rewritten.when(
                F.col("defect") == name, F.regexp_replace(raw_ts, pattern, replacement)
            )
    return (
        plays.withColumn("ts", parse_time("timestamp"))
        .withColumn("defect", defect.otherwise("unreadable"))
        .withColumn("rewritten", rewritten)
        .select(
            *plays.drop("ts").columns,
            "defect",
            F.coalesce("ts", parse_time("rewritten")).alias("ts"),
        )
    )


def find_spelling_variants(
    songs: DataFrame, attributes: tuple[str, ...] = ("artist", "genre", "mood")
) -> DataFrame:
    """Find spellings that differ from the canonical spelling only in case, padding or Unicode form.

    Each variant is returned with its ``song_rows`` count and the canonical ``usual_spelling``, which is the most
    frequent one. Ties go to the spelling that sorts first.
    """
    spelling_counts = materialize(
        songs.unpivot([], list(attributes), "attribute", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("attribute", "spelling")
        .agg(F.count("*").alias("song_rows"))
    ).withColumn("name", F.collate(F.trim("spelling"), "UNICODE_CI"))
    canonical_spellings = spelling_counts.groupBy("attribute", "name").agg(
        F.expr("min_by(spelling, struct(-song_rows, spelling)) AS usual_spelling")
    )
    return (
        spelling_counts.join(canonical_spellings, ["attribute", "name"])
        .filter("spelling != usual_spelling")
        .select("attribute", "spelling", "usual_spelling", "song_rows")
    )


def normalize_spellings(songs: DataFrame, attribute: str) -> DataFrame:
    """Replace each spelling variant of ``attribute`` in the catalogue with its canonical spelling."""
    variants = find_spelling_variants(songs, (attribute,)).select(
        F.col("spelling").alias(attribute), "usual_spelling"
    )
    joined = lookup_join(songs, materialize(variants), attribute)
    return joined.withColumn(attribute, F.coalesce("usual_spelling", attribute)).select(
        *songs.columns
    )
