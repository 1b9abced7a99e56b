"""Small test tables covering edge cases and data quality issues. All IDs, text and corrupt lines are synthetic."""

import random
from datetime import datetime, timedelta

INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024-02-30 01:00:00",
    "2023-02-29 01:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 01:00:60",
    "2024-03-01T01:00:00",
    "2024-03-01 01:00:00.5",
    "2024-03-01 01:00:00Z",
    "2024-03-01 01:00:00\n",
    " 2024-03-01 01:00:00",
    "2024-3-1 1:00:00",
    "2024-03-01 01:00",
    "2024-03-01",
    "03/10/2024 02:30:00",
    "13/01/2024 01:00:00",
    "0000-01-01 01:00:00",
    "２０２４-03-01 01:00:00",
]
BOUNDARY_TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "2024-02-29 04:59:59",
    "2024-02-29 05:00:00",
    "2024-03-31 23:59:59",
    "2024-04-01 00:00:00",
    "1970-01-01 00:00:00",
    "1969-12-31 23:45:00",
    "1582-10-10 03:00:00",
    "9000-12-31 03:00:00",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    'say "hi"',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    " pad ",
    "é",
    "é",
    "🎵",
]
GENRES = ["Pop", "Rock", "Jazz", "pop", "Rock ", "", None, "ｚ", "🎵"]
DURATIONS = [None, 0, -1, 29, 30, 31, 180, 200, 240, 3600, 90_000, 2**31 - 1, -(2**31)]

_START = datetime(2024, 3, 4)
_USERS = [None, "", "U1", " u1", "two\nlines", *[f"u{i}" for i in range(40)]]
_SONGS = [None, "", "S1", "unlisted", *[f"s{i}" for i in range(30)]]
_ERASED_USERS = [None, "u0", "U1", "never timed", "nobody"]
_HEADER = "user_id,song_id,timestamp,duration_sec"


def _generate_plays(rng, num_sessions):
    """Generate sessions with gaps around 30 minutes. One user and one song each have about a third of the plays."""
    plays = []
    for _ in range(num_sessions):
        user_id = "u0" if rng.random() < 1 / 3 else rng.choice(_USERS)
        played_at = _START + timedelta(minutes=rng.randrange(35 * 24 * 60))
        for _ in range(rng.randint(1, 8)):
            played_at += timedelta(
                seconds=rng.choice([0, 1, 200, 299, 300, 1799, 1800, 1801])
            )
            song_id = "s0" if rng.random() < 1 / 3 else rng.choice(_SONGS)
            timestamp = (
                rng.choice(INVALID_TIMESTAMPS + BOUNDARY_TIMESTAMPS)
                if rng.random() < 0.1
                else str(played_at)
            )
            plays += [
                (user_id, song_id, timestamp, rng.choice(DURATIONS))
            ] * rng.choice([1, 1, 1, 2])
    plays += [("loyal", "s29", "2024-03-05 12:00:00", 10)] * 3
    return [*plays, ("never timed", "only once", None, None), (None,) * 4]


def _generate_attributes(rng):
    artist = rng.choice([None, "", "Ann", "ann", "Bo", "Cy", "Di"])
    return (
        rng.choice(EDGE_CASE_TEXTS),
        artist,
        rng.choice(GENRES),
        rng.choice(["Calm", "Sad", None]),
    )


def _generate_songs(rng):
    songs = [
        (song_id, *_generate_attributes(rng))
        for song_id in _SONGS
        if song_id != "unlisted"
    ]
    conflicting_songs = [
        (song_id, *_generate_attributes(rng)) for song_id in (None, "s0", "s3", "s3")
    ]
    return (
        songs
        + conflicting_songs
        + songs[4:7]
        + [("unplayed", "x" * 5000, "Ann", "Pop", None), (None,) * 5]
    )


def _generate_feed(rng):
    events = []
    for i, play in enumerate(_generate_plays(rng, 150)):
        received_at = _START + timedelta(
            seconds=rng.randrange(40 * 86400), microseconds=rng.randrange(10**6)
        )
        events += [(3 * i, received_at, *play)] * rng.choice([1, 1, 1, 3])
    played_at = datetime(2024, 3, 9, 12)
    for i, delay in enumerate([-0.000001, 0, 86400.999999, 86401], 1):
        events.append(
            (-i, played_at + timedelta(seconds=delay), "u1", "s1", str(played_at), 1)
        )
    rng.shuffle(events)
    return events


def _generate_updates(rng):
    """Generate out-of-order song updates, some sharing a timestamp with each other or with a play."""
    timestamps = [
        _START + timedelta(hours=7 * step, microseconds=step % 2) for step in range(40)
    ]
    timestamps += [datetime.fromisoformat(text) for text in BOUNDARY_TIMESTAMPS[:6]]
    updates = []
    for i in range(150):
        song_id = rng.choice(["s0"] * 8 + ["", "unlisted", "brand new", *_SONGS[5:16]])
        update = (
            i**2,
            rng.choice(timestamps),
            song_id,
            rng.random() < 0.2,
            *_generate_attributes(rng),
        )
        updates += [update] * rng.choice([1, 1, 2])
    return updates


def _generate_log_lines():
    valid_line = "u1,s1,2024-03-10 02:30:00,100"
    durations = [
        "",
        "-0.9",
        "12.75",
        "3:25",
        "1e3",
        "+5",
        "5.",
        " 5",
        "2147483647.9",
        "2147483648",
        "0" * 30 + "7",
    ]
    files = {
        "loose.txt": [_HEADER, valid_line],
        "a": [_HEADER, valid_line],
        "a/one.csv": [
            "",
            _HEADER,
            valid_line,
            "",
            valid_line,
            _HEADER,
            "u2,s2",
            ",s2,,",
            'u2,"",,',
            " ",
        ],
        "a/reordered.csv": [
            '"song_id",extra,user_id,user_id,timestamp',
            's1,"x,""y""", u1 ,u2,2024-03-01 00:00:00',
        ],
        "a/wide.csv": [_HEADER, valid_line, valid_line + ",more", '"cut'],
        "a/quotes.csv": [
            _HEADER,
            'u"1,s1,,',
            '"u1"x,s1,,',
            ' "u1",s1,,',
            '"""",",",2024-03-01 00:00:00,"7"',
        ],
        "a/bad_header.csv": ['user_id,"song_id', valid_line],
        "a/blank.csv": ["", ""],
        "a/header_only.csv": [_HEADER + ","],
        "a/upper.CSV": [_HEADER, valid_line],
        "a/old/part-0.csv": [_HEADER, valid_line],
        "b/x/part-0.csv": [
            _HEADER,
            *[f"u1,s1,1970-01-01 00:00:00,{value}" for value in durations],
        ],
        "b/x/y/part-1.csv": [
            _HEADER,
            *[
                f"u1,s1,{text},1"
                for text in INVALID_TIMESTAMPS
                if text and "\n" not in text
            ],
        ],
        "b/x/draft.csv": ["User_ID,song_id", "u1,s1"],
        "c/notes.txt": ["done"],
        "c/notes_again.txt": ["done"],
        "d/types.csv": [
            "i,l,d,huge,t,s,none",
            f"-1,2147483648,1,{10**20},2024-03-10 02:30:00,1,",
            '"2",1,0.5,1,,x,""',
        ],
        "d/long.csv": [_HEADER, '"' + 'ab""' * 20_000 + '",s1,2024-03-01 00:00:00,1'],
    }
    return [
        (path, 2 * index + 1, text)
        for path, lines in files.items()
        for index, text in enumerate(lines)
    ][::-1]


def tables(seed=1):
    rng = random.Random(seed)
    return {
        "plays": _generate_plays(rng, 400),
        "songs": _generate_songs(rng),
        "play_feed": _generate_feed(rng),
        "song_updates": _generate_updates(rng),
        "log_lines": _generate_log_lines(),
        "erasure_requests": [
            (i, _START, user_id) for i, user_id in enumerate(_ERASED_USERS)
        ]
        * 2,
    }
