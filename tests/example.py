"""A synthetic play log and song catalogue, small enough to compute expected results by hand."""

SONGS = [
    ("s1", "One", "A", "Pop", "Happy"),
    ("s2", "Two", "A", "Rock", "Sad"),
    ("s3", "Three", "B", "Jazz", "Chill"),
]

PLAYS = [
    ("u1", "s1", "2025-03-01 00:00:00", 100),
    ("u1", "s2", "2025-03-01 04:59:59", 200),
    ("u2", "s1", "2025-03-02 03:00:00", 30),
    ("u2", "s1", "2025-03-02 05:00:00", 60),
    ("u2", "s1", "2025-03-02 12:00:00", None),
    ("u2", "s1", "2025-03-02 23:59:59", 110),
    ("u2", "s2", "2025-03-02 12:30:00", 300),
    ("u3", "s9", "2025-03-03 12:00:00", 50),
    ("u4", "s2", "2025-03-04 01:00:00", 40),
    ("u4", "s2", "not-a-time", 60),
    ("u5", "s1", None, 100),
    (None, "s2", "2025-03-05 02:00:00", 100),
]
