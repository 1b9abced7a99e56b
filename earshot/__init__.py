"""PySpark listening analytics for a play log and a song catalogue."""

__version__ = "0.1.0"
