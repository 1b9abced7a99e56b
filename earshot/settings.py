"""Business rules shared across analyses, with their defaults."""

from dataclasses import dataclass

from pyspark.sql import Column

SESSION_GAP_SECONDS = 1800


@dataclass(frozen=True)
class NightHours:
    """Inclusive range of hours that count as night: 0 to 4 covers 00:00:00 to 04:59:59."""

    first: int = 0
    last: int = 4

    def __post_init__(self) -> None:
        if not 0 <= self.first <= self.last <= 23:
            raise ValueError(
                f"night hours must satisfy 0 <= first <= last <= 23, got {self.first} to {self.last}"
            )

    @property
    def length(self) -> int:
        return self.last - self.first + 1

    def contain(self, hour: Column) -> Column:
        return hour.between(self.first, self.last)


NIGHT = NightHours()


@dataclass(frozen=True)
class SegmentRules:
    """Thresholds for classifying a listener as loyal (strictly above) or a night owl (at or above a minimum)."""

    night: NightHours = NIGHT
    min_night_plays: int = 10
    min_night_share: float = 0.2
    loyalty_threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.min_night_plays < 1:
            raise ValueError(
                f"min_night_plays must be at least 1, got {self.min_night_plays}"
            )
        if not (0 <= self.min_night_share <= 1 and 0 <= self.loyalty_threshold <= 1):
            raise ValueError(
                "min_night_share and loyalty_threshold are shares, from 0 to 1"
            )


RULES = SegmentRules()
