"""Value objects used as report parameters: cohorts and reporting periods."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

COHORT_KEY = ("strategy", "risk_level")
PORTFOLIO_DAY_KEY = ("portfolio_id", "dt")


class Cohort(NamedTuple):
    """A group of portfolios with the same strategy and risk level."""

    strategy: str
    risk_level: int

    @classmethod
    def from_label(cls, label: str) -> "Cohort":
        """Parse a ``<strategy> <risk>`` label, splitting on the last space."""
        strategy, _, risk_level = label.rpartition(" ")
        if not (strategy and risk_level.isdecimal()):
            raise ValueError(f"{label!r} does not name a cohort")
        return cls(strategy, int(risk_level))

    def label(self, separator: str = " ") -> str:
        """Return the label used in report headers, such as ``Core Green 10``."""
        return f"{self.strategy}{separator}{self.risk_level}"

    def column_name(self) -> str:
        """Return a column name that needs no quoting in SQL, such as ``core_green_10``."""
        return self.label().lower().replace(" ", "_")


STANDARD_COHORTS = tuple(
    Cohort(strategy, risk_level)
    for strategy in ("Core", "Core Green", "Active")
    for risk_level in range(10, 101, 10)
)


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def year(cls, year: int) -> "Period":
        """Return the period covering a calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @property
    def day_count(self) -> int:
        """The number of days in the period."""
        return (self.end - self.start).days + 1

    def monday_to_monday(self) -> "Period":
        """Return the period trimmed to its first and last Mondays."""
        first_monday = self.start + timedelta(days=-self.start.weekday() % 7)
        if first_monday > self.end:
            raise ValueError(f"there is no Monday from {self.start} through {self.end}")
        return Period(first_monday, self.end - timedelta(days=self.end.weekday()))
