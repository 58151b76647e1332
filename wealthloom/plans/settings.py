"""Reporting dates and manually maintained label lists for the standard reports."""

from datetime import date, datetime

from wealthloom.domain import Period

REPORT_YEAR = 2023
YEAR = Period.year(REPORT_YEAR)

COMPOSITE_CUTOFF = date(2022, 7, 1)
COMPOSITE_PERIOD = Period(date(2022, 7, 1), date(2023, 12, 31))
DAILY_ROSTER_PERIOD = Period(date(2022, 7, 1), date(2023, 10, 31))
RELEASE_DATE = date(2024, 1, 1)

TOPUP_REPORT_DATE = date(2023, 2, 13)
TOPUP_FORECAST_PERIOD = Period(date(2023, 10, 1), date(2023, 12, 31))

ALLOCATION_LOAD_DAY = date(2023, 10, 9)
ALLOCATION_CLUSTER_DAY = date(2023, 9, 30)
RETURNS_PUBLISHED_AT = datetime(2023, 10, 1)

WATCH_LABELS = tuple(f"w{number:02d}" for number in range(1, 12))
SHOWCASE_LABELS = ("cautious", "balanced", "growth", "bold", "retired")
PREVIEW_ROWS = 1_000
