from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support.tables import jan
from wealthloom import STANDARD_COHORTS, Cohort, Period


def test_from_label_splits_on_last_space():
    assert Cohort.from_label("Core Green 100") == Cohort("Core Green", 100)
    assert all(
        Cohort.from_label(cohort.label()) == cohort for cohort in STANDARD_COHORTS
    )


@pytest.mark.parametrize("label", ["note", " 10", "Core ten"])
def test_from_label_rejects_invalid_labels(label):
    with pytest.raises(ValueError, match="does not name a cohort"):
        Cohort.from_label(label)


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="after its end"):
        Period(jan(2), jan(1))


def test_monday_to_monday_rejects_period_without_monday():
    with pytest.raises(ValueError, match="no Monday"):
        Period(jan(2), jan(7)).monday_to_monday()


@given(st.dates(date(1900, 1, 1), date(2100, 1, 1)), st.integers(7, 60))
def test_monday_to_monday_keeps_every_monday(start, length):
    days = [start + timedelta(days=offset) for offset in range(length)]
    mondays = [day for day in days if day.weekday() == 0]
    assert Period(days[0], days[-1]).monday_to_monday() == Period(
        mondays[0], mondays[-1]
    )
