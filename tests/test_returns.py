import math
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.compare import assert_rows
from tests.support.tables import jan, portfolio, series
from wealthloom.operators import returns

# January 5 is a Friday.
HISTORIES = [
    *series(
        "P1",
        "twr",
        {jan(4): 0.1, jan(5): 0.21, jan(6): 0.331, jan(7): 0.331, jan(8): 0.1979},
    ),
    *series("P2", "twr", {jan(4): 0.0, jan(6): 0.05, jan(8): None, jan(9): 0.1}),
    *series("P3", "twr", {jan(5): 0.02, jan(8): -1.0, jan(9): 0.25, jan(10): 0.5}),
]


@pytest.fixture
def cumulative(warehouse_of):
    return warehouse_of(cumulative_returns=HISTORIES * 2)["cumulative_returns"]


def test_compounds_weekends_into_friday_and_drops_invalid_rows_and_successors(
    cumulative,
):
    assert_rows(
        returns.compound_weekend_returns(returns.to_daily_returns(cumulative)),
        [
            ("P1", jan(4), 0.1, 1),
            ("P1", jan(5), 0.21, 3),
            ("P1", jan(8), -0.1, 1),
            ("P2", jan(4), 0.0, 1),
            ("P2", jan(5), 0.05, 1),
            ("P3", jan(5), 0.02, 1),
            ("P3", jan(10), 0.2, 1),
        ],
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.dictionaries(st.integers(0, 40), st.floats(-0.9, 5), min_size=1))
def test_weekday_returns_compound_to_final_cumulative_return(spark, twr_by_offset):
    rows = [
        ("P1", jan(1) + timedelta(days=offset), twr)
        for offset, twr in twr_by_offset.items()
    ]
    history_df = spark.createDataFrame(rows, "portfolio_id string, dt date, twr double")

    weekday_rows = returns.compound_weekend_returns(
        returns.to_daily_returns(history_df)
    ).collect()

    growth = math.prod(1 + row.weekday_return for row in weekday_rows)
    assert growth == pytest.approx(1 + twr_by_offset[max(twr_by_offset)])
    assert all(row.dt.weekday() < 5 for row in weekday_rows)


def test_period_return_requires_values_on_exact_start_and_end_dates(cumulative):
    assert_rows(
        returns.period_return(cumulative, jan(4), jan(8)),
        [("P1", 0.1, 0.1979, 0.089), ("P2", 0.0, None, None), ("P3", None, -1.0, None)],
    )


def test_period_return_is_null_when_starting_from_total_loss(cumulative):
    result = returns.period_return(cumulative, jan(8), jan(9)).filter(
        "portfolio_id = 'P3'"
    )
    assert_rows(result, [("P3", -1.0, 0.25, None)])


@pytest.mark.parametrize("start, end", [(jan(4), None), (None, jan(8))])
def test_period_return_rejects_missing_start_or_end_date(cumulative, start, end):
    with pytest.raises(ValueError, match="both"):
        returns.period_return(cumulative, start, end)


def test_invested_returns_require_nav_above_threshold_and_age_over_one_week(
    warehouse_of,
):
    cases = {
        "P1": (jan(7), 40_000.01),
        "P2": (jan(8), 40_000.01),
        "P3": (jan(7), 40_000),
    }
    tables = warehouse_of(
        portfolios=[
            portfolio(name, created_dt=created) for name, (created, _) in cases.items()
        ],
        cumulative_returns=[series(name, "twr", {jan(15): 0.1})[0] for name in cases],
        navs=[
            series(name, "nav", {jan(15): nav})[0] for name, (_, nav) in cases.items()
        ],
    )
    result = returns.get_invested_returns(
        tables["cumulative_returns"], tables["navs"], tables["portfolios"]
    )
    assert_rows(result.select("portfolio_id"), [("P1",)])
