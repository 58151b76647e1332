"""Tests for the audit reports that explain the results of other reports."""

from datetime import date, timedelta

from tests.support.compare import assert_rows
from tests.support.tables import (
    money,
    portfolio,
    make_roster_lines,
    series,
    make_transaction,
)

MONDAY = date(2023, 2, 13)


def day(offset):
    return MONDAY + timedelta(offset)


def test_unreported_topups_get_first_matching_exclusion_reason(report):
    portfolio_ids = [f"P{i}" for i in range(1, 8)]
    portfolios = [
        portfolio("P1"),
        portfolio("P3", created_dt=day(-7)),
        portfolio("P3", current_nav=None),
        portfolio("P4", account_id="nobody"),
        portfolio("P4", business_line="Savings"),
        *map(portfolio, portfolio_ids[4:]),
    ]
    deposits = [
        make_transaction(pid, day(offset), 10)
        for pid in portfolio_ids[:6]
        for offset in (-30, -7)
    ]
    extra_deposits = [
        make_transaction("P6", MONDAY, 1),
        *(make_transaction("P7", day(-3), 5) for _ in range(2)),
    ]

    unreported_df = report(
        "topup_blind_spots",
        portfolios=portfolios,
        accounts=[{"account_id": pid.replace("P", "A")} for pid in portfolio_ids],
        navs=[
            row for pid in ("P1", "P6") for row in series(pid, "nav", {day(-2): None})
        ],
        transactions=2 * deposits + extra_deposits,
    )

    assert_rows(
        unreported_df.drop("bank_account"),
        [
            (MONDAY, "P2", day(-7), money(20), "unknown_portfolio"),
            (MONDAY, "P3", day(-7), money(20), "out_of_scope"),
            (MONDAY, "P4", day(-7), money(20), "unknown_account"),
            (MONDAY, "P5", day(-7), money(20), "no_nav"),
            (MONDAY, "P6", day(-7), money(21), "deposit_on_report_date"),
            (day(7), "P6", MONDAY, money(21), "no_nav"),
        ],
    )


def test_linked_contributions_sum_to_monthly_return(report):
    """Daily mean returns of (2 * 0.5 - 0.25) / 3 = 0.25 and 0.2 compound to 0.5 for the month."""
    initial_twr = {date(2022, 6, 30): 0.0}

    contributions = report(
        "composite_contributions",
        portfolios=[
            portfolio("P1"),
            portfolio("P1", external_id="X9"),
            portfolio("P2"),
        ],
        fixed_roster_lines=make_roster_lines(
            "core.csv", ",Core 10", "0,X1", "1,X2", "2,X9"
        ),
        cumulative_returns=series("P1", "twr", {**initial_twr, day(0): 0.5})
        + series("P2", "twr", {**initial_twr, day(0): -0.25, day(1): -0.1}),
    )

    assert_rows(
        contributions,
        [
            ("Core", 10, date(2023, 2, 1), "P1", 1, 2 * 0.5 / 3, 0.5),
            ("Core", 10, date(2023, 2, 1), "P2", 2, -0.25 / 3 + 1.25 * 0.2, 0.5),
        ],
    )
