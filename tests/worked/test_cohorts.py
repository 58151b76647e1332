from datetime import date
from math import nan, sqrt

from tests.support.compare import assert_rows
from tests.support.tables import (
    jan,
    money,
    portfolio,
    make_roster,
    make_roster_lines,
    series,
)

FRIDAY = date(2022, 7, 1)
MONDAY = date(2022, 7, 4)
TUESDAY = date(2022, 7, 5)
TOO_EARLY = date(2022, 6, 30)
LAST_DAY = date(2023, 10, 31)
TOO_LATE = date(2023, 11, 1)

ONE_COMPOSITE = {
    "portfolios": [portfolio("P1"), portfolio("P2"), portfolio("P3")],
    "fixed_roster_lines": make_roster_lines(
        "core.csv", ",Core 10", "0,X1", "1,X2", "2,X3", "3,X4"
    ),
    "cumulative_returns": series("P1", "twr", {FRIDAY: 0.1, TUESDAY: 0.32})
    + series("P2", "twr", {date(2022, 7, 2): 5.0}),
}


def test_excluded_members(report):
    assert_rows(
        report("excluded_members", **ONE_COMPOSITE).drop("strategy", "risk_level"),
        [
            ("X2", "starts after cutoff", date(2022, 7, 2)),
            ("X3", "no returns", None),
            ("X4", "unknown id", None),
        ],
    )


def test_composite_vs_benchmark(report):
    returns = {TOO_EARLY: 9.0, MONDAY: 0.5, TUESDAY: nan}
    benchmark = [
        {"risk_level": 10, "dt": day, "daily_return": r} for day, r in returns.items()
    ]
    assert_rows(
        report("composite_vs_benchmark", benchmark_returns=benchmark, **ONE_COMPOSITE),
        [("Core", 10, FRIDAY, 1.1, 1.0, 0.1), ("Core", 10, TUESDAY, 1.32, 1.5, -0.18)],
    )


def test_fixed_vs_daily_roster_gap(report):
    result = report(
        "fixed_vs_daily_roster_gap",
        daily_rosters=make_roster("Core", 10, MONDAY, "X2")
        + make_roster("Core", 20, MONDAY, "X2"),
        daily_returns=series("P2", "daily_return", {MONDAY: 0.02}),
        navs=series("P2", "nav", {MONDAY: 40_000}),
        **ONE_COMPOSITE,
    )
    assert_rows(
        result.dropna(thresh=4),
        [("Core", 10, FRIDAY, 0.32, 0.02, 0.3), ("Core", 20, FRIDAY, None, 0.02, None)],
    )


def test_member_universe(report):
    ids = {TOO_EARLY: "X0", FRIDAY: "X1", LAST_DAY: "x1", TOO_LATE: "X3", MONDAY: None}
    rosters = [
        row
        for day, id_ in ids.items()
        for row in make_roster("Core", 10, day, id_, id_)
    ]
    rosters += make_roster("Active+", 10, FRIDAY, "X4") + make_roster(
        "Core", 15, FRIDAY, "X5"
    )
    assert_rows(report("member_universe", daily_rosters=rosters), [("X1",), ("x1",)])


def test_return_panel(report):
    navs = {
        FRIDAY: 40_000,
        MONDAY: "39999.99",
        TUESDAY: None,
        LAST_DAY: 50_000,
        TOO_LATE: 50_000,
    }
    result = report(
        "return_panel",
        daily_rosters=make_roster("Core", 10, TUESDAY, "X1"),
        portfolios=[
            portfolio("P1"),
            portfolio("P1"),
            portfolio("P1", external_id="never listed"),
        ],
        daily_returns=series(
            "P1", "daily_return", {**dict.fromkeys(navs, 0.1), LAST_DAY: nan}
        )
        * 2,
        navs=series("P1", "nav", navs),
    )
    assert_rows(
        result,
        [
            ("P1", FRIDAY, 0.1, "X1", money(40_000)),
            ("P1", LAST_DAY, None, "X1", money(50_000)),
        ],
    )


def test_nav_weighted_cohort_returns(report):
    prev_day = date(2023, 12, 31)
    inputs = {"P1": (1, 0.1), "P2": (3, 0.3), "P3": (0, 9.0)}
    result = report(
        "nav_weighted_cohort_returns",
        daily_rosters=make_roster("Pilot", 5, jan(1), "X1", "second id", "X2", "X3"),
        portfolios=[*map(portfolio, inputs), portfolio("P1", external_id="second id")],
        navs=[
            series(pid, "nav", {prev_day: nav})[0] for pid, (nav, _) in inputs.items()
        ],
        daily_returns=[
            series(p, "daily_return", {jan(1): r})[0] for p, (_, r) in inputs.items()
        ],
    )
    assert_rows(result, [(jan(1), "Pilot", 5, 2, money(4), 0.25, 0.2, sqrt(0.02))])


def test_never_changed_roster_and_membership_spells(report):
    feb_1 = date(2024, 2, 1)
    rosters = [
        row
        for day in (jan(29), jan(31), feb_1)
        for row in make_roster("Core", 10, day, "X1")
    ]
    rosters += (
        rosters
        + make_roster("Core", 10, jan(1), "X2")
        + make_roster("core", 10, jan(1), "X2")
    )
    assert_rows(
        report("never_changed_roster", daily_rosters=rosters),
        [("X1", "Core", 10, jan(29), feb_1, 3)],
    )
    assert_rows(
        report("membership_spells", daily_rosters=rosters),
        [
            ("X1", "Core", 10, jan(29), jan(29), 1),
            ("X1", "Core", 10, jan(31), feb_1, 2),
            ("X2", "Core", 10, jan(1), jan(1), 1),
            ("X2", "core", 10, jan(1), jan(1), 1),
        ],
    )


def test_daily_roster_attrition(report):
    navs = {"P2": 50_000, "P3": None, "P4": "39999.99", "P5": 40_000, "P6": 50_000}
    result = report(
        "daily_roster_attrition",
        daily_rosters=make_roster(
            "Core", 10, jan(31), "X1", "X2", "X3", "X4", "X5", "X5", None
        ),
        portfolios=[
            *map(portfolio, ["P2", "P3", "P4", "P5"]),
            portfolio("P6", external_id="X3"),
        ],
        navs=[series(pid, "nav", {jan(31): nav})[0] for pid, nav in navs.items()],
        daily_returns=[
            series(f"P{n}", "daily_return", {jan(31): None})[0] for n in "345"
        ],
    )
    assert_rows(result, [(jan(31), "Core", 10, 5, 1, 1, 1, 1, 1)])
