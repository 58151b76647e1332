from datetime import date
from math import inf, nan, sqrt

from tests.support.compare import assert_rows
from tests.support.tables import jan, money, portfolio, series, make_transaction


def test_return_series(report):
    twrs = series("P1", "twr", {jan(1): -1.5, jan(2): nan, jan(9): 0.1}) * 2
    twrs += series("p1", "twr", {jan(1): 0.2})
    assert_rows(
        report(
            "return_series", portfolios=[portfolio("P1")] * 2, cumulative_returns=twrs
        ),
        [("P1", jan(9), 0.1, 1), ("P1", jan(2), None, 2), ("P1", jan(1), -1.5, 3)],
    )


def test_nav_series(report):
    navs = series("P1", "nav", {jan(1): 0, jan(5): None}) * 2 + series(
        "P2", "nav", {jan(1): 1}
    )
    assert_rows(
        report("nav_series", portfolios=[portfolio("P1")], navs=navs),
        [("P1", jan(5), None, 1), ("P1", jan(1), money(0), 2)],
    )


def test_nav_daily_filled(report):
    navs = {jan(1): None, jan(2): 0, jan(3): None, jan(5): -4, jan(6): None}
    assert_rows(
        report("nav_daily_filled", navs=series("P1", "nav", navs) * 2),
        [("P1", jan(day), money(0), jan(2)) for day in (2, 3, 4)]
        + [("P1", jan(5), money(-4), jan(5))],
    )


def test_labelled_nav(report):
    ids = {"a": "X1", "b": "X1", "no series": "X3", "unknown": "X9", "blank": None}
    result = report(
        "labelled_nav",
        id_labels=[
            {"list_name": "L", "label": k, "external_id": v} for k, v in ids.items()
        ],
        portfolios=[
            portfolio(f"P{n}", external_id=f"X{x}") for n, x in ["11", "21", "33", "43"]
        ],
        navs=[row for n in "1124" for row in series(f"P{n}", "nav", {jan(1): n})],
    )
    assert_rows(result, [("L", "a", jan(1), money(1)), ("L", "b", jan(1), money(1))])


def test_portfolio_info(report):
    label_rows = [
        ("watch", "w01", "P1"),
        ("watch", "w02", "P1"),
        ("other", "w03", "P2"),
    ]
    result = report(
        "portfolio_info",
        id_labels=[
            dict(zip(["list_name", "label", "portfolio_id"], row)) for row in label_rows
        ],
        portfolios=[portfolio("P1")] * 2
        + [portfolio("P1", risk_level=20), portfolio("P2")],
    )
    assert_rows(
        result["portfolio_id", "risk_level"], [("P1", 10), ("P1", 10), ("P1", 20)]
    )


def test_series_gaps(report):
    twrs = {jan(29): None, jan(30): -1.0, jan(31): inf, date(2024, 2, 2): 0.0}
    result = report(
        "series_gaps",
        cumulative_returns=series("P1", "twr", twrs) * 2,
        navs=series(
            "P1", "nav", {jan(31): 1, date(2024, 2, 1): 0, date(2024, 2, 9): None}
        ),
    )
    assert_rows(result, [("cumulative_returns", "P1", jan(31), date(2024, 2, 1), 2)])


def test_monthly_returns(report):
    december = date(2023, 12, 1)
    february = date(2024, 2, 1)
    returns = {december: 0.5, jan(1): 0.1, jan(6): 0.1, jan(31): nan, february: -1.0}
    assert_rows(
        report(
            "monthly_returns", daily_returns=series("P1", "daily_return", returns) * 2
        ),
        [
            ("P1", december, 1, 0.5, 0.5),
            ("P1", jan(1), 2, 0.21, 0.21),
            ("P1", february, 1, -1.0, -1.0),
        ],
    )


def test_trailing_returns(report):
    twrs = {date(2023, 10, 31): 0.0, date(2023, 11, 1): 1.0, jan(2): 2.0, jan(3): -1.0}
    assert_rows(
        report("trailing_returns", cumulative_returns=series("P1", "twr", twrs)),
        [
            ("P1", date(2023, 10, 31), None, None, None),
            ("P1", date(2023, 11, 30), None, None, None),
            ("P1", jan(31), 2.0, 0.5, None),
        ],
    )


def test_return_reconciliation(report):
    result = report(
        "return_reconciliation",
        cumulative_returns=series(
            "P1", "twr", {jan(day): 0.0 for day in (1, 2, 3, 4, 6)}
        )
        * 2,
        daily_returns=series(
            "P1", "daily_return", {jan(2): 0.0005, jan(3): -0.0006, jan(6): 0.0}
        ),
    )
    assert_rows(result, [("P1", jan(1), 2, 1, 1, 1, 0.0006)])


def test_cohort_return_outliers(report):
    returns_by_day = {
        1: [0, 0, 0.005],
        2: [0, 0.01, 0.02, 0.08],
        3: [0, 0.01, 0.07],
        4: [0, 9],
    }
    result = report(
        "cohort_return_outliers",
        portfolios=[portfolio(f"P{i}") for i in range(4)],
        daily_returns=[
            series(f"P{i}", "daily_return", {jan(day): value})[0]
            for day, values in returns_by_day.items()
            for i, value in enumerate(values)
        ],
    )
    assert_rows(result, [(jan(2), "Core", 10, "P3", 0.08, 0.015, 0.01)])


def test_twr_rebuild_from_ledger(report):
    navs = {jan(1): 100, jan(3): None, jan(4): 160, jan(5): 200, jan(6): 100}
    flows = {jan(1): 999, jan(2): 30, jan(4): 20, jan(5): 200}
    result = report(
        "twr_rebuild_from_ledger",
        navs=series("P1", "nav", navs),
        transactions=[
            make_transaction("P1", day, amount) for day, amount in flows.items()
        ]
        * 2,
        cumulative_returns=series(
            "P1", "twr", {jan(1): 1.0, jan(4): 1.2, jan(5): -1.0}
        ),
    )
    assert_rows(
        result.drop("portfolio_id"),
        [
            (jan(4), jan(1), money(50), 0.1, 0.1, 0.1),
            (jan(5), jan(4), money(200), None, 0.1, None),
            (jan(6), jan(5), money(0), -0.5, -0.45, None),
        ],
    )
