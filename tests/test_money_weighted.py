from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.support.compare import collect_rows
from tests.support.tables import series, read_table_rows, make_transaction
from wealthloom.plans.returns import money_weighted_return

OPENING_DAY = date(2022, 12, 31)
CLOSING_DAY = date(2023, 12, 31)


def closing_balance(opening_nav, flows_by_day, rate):
    """Compound the balance daily for a year, applying cash flows. Return None if ever negative."""
    balance = opening_nav
    for day in range(1, 366):
        balance = balance * (1 + rate) ** (1 / 365) + flows_by_day.get(day, 0)
        if balance < 0:
            return None
    return balance


def solve_rate(opening_nav, closing_nav, flows_by_day):
    low, high = -0.99, 10.0
    for _ in range(60):
        mid = (low + high) / 2
        reaches_target = (
            closing_balance(opening_nav, flows_by_day, mid) or 0
        ) >= closing_nav
        low, high = (low, mid) if reaches_target else (mid, high)
    return (
        high
        if closing_balance(opening_nav, flows_by_day, high)
        == pytest.approx(closing_nav)
        else None
    )


def test_matches_daily_balance_simulation(spark, messy_folder):
    valuations = read_table_rows(messy_folder, "navs")
    navs = {(row["portfolio_id"], row["dt"]): row["nav"] for row in valuations}
    flows = defaultdict(dict)
    for row in read_table_rows(messy_folder, "transactions"):
        is_flow = (
            row["transaction_type"] in ("Deposit", "Withdrawal")
            and row["amount"] is not None
        )
        if is_flow and row["transaction_dt"] and row["transaction_dt"].year == 2023:
            flows[row["portfolio_id"]][row["transaction_id"]] = row

    expected = []
    for portfolio_id in {portfolio_id for portfolio_id, _ in navs}:
        opening_nav, closing_nav = (
            navs.get((portfolio_id, day)) or 0 for day in (OPENING_DAY, CLOSING_DAY)
        )
        if opening_nav > 0 and closing_nav > 0:
            flows_by_day = defaultdict(float)
            for row in flows[portfolio_id].values():
                flows_by_day[(row["transaction_dt"] - OPENING_DAY).days] += float(
                    row["amount"]
                )
            rate = pytest.approx(
                solve_rate(float(opening_nav), float(closing_nav), flows_by_day),
                abs=1e-9,
            )
            expected.append(
                (portfolio_id, opening_nav, closing_nav, len(flows[portfolio_id]), rate)
            )

    assert sorted(collect_rows(money_weighted_return(spark, messy_folder))) == sorted(
        expected
    )


def test_rate_bounds_and_negative_balances(spark, warehouse_of):
    cases = {
        "no flows": (100, 110, {}, 0.1),
        "highest rate": (100, 1_100, {}, 10),
        "above the highest": (100, 1_100.01, {}, None),
        "lowest rate": (100, 1, {}, -0.99),
        "below the lowest": (100, 0.99, {}, None),
        "flow on the last day": (100, 160, {365: 50}, 0.1),
        "emptied exactly": (100, 50, {10: -100, 20: 50}, 0),
        "only an overdraft fits": (100, 100, {300: -150, 310: 150}, None),
    }
    tables = warehouse_of(
        navs=[
            row
            for name, (opening_nav, closing_nav, _, _) in cases.items()
            for row in series(
                name, "nav", {OPENING_DAY: opening_nav, CLOSING_DAY: closing_nav}
            )
        ],
        transactions=[
            make_transaction(name, OPENING_DAY + timedelta(days=day), amount)
            for name, (_, _, flows, _) in cases.items()
            for day, amount in flows.items()
        ],
    )

    rates = {
        row[0]: row[-1]
        for row in collect_rows(money_weighted_return(spark, tables.folder))
    }

    assert rates == pytest.approx(
        {name: case[-1] for name, case in cases.items()}, abs=1e-9
    )
