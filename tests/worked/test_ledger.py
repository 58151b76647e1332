from datetime import date, datetime

from tests.support.compare import assert_rows
from tests.support.tables import (
    jan,
    money,
    portfolio,
    make_roster,
    series,
    make_transaction,
)

LEDGER_COLUMNS = ("transaction_id", "portfolio_id")


def dec(day):
    """Return a date in December 2023. Mondays fall on the 4th, 11th, 18th and 25th."""
    return date(2023, 12, day)


def test_net_deposits(report):
    transactions = [
        make_transaction("P1", dec(18), 100),
        make_transaction("P1", dec(19), None),
        make_transaction("P1", dec(25), -30, "Withdrawal"),
        make_transaction("P1", dec(26), 999),
        make_transaction("P1", dec(20), 7, "deposit", bank_account=None),
        make_transaction("P2", dec(25), None),
        make_transaction(None, dec(1), 1),
    ]
    assert_rows(
        report("net_deposits", transactions=transactions * 2),
        [
            (dec(18), "P1", "B1", dec(18), dec(18), money(100), False),
            (dec(25), "P1", "B1", dec(18), dec(19), money(70), True),
            (dec(25), "P1", None, None, None, money(0), False),
            (dec(25), "P2", "B2", dec(25), dec(25), None, False),
        ],
    )


def test_account_snapshot(report):
    navs = {dec(2): 1, dec(9): None, dec(15): 3, dec(23): 4}
    result = report(
        "account_snapshot",
        accounts=[{"account_id": "A1"}, {"account_id": "A3"}],
        portfolios=[portfolio("P1", created_dt=dec(4), current_nav=None)] * 2
        + [portfolio("P2"), portfolio("P3", business_line="wealth")],
        navs=[row for pid in ("P1", "P2", "P3") for row in series(pid, "nav", navs)],
    )
    assert_rows(
        result,
        [
            (dec(11), "A1", "P1", dec(4), None, None, None),
            (dec(25), "A1", "P1", dec(4), None, None, money(4)),
        ],
    )


def test_account_topup_check(report):
    result = report(
        "account_topup_check",
        accounts=[{"account_id": "A1"}],
        portfolios=[portfolio("P1"), portfolio("P1"), portfolio("P2", account_id="A1")],
        transactions=[
            make_transaction("P1", dec(4), 5_000),
            make_transaction("P2", dec(18), "0.01"),
        ]
        * 2,
    )
    assert_rows(
        result,
        [
            (dec(11), "A1", 1, money(5_000), money(0), 1),
            (dec(25), "A1", 2, money("5000.01"), money(0), 0),
        ],
    )


def test_topup_breach_cases(report):
    deposits = {dec(1): 100, dec(5): 5_000, dec(12): 7, dec(19): -6}
    result = report(
        "topup_breach_cases",
        accounts=[{"account_id": "A1", "potential_assets": money(100)}],
        portfolios=[portfolio("P1")],
        navs=series("P1", "nav", {dec(day): 1 for day in (9, 16, 23)}),
        transactions=[
            make_transaction("P1", day, amount) for day, amount in deposits.items()
        ],
    )
    assert_rows(result, [("A1", "P1", dec(18), dec(25), 2, money(5_007))])


def test_flows_against_nav(report):
    result = report(
        "flows_against_nav",
        navs=series("P1", "nav", {jan(1): 200, jan(2): None, jan(9): 0}),
        transactions=[make_transaction("P1", jan(day), 50) for day in (1, 9, 10)] * 2,
    )
    assert_rows(
        result.drop(*LEDGER_COLUMNS, "amount"),
        [
            (jan(1), None, None, None),
            (jan(9), jan(1), money(200), 0.25),
            (jan(10), jan(9), money(0), None),
        ],
    )


def test_withdrawals_after_deposits(report):
    deposits = {dec(31): 1, jan(1): 2, jan(2): -4, jan(31): 8}
    withdrawals = {dec(30): -5, jan(30): 5, jan(31): -5}
    transactions = [
        make_transaction("P1", day, amount) for day, amount in deposits.items()
    ]
    transactions += [
        make_transaction("P1", *item, "Withdrawal") for item in withdrawals.items()
    ]
    assert_rows(
        report("withdrawals_after_deposits", transactions=transactions * 2).drop(
            *LEDGER_COLUMNS
        ),
        [(jan(31), money(-5), 2, money(10), jan(31))],
    )


def test_monthly_nav_bridge(report):
    navs = {date(2023, 10, 31): 1, dec(31): 100, jan(31): 150, date(2024, 2, 28): 1}
    transactions = [
        make_transaction("P1", day, 30) for day in (dec(31), jan(1), jan(31))
    ] * 2
    assert_rows(
        report(
            "monthly_nav_bridge",
            navs=series("P1", "nav", navs),
            transactions=transactions,
        ),
        [("P1", jan(1), *map(money, (100, 60, 0, -10, 150)))],
    )


def test_sql_transaction_totals(report):
    transactions = [make_transaction(pid, dec(31), 2) for pid in ("P1", "P1", None)]
    transactions += [
        make_transaction("P1", day, None, None) for day in (dec(1), jan(1), None)
    ]
    assert_rows(
        report("sql_transaction_totals", transactions=transactions * 2),
        [
            (dec(1), "Wealth", "Deposit", 3, 1, money(6)),
            (dec(1), "Wealth", None, 1, 1, None),
        ],
    )


def test_stream_weekly_flows(report):
    transactions = [
        make_transaction("P1", jan(1), 5, loaded_at=datetime(2024, 1, 8, 23, 59)),
        make_transaction(None, jan(7), 6, loaded_at=datetime(2024, 1, 9)),
        make_transaction("P1", jan(8), -2, "Withdrawal", business_line=None),
        make_transaction("P1", jan(8), None),
    ]
    assert_rows(
        report("stream_weekly_flows", transactions=transactions * 2),
        [
            (jan(1), "Wealth", 2, money(11), money(0), 1),
            (jan(8), None, 1, money(0), money(-2), 0),
        ],
    )


def test_source_quality_audit(report):
    result = report(
        "source_quality_audit",
        accounts=[{"account_id": "A1"}],
        portfolios=[portfolio("P1")] * 2
        + [portfolio("P2", external_id=external_id) for external_id in ("X1", None)]
        + [portfolio("P3", external_id=None)],
        transactions=[make_transaction("P1", jan(1), -1)] * 4
        + [make_transaction(None, jan(1), 0)],
        cumulative_returns=series(
            "P1", "twr", {jan(1): -1.0, jan(2): None, jan(3): -0.9}
        )
        * 2,
        navs=series("P1", "nav", {jan(1): 0, jan(2): None}),
        daily_rosters=make_roster("Core", 10, "no date", "X1", "x1", "x1", None),
    )
    assert_rows(
        result,
        [
            ("portfolios_conflicting", 1),
            ("portfolios_unmapped", 1),
            ("external_ids_shared", 1),
            ("accounts_unknown", 2),
            ("transactions_repeated", 3),
            ("transactions_orphaned", 1),
            ("transactions_wrong_sign", 1),
            ("returns_unusable", 2),
            ("returns_without_nav", 2),
            ("roster_ids_unknown", 1),
        ],
    )
