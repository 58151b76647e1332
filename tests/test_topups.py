from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.support.compare import assert_rows, collect_rows
from tests.support.files import list_data_files, read_csv
from tests.support.tables import (
    jan,
    money,
    night_after,
    portfolio,
    series,
    make_transaction,
)
from wealthloom import Period
from wealthloom.jobs import topups as job
from wealthloom.operators.topups import (
    BREACH,
    WITHIN_LIMIT,
    TopupPolicy,
    find_restatements,
)

POLICY = TopupPolicy(created_from=jan(1))
MONDAY = Period(jan(22), jan(22))
THREE_WEEKS = Period(jan(15), jan(31))
DEPOSITS = ((3, 10_000), (15, 8_000))


def make_client(
    name, deposits=DEPOSITS, declared=10_000, nav_days=(20,), banks=("B",), **attrs
):
    """Build one client's rows by table. Defaults to 16,000 net deposits and 10,000 declared assets."""
    attrs = {
        "account_id": name,
        "created_dt": jan(2),
        "current_nav": money(3_000),
        **attrs,
    }
    transactions = [(day, amount, "Deposit") for day, amount in deposits]
    transactions += [(10, -2_000, "Withdrawal"), (11, -50, "Fee")]
    return {
        "portfolios": [portfolio(name, **attrs)],
        "accounts": [{"account_id": name, "potential_assets": money(declared)}],
        "navs": series(name, "nav", {jan(day): 1_500 for day in nav_days}),
        "transactions": [
            make_transaction(name, jan(day), amount, txn_type, bank_account=bank)
            for day, amount, txn_type in transactions
            for bank in banks
        ],
    }


def merge_clients(*clients):
    tables = defaultdict(list)
    for rows_by_table in clients:
        for name, rows in rows_by_table.items():
            tables[name] += rows
    return tables


def test_report_selects_eligible_clients_and_flags_breaches(warehouse_of):
    tables = merge_clients(
        make_client("base"),
        make_client("exactly at the limit", declared=11_000),
        make_client("declared nothing", declared=None),
        make_client("deposits after the report", deposits=[*DEPOSITS, (23, 1)]),
        make_client("two bank accounts", banks=["B", None]),
        make_client("too small today", current_nav=money(2_000)),
        make_client("no NAV on Saturday", nav_days=[19]),
        make_client("deposit eight days ago", deposits=[(3, 10_000), (14, 8_000)]),
        make_client("all deposits on one day", deposits=[(15, 10_000), (15, 8_000)]),
        make_client("deposits on the report day", deposits=[*DEPOSITS, (22, 1)]),
        make_client("only a week old", created_dt=jan(15)),
        make_client("other business line", business_line="Savings"),
    )

    report = job.reports(warehouse_of(**tables), MONDAY, POLICY)

    assert_rows(
        report.select("portfolio_id", "net_deposit", "potential_assets", "check_flag"),
        [
            ("base", money(16_000), money(10_000), BREACH),
            ("exactly at the limit", money(16_000), money(11_000), WITHIN_LIMIT),
            ("declared nothing", money(16_000), money(0), BREACH),
            ("deposits after the report", money(16_000), money(10_000), BREACH),
            ("two bank accounts", money(16_000), money(10_000), BREACH),
            ("two bank accounts", money(16_000), money(10_000), BREACH),
        ],
    )


def test_late_arriving_transactions_add_amend_and_remove_report_rows(warehouse_of):
    tables = merge_clients(
        make_client("added", deposits=[(3, 1)]),
        make_client("amended"),
        make_client("removed"),
    )
    late_fields = {"bank_account": "B", "loaded_at": night_after(jan(22))}
    tables["transactions"] += [
        make_transaction("added", jan(16), 1, **late_fields),
        make_transaction("amended", jan(4), 1, **late_fields),
        make_transaction("removed", jan(22), 1, **late_fields),
    ]
    warehouse = warehouse_of(**tables)

    point_in_time_df = job.reports(warehouse, MONDAY, POLICY, as_known_then=True)
    restatements_df = find_restatements(
        point_in_time_df, job.reports(warehouse, MONDAY, POLICY)
    )

    expected = [(name, name) for name in ("added", "amended", "removed")]
    assert_rows(restatements_df.select("portfolio_id", "change"), expected)


@pytest.fixture
def saver(warehouse_of):
    """Return a warehouse whose client is reported on Jan 15 and Jan 22 (breach), but not Jan 29."""
    deposits = [(3, 10_000), (9, 1_000), (16, 8_000)]
    return warehouse_of(**make_client("P1", deposits, nav_days=[13, 20, 27]))


def week_folder(output, day):
    return Path(output, job.REPORTS, f"report_date={jan(day)}")


def test_backfill_matches_individual_weekly_runs(saver, output):
    weekly_rows = [
        collect_rows(job.run_week(saver, f"{output}/1", jan(day), POLICY))
        for day in (15, 22, 29)
    ]

    assert_rows(job.backfill(saver, output, THREE_WEEKS, POLICY), sum(weekly_rows, []))
    assert [len(read_csv(week_folder(output, day))[1]) for day in (15, 22, 29)] == [
        1,
        1,
        0,
    ]


def test_rerun_with_empty_result_clears_only_its_own_partition(saver, output):
    job.backfill(saver, output, THREE_WEEKS, POLICY)
    header, _ = read_csv(week_folder(output, 22))
    other_week_files = list_data_files(week_folder(output, 15))

    assert_rows(
        job.run_week(saver, output, jan(22), replace(POLICY, min_current_nav=5_000)), []
    )

    assert read_csv(week_folder(output, 22)) == (header, [])
    assert list_data_files(week_folder(output, 15)) == other_week_files


def test_failed_rerun_leaves_all_partitions_unchanged(saver, output, monkeypatch):
    expected = collect_rows(job.backfill(saver, output, THREE_WEEKS, POLICY))
    files_before = list_data_files(output)
    failing_df = job.reports(saver, THREE_WEEKS, POLICY).withColumn(
        "check_flag",
        when(col("report_date") == jan(22), raise_error("lost")).otherwise(1),
    )

    with monkeypatch.context() as patch, pytest.raises(PySparkException, match="lost"):
        patch.setattr(job, "reports", lambda *_: failing_df)
        job.backfill(saver, output, THREE_WEEKS, POLICY)

    assert list_data_files(output) == files_before
    assert_rows(job.backfill(saver, output, THREE_WEEKS, POLICY), expected)


def test_backfill_can_write_only_breaches(saver, output):
    breaches_df = job.backfill(saver, output, THREE_WEEKS, POLICY, breaches_only=True)
    assert_rows(breaches_df.select("report_date"), [(jan(22),)])


def test_run_week_rejects_non_monday_report_date(saver, output):
    with pytest.raises(ValueError, match="is a Tuesday"):
        job.run_week(saver, output, jan(23))
