import shlex
from pathlib import Path

import pytest

from tests.support.files import list_data_files, read_csv
from wealthloom import cli
from wealthloom.plans.catalogue import PLANS

JANUARY_ARGS = "--start 2023-01-01 --end 2023-01-31"
RELEASE_PERIOD_ARGS = " ".join(
    f"--{report}-period 2023-01-01 2023-01-31"
    for report in ("composite", "cohort", "topup")
)


@pytest.fixture
def run(spark, messy_folder, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda command: cli.main(
        [*shlex.split(command), "--data", messy_folder, "--output", output]
    )


def test_list_prints_all_report_names(capsys):
    cli.main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(PLANS)


@pytest.mark.parametrize(
    "command, written",
    [
        ("report first_return_date --format csv", "first_return_date"),
        (f"period-return {JANUARY_ARGS}", "period_return"),
        (f"period-return {JANUARY_ARGS} --ids P1 P2", "period_return"),
        ("portfolio-info --ids P1 --format csv", "portfolio_info"),
        (f"composite --cutoff 2022-07-01 {JANUARY_ARGS}", "report"),
        (
            f"daily-cohorts {JANUARY_ARGS} --min-nav 50000.5 --cohorts 'Active+ 50'",
            "row_counts",
        ),
        (f"cohort-detail {JANUARY_ARGS} --split-by risk_level", "detail/risk_level=10"),
        (
            "topup-week --day 2023-02-13 --tolerance 0.5",
            "topup_reports/report_date=2023-02-13",
        ),
        (
            f"topup-backfill {JANUARY_ARGS} --breaches-only",
            "topup_breaches/report_date=2023-01-30",
        ),
        ("extract --business-line Savings", "transacting_portfolios"),
        ("load-daily-rosters", "daily_members"),
        ("load-fixed-roster", "fixed_members"),
        ("load-allocations --day 2023-10-10", "loaded_records/snapshot_dt=2023-10-10"),
        ("merge-allocations --prefix scratch/", "allocation_snapshots"),
        ("update-weekday-returns --before 2023-01-01", "weekday_returns"),
        ("bucket-series --table-prefix cli_ --buckets 2", "cli_navs"),
        ("partition-series --partitions 2", "series_by_id/navs/id_hash_of_2=1"),
        (
            "partition-series --partitions 2 --rebuild",
            "series_by_id/generations/000001-in-2/navs/id_hash_of_2=1",
        ),
        (
            f"release --day 2023-02-01 --cutoff 2022-07-01 {RELEASE_PERIOD_ARGS}",
            "releases",
        ),
        ("train-risk-levels", "predicted_risk_levels"),
        ("train-assets", "estimated_assets"),
        (f"train-topups {JANUARY_ARGS} --training-weeks 52", "topup_probabilities"),
        ("train-clusters --day 2023-01-31", "allocation_cluster_centres"),
        ("stream latest_nav", "latest_nav/table"),
        (f"stream-topups {JANUARY_ARGS}", "topup_monitor/table"),
    ],
)
def test_commands_write_their_output(run, output, command, written):
    run(command)
    assert list_data_files(Path(output, written))


def test_composite_stages_run_individually(run, output):
    run("composite-roster --cutoff 2022-07-01")
    run(f"composite-matrix {JANUARY_ARGS}")
    run("composite-upload")
    assert {row[0][:7] for row in read_csv(Path(output, "report"))[1]} == {"2023-01"}


def test_sql_accepts_parameters_and_exports_result(run, output):
    run(
        "sql 'SELECT DISTINCT dt FROM navs WHERE dt = :day' --param day=2023-01-05 --format csv"
    )
    assert read_csv(Path(output, "query_result")) == (["dt"], [["2023-01-05"]])


def test_sql_reads_loaded_ledger(run, messy_folder, output):
    run(f"load-ledger --deliveries {messy_folder}/transactions.parquet")
    duplicate_check_sql = "SELECT count(*) > 0, count(*) - count(DISTINCT transaction_id) FROM transactions"
    run(f"sql '{duplicate_check_sql}' --ledger '{output}' --format csv")
    assert read_csv(Path(output, "query_result"))[1] == [["true", "0"]]


def test_lookup_on_partitioned_copies_matches_source(run, output):
    lookup_command = f"period-return {JANUARY_ARGS} --ids P1 --format csv"
    run(lookup_command)
    source_result = read_csv(Path(output, "period_return"))

    run("partition-series --partitions 4")
    run(f"{lookup_command} --copies '{output}'")

    assert read_csv(Path(output, "period_return")) == source_result
