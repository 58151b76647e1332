"""Scalability tests for skew handling, predicate pushdown and scan pruning."""

import itertools
import random
import re
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support.compare import assert_rows
from tests.support.query_plans import physical_plan
from tests.support.tables import jan, portfolio, series, make_transaction
from wealthloom import Period, Warehouse
from wealthloom.jobs import bucketing, daily_cohorts, topups
from wealthloom.operators import flows, ledger, returns, skew
from wealthloom.operators.daily_cohorts import qualifying_returns
from wealthloom.operators.pruning import MAX_LITERAL_IDS, filter_portfolios
from wealthloom.operators.series import nav_series
from wealthloom.plans.catalogue import PLANS
from wealthloom.streaming.ledger import TransactionFeed

# These settings make Spark plan a few thousand rows as it would plan terabytes on a cluster.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def groups(spark, configure):
    """Return skewed data with one hot key, as both a dict of values by key and a DataFrame."""
    configure(CLUSTER_CONF)
    rng = random.Random(1)
    values = {
        f"key {size}": [rng.randint(-99, 99) for _ in range(size)]
        for size in range(1, 25)
    }
    values["key 12 hot"] = [rng.randint(-(10**6), 10**6) for _ in range(4_000)]
    values["constant"] = [-7] * 1_001
    rows = [
        {"key": key, "nth": index, "value": value}
        for key in values
        for index, value in enumerate(values[key])
    ]
    return values, spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(5)


def test_running_totals_are_exact_across_partitions(groups):
    values, df = groups
    expected = []
    for key, amounts in values.items():
        totals = list(itertools.accumulate(amounts))
        peaks = itertools.accumulate(totals, max)
        expected += [
            (key, index, *row) for index, row in enumerate(zip(amounts, totals, peaks))
        ]

    result = skew.with_running_totals(df, ["key"], ["nth"], col("value"))

    assert_rows(result, expected)


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(groups, accuracy):
    values, df = groups
    assert_rows(
        skew.compute_exact_medians(df, ["key"], "value", accuracy),
        [
            (key, float(statistics.median(group)), len(group))
            for key, group in values.items()
        ],
    )


def test_group_minimum_is_added_to_every_row_without_partition_skew(groups):
    values, df = groups

    result = skew.with_group_minimum(df, "key", "value")

    minimums = {key: min(group) for key, group in values.items()}
    expected = [(key, minimums[key]) for key, group in values.items() for _ in group]
    assert_rows(result.select("key", "minimum"), expected)
    max_partition_rows = (
        result.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < len(expected) / 3


@pytest.mark.parametrize(
    "operator",
    [
        lambda ledger_df, tables: ledger.enriched_transactions(
            ledger_df, tables["portfolios"]
        ),
        lambda ledger_df, tables: flows.flows_against_nav(
            ledger.cash_flows(ledger_df), tables["navs"]
        ),
        lambda ledger_df, _: flows.withdrawals_after_deposits(
            ledger.cash_flows(ledger_df)
        ),
    ],
    ids=["extract", "flows against NAV", "withdrawals after deposits"],
)
def test_skew_join_splits_pooled_portfolio_hot_key(warehouse_of, configure, operator):
    portfolio_ids = [f"P{i}" for i in range(40)]
    tables = warehouse_of(
        portfolios=map(portfolio, portfolio_ids),
        navs=[series(pid, "nav", {jan(1): 1})[0] for pid in portfolio_ids],
        transactions=[make_transaction(pid, jan(2), 1) for pid in portfolio_ids]
        + [
            make_transaction(pid, jan(2), -1, "Withdrawal")
            for pid in portfolio_ids + ["P0"] * 5_000
        ],
    )
    configure(CLUSTER_CONF)

    result = operator(tables["transactions"].repartition(8), tables)

    assert len(result.collect()) > 5_000
    assert "skew=true" in physical_plan(result)


def test_ledger_stream_micro_batches_use_adaptive_execution(warehouse_of, output):
    """Spark disables AQE for stateful streams, which would prevent it from splitting a hot key."""
    job = TransactionFeed(
        warehouse_of(transactions=[make_transaction("P1", jan(1), 1)]), output
    )
    plans = []
    job.table.upsert = lambda _, df: plans.append(physical_plan(df))

    job.catch_up()

    assert "AdaptiveSparkPlan" in plans[0]


def get_table_scans(df):
    """Return the text of each scan node in the physical plan, grouped by table name."""
    scans = {}
    for node in physical_plan(df, "formatted").split("\n\n"):
        if table_match := re.search(r"Location: .*/(\w+)\.parquet", node):
            scans.setdefault(table_match[1], []).append(node)
    return scans


def test_backfill_scans_ledger_once_and_prunes_memo_column(spark, messy_folder):
    reports = topups.reports(Warehouse(spark, messy_folder), Period.year(2023))

    (scan,) = get_table_scans(reports)["transactions"]
    assert "LessThanOrEqual(transaction_dt,2023-12-25)" in scan
    assert "memo" not in scan


@pytest.mark.parametrize("threshold, filtered_at_scan", [("10m", True), ("-1", False)])
def test_unmonitored_portfolios_are_filtered_in_scan_stage_only_with_broadcast_join(
    spark, messy_folder, configure, threshold, filtered_at_scan
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    plan = physical_plan(
        topups.reports(Warehouse(spark, messy_folder), Period.year(2023))
    )

    first_stage = plan.partition("FileScan parquet [transaction_id")[0].rpartition(
        "Exchange"
    )[2]
    assert "HashAggregate" in first_stage
    assert ("LeftSemi" in first_stage) == filtered_at_scan


def test_daily_cohort_period_and_threshold_filters_are_pushed_down(spark, messy_folder):
    scope = daily_cohorts.Scope(Period.year(2023))
    scans = get_table_scans(
        daily_cohorts.build_detail_rows(Warehouse(spark, messy_folder), scope)
    )

    (returns_scan,), (nav_scan,) = scans["daily_returns"], scans["navs"]
    assert "GreaterThanOrEqual(dt,2023-01-01)" in returns_scan
    assert "GreaterThanOrEqual(dt,2023-01-01)" in nav_scan
    assert "GreaterThanOrEqual(nav,40000.00)" in nav_scan


def test_returns_navs_and_members_are_combined_in_one_shuffle(spark, messy_folder):
    scope = daily_cohorts.Scope(Period.year(2023))
    plan = physical_plan(
        daily_cohorts.build_detail_rows(Warehouse(spark, messy_folder), scope)
    )
    assert plan.partition("Union")[0].count("Exchange") == 1
    assert "ShuffledHashJoin" not in plan and not re.search(r"Exchange .*\bdt#", plan)


@pytest.mark.parametrize("name", ["nav_matrix", "labelled_nav", "labelled_nav_matrix"])
def test_lookup_id_filter_is_pushed_down(spark, messy_folder, name):
    (scan,) = get_table_scans(PLANS[name](spark, messy_folder))["navs"]
    assert "In(portfolio_id, [" in scan


def test_lookup_uses_bucket_pruning(spark, messy_folder, output):
    tables = bucketing.bucket_series(
        Warehouse(spark, messy_folder), output, "pruned_", buckets=4
    )
    assert "SelectedBucketsCount: 1 out of 4" in physical_plan(
        nav_series(tables["navs"], ["P1"])
    )


def test_filter_portfolios_does_not_truncate_long_id_list(spark):
    df = spark.range(3 * MAX_LITERAL_IDS).selectExpr("string(id) AS portfolio_id")
    ids = [str(i) for i in range(2 * MAX_LITERAL_IDS)]

    assert filter_portfolios(df, ids).count() == len(ids)
    assert filter_portfolios(df, df).count() == df.count()
