"""Check that per-task input and memory use stay bounded regardless of table or file size."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, expr

from tests.support.compare import assert_rows, collect_rows
from tests.support.query_plans import physical_plan
from tests.support.tables import jan, portfolio, make_transaction
from tests.support.work import collect_task_metrics
from wealthloom import Warehouse
from wealthloom.jobs import bucketing, extracts, loaded_ledger, release
from wealthloom.operators import skew
from wealthloom.operators.ledger import enriched_transactions
from wealthloom.operators.returns import to_daily_returns
from wealthloom.operators.series import return_series
from wealthloom.plans.catalogue import PLANS
from wealthloom.plans.release import YEAR_END
from wealthloom.sources.filesystem import Location
from wealthloom.streaming.ledger import TransactionFeed

TRANSACTION_COUNT = 210_000
MEMO = 'one, "two"\nthree é'


def replicate_transaction(template_df, ids_df):
    """Return one copy of the template transaction for each ID in ``ids_df``."""
    copies_df = ids_df.crossJoin(broadcast(template_df)).withColumn(
        "transaction_id", col("id")
    )
    return copies_df.select(template_df.columns)


def max_rows_per_file(df):
    return df.groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0]


@pytest.fixture
def long_ledger(spark, warehouse_of):
    """Return a warehouse with ``TRANSACTION_COUNT`` transactions, all but one in a single file."""
    tables = warehouse_of(
        portfolios=[portfolio("P1")],
        transactions=[
            make_transaction("P1", date(2023, 6, 1), 1, transaction_id=0, memo=MEMO)
        ],
    )
    df = replicate_transaction(
        tables["transactions"], spark.range(1, TRANSACTION_COUNT, numPartitions=1)
    )
    df.write.parquet(f"{tables.folder}/transactions.parquet", mode="append")
    return tables


def test_release_is_validated_against_files_with_bounded_row_counts(
    long_ledger, output
):
    published = release.publish(long_ledger, output, YEAR_END)

    name = "wealth_transaction_extract"
    schema = f"{long_ledger['transactions'].schema.toDDL()}, external_id string"
    assert max_rows_per_file(published.export(name).read(schema)) <= 200_000
    totals = published.manifest().filter(col("report") == name)
    assert_rows(
        totals.select("row_count", col("amount_total").cast("long")),
        [(TRANSACTION_COUNT,) * 2],
    )


def test_large_extract_is_split_into_files_at_row_boundaries(long_ledger, output):
    exported_df = extracts.export_transactions(long_ledger, output)

    assert max_rows_per_file(exported_df) <= 200_000
    memo_counts = exported_df.groupBy("memo").agg(
        count("*"), count_distinct("transaction_id")
    )
    assert_rows(memo_counts, [(MEMO, TRANSACTION_COUNT, TRANSACTION_COUNT)])


@pytest.fixture
def small_tasks(configure, monkeypatch):
    """Disable auto-broadcast joins and size tasks to read one file or join 1,000 rows."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.files.openCostInBytes": "128m"})
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000, raising=False)


def make_skewed_ledger(spark, warehouse_of, pooled):
    """Write 8,000 transactions for small portfolios and ``pooled`` for ``P0`` across 4 files.

    Return the warehouse and the expected ``(transaction_id, portfolio_id, external_id)`` extract.
    """
    portfolios = [portfolio(f"P{i}") for i in [0, 1, *range(390)]]
    portfolios += [portfolio(pid, external_id="second") for pid in ("P0", "P2")]
    portfolios += [portfolio(pid, external_id=None) for pid in ("P0", "P395")]
    tables = warehouse_of(
        portfolios=portfolios,
        transactions=[make_transaction(None, jan(2), 1, memo=MEMO)],
    )

    portfolio_ids = [f"P{1 + i % 400}" for i in range(8_000)]
    portfolio_ids += ["P0"] * pooled + [None, "unknown"] * (pooled // 8)
    keys_df = spark.createDataFrame(
        list(enumerate(portfolio_ids)), "id bigint, owner string"
    )
    template_df = tables["transactions"]
    key_cols = {"transaction_id": col("id"), "portfolio_id": col("owner")}
    df = (
        keys_df.crossJoin(broadcast(template_df))
        .withColumns(key_cols)
        .select(template_df.columns)
    )
    df.repartition(4).write.parquet(
        f"{tables.folder}/transactions.parquet", mode="append"
    )

    external_ids = {}
    for row in portfolios:
        external_ids.setdefault(row["portfolio_id"], set()).add(row["external_id"])
    expected = (
        (*txn, ext_id)
        for txn in enumerate(portfolio_ids)
        for ext_id in external_ids.get(txn[1], ())
        if ext_id
    )
    return tables, list(expected)


@pytest.mark.parametrize("pooled", [0, 2_400])
def test_large_ledger_is_enriched_in_bounded_partitions(
    spark, warehouse_of, output, small_tasks, pooled
):
    tables, expected = make_skewed_ledger(spark, warehouse_of, pooled)

    exported_df = extracts.export_transactions(tables, output)

    assert max_rows_per_file(exported_df) < 1_500
    assert exported_df.columns == [*tables["transactions"].columns, "external_id"]
    assert_rows(
        exported_df.select("transaction_id", "portfolio_id", "external_id", "memo"),
        [(*row, MEMO) for row in expected],
    )


def test_heavily_duplicated_rows_are_kept_and_not_shuffled(
    spark, warehouse_of, output, small_tasks
):
    duplicates = [make_transaction("P1", jan(2), 1, transaction_id=7)] * 3_000
    tables = warehouse_of(portfolios=[portfolio("P1")], transactions=duplicates)
    enriched_df = enriched_transactions(tables["transactions"], tables["portfolios"])

    assert (
        collect_task_metrics(spark, lambda: enriched_df.write.parquet(output)).shuffled
        < 10
    )
    assert_rows(
        enriched_df.select("transaction_id", "external_id"), [(7, "X1")] * 3_000
    )


def test_large_feed_batch_is_enriched_in_bounded_partitions(
    spark, warehouse_of, output, small_tasks
):
    tables, expected = make_skewed_ledger(spark, warehouse_of, pooled=400)
    feed = TransactionFeed(tables, output)

    result = feed.catch_up()

    assert (
        max_rows_per_file(spark.read.parquet(f"{feed.folder}/table/changes/*")) < 1_500
    )
    assert_rows(
        result.select("transaction_id", "portfolio_id", "external_id"), expected
    )


def test_broadcasting_ids_avoids_ledger_shuffle(
    spark, warehouse_of, configure, small_tasks
):
    tables, expected = make_skewed_ledger(spark, warehouse_of, pooled=2_400)
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})

    enriched_df = enriched_transactions(tables["transactions"], tables["portfolios"])

    assert physical_plan(enriched_df).count("FileScan parquet [transaction_id") == 1
    assert collect_task_metrics(spark, enriched_df.collect).shuffled < 1_000
    assert_rows(
        enriched_df.select("transaction_id", "portfolio_id", "external_id"), expected
    )


def single_split_conf(spark, folder):
    """Return a config that sets ``maxPartitionBytes`` to the cumulative returns table size."""
    size_bytes = Location(spark, f"{folder}/cumulative_returns.parquet").size()
    return {"spark.sql.files.maxPartitionBytes": str(size_bytes)}


@pytest.mark.parametrize("name", ["weekend_folded_returns", "return_reconciliation"])
def test_large_series_is_repartitioned_without_changing_results(
    spark, messy_folder, configure, name
):
    expected = collect_rows(PLANS[name](spark, messy_folder))
    configure(single_split_conf(spark, messy_folder))

    result = PLANS[name](spark, messy_folder)

    assert result.rdd.getNumPartitions() >= 32
    assert_rows(result, expected)


def test_lookups_and_bucketed_series_are_not_repartitioned(
    spark, messy_folder, configure, output
):
    unbucketed = Warehouse(spark, messy_folder)
    bucketed = bucketing.bucket_series(unbucketed, output, "large_", buckets=4)
    configure(single_split_conf(spark, messy_folder))

    assert (
        physical_plan(return_series(unbucketed["cumulative_returns"], ["P1"])).count(
            "Exchange"
        )
        == 1
    )
    assert "Exchange" not in physical_plan(
        to_daily_returns(bucketed["cumulative_returns"])
    )


@pytest.mark.parametrize("copies", [0, 20_000])
def test_large_batch_is_merged_in_balanced_partitions(
    spark, warehouse_of, output, monkeypatch, copies
):
    monkeypatch.setattr(loaded_ledger, "ROWS_PER_TASK", 1_000, raising=False)
    template_df = warehouse_of(transactions=[make_transaction("P1", jan(2), 1)])[
        "transactions"
    ]
    ids_df = spark.range(-copies, 8_000, numPartitions=1).selectExpr(
        "greatest(id, 0) AS id"
    )
    batch_df = replicate_transaction(template_df, ids_df)
    ledger = loaded_ledger.LoadedLedger(spark, output)

    metrics = collect_task_metrics(spark, lambda: ledger.load(batch_df))
    ledger.load(
        batch_df.withColumn("note", expr("if(transaction_id < 2, 'late', NULL)"))
    )

    assert (
        max_rows_per_file(spark.read.parquet(f"{ledger.folder}/added/changes/*"))
        < 1_200
    )
    assert metrics.shuffled < 10_000
    assert_rows(
        ledger.read().select("transaction_id", "note"),
        [(txn_id, "late" if txn_id < 2 else None) for txn_id in range(8_000)],
    )
