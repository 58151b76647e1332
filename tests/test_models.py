"""Tests for held-out model accuracy against simple baselines, and for data leakage."""

import math
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from tests.support import deliveries as by_hand
from tests.support.compare import assert_rows, collect_rows
from tests.support.files import read_csv
from tests.support.tables import (
    jan,
    money,
    node,
    payload,
    series,
    read_table_rows,
    make_transaction,
)
from wealthloom import Period, Warehouse
from wealthloom.models import (
    allocation_clusters,
    potential_assets,
    risk_level,
    topup_propensity,
)
from wealthloom.models.regression import MODEL_DIR, SCORES_DIR, predict
from wealthloom.plans import models as plans

QUARTER = Period(date(2023, 10, 1), date(2023, 12, 31))
CLUSTER_DAY = date(2023, 9, 30)


@pytest.fixture
def sample(spark, sample_folder):
    return Warehouse(spark, sample_folder(0.1))


def read_scores(output, model_name):
    header, (row,) = read_csv(Path(output, model_name, SCORES_DIR))
    return dict(zip(header, map(float, row)))


def mean_absolute_errors(split, label, prediction):
    """Return the test-set MAE of the predictions and of a training-median baseline."""
    is_test = split == "test"
    train_median = label[split == "train"].median()
    return (label - prediction)[is_test].abs().mean(), (label - train_median)[
        is_test
    ].abs().mean()


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def scatter(clusters):
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_risk_level_model_beats_median_baseline(sample, output):
    returns_df = sample["daily_returns"]
    benchmarks_df = sample["benchmark_returns"]
    result_df = risk_level.predict_risk_levels(
        returns_df, sample["portfolios"], benchmarks_df, output
    )
    pdf = result_df.toPandas()

    model_mae, baseline_mae = mean_absolute_errors(
        pdf.split, pdf.risk_level, pdf.predicted_risk
    )
    assert model_mae < 0.4 * baseline_mae
    assert pdf.predicted_risk.between(10, 100).all()
    assert read_scores(output, risk_level.NAME)["model_error"] == pytest.approx(
        model_mae
    )

    model = PipelineModel.load(f"{output}/{risk_level.NAME}/{MODEL_DIR}")
    rescored_df = predict(
        model,
        risk_level.return_features(returns_df, benchmarks_df),
        risk_level.RISK_RANGE,
    )
    assert dict(
        collect_rows(rescored_df.select("portfolio_id", "prediction"))
    ) == pytest.approx(dict(zip(pdf.portfolio_id, pdf.predicted_risk)))


def test_asset_model_beats_baseline_without_label_leakage(sample, output):
    def estimate_assets(accounts_df):
        tables = sample["portfolios"], sample["transactions"]
        result_df = potential_assets.estimate_assets(accounts_df, *tables, output)
        return result_df.orderBy("account_id").toPandas()

    pdf = estimate_assets(sample["accounts"])
    labelled_pdf = pdf[pdf.split != "unlabelled"]
    log_label = labelled_pdf.potential_assets.map(math.log)
    log_prediction = np.log(labelled_pdf.estimated_assets)
    model_mae, baseline_mae = mean_absolute_errors(
        labelled_pdf.split, log_label, log_prediction
    )
    assert model_mae < 0.85 * baseline_mae
    assert read_scores(output, potential_assets.MODEL_NAME)[
        "model_error"
    ] == pytest.approx(model_mae)

    factor = when(col("account_id").rlike("[0-9]$"), 1_000).otherwise(1)
    perturbed_df = sample["accounts"].withColumn(
        "potential_assets", col("potential_assets") * factor
    )
    assert list(estimate_assets(perturbed_df).estimated_assets) == pytest.approx(
        list(pdf.estimated_assets)
    )


def test_topup_model_beats_recent_deposit_count_baseline(sample, output):
    pdf = topup_propensity.predict_topups(
        sample["transactions"], QUARTER, output
    ).toPandas()

    model_auc = area_under_roc(pdf.deposited, pdf.probability)
    baseline_auc = area_under_roc(pdf.deposited, pdf.recent_deposits)
    assert model_auc > baseline_auc
    assert ((pdf.probability - pdf.deposited) ** 2).mean() < 0.5 * pdf.deposited.var()
    scores = read_scores(output, topup_propensity.NAME)
    assert scores["model_auc"] == pytest.approx(model_auc, abs=1e-3)
    assert scores["baseline_auc"] == pytest.approx(baseline_auc, abs=1e-3)
    assert PipelineModel.load(f"{output}/{topup_propensity.NAME}/{MODEL_DIR}").stages


def test_topup_labels_and_deposit_counts_on_messy_data(spark, messy_folder):
    deposits = defaultdict(dict)
    for row in read_table_rows(messy_folder, "transactions"):
        portfolio_id, day = row["portfolio_id"], row["transaction_dt"]
        if row["transaction_type"] == "Deposit" and None not in (portfolio_id, day):
            deposits[portfolio_id][row["transaction_id"]] = day
    expected = []
    for week_start in (date(2023, 10, 2) + timedelta(weeks=week) for week in range(13)):
        for portfolio_id, deposit_dates in deposits.items():
            offsets = [(day - week_start).days for day in deposit_dates.values()]
            deposited = any(0 <= offset < 7 for offset in offsets)
            if min(offsets) < 0:
                expected.append(
                    (
                        week_start,
                        portfolio_id,
                        deposited,
                        sum(-91 <= n < 0 for n in offsets),
                    )
                )

    result_df = plans.topup_propensity_model(spark, messy_folder)

    assert_rows(
        result_df.where("probability BETWEEN 0 AND 1").drop("probability"), expected
    )


def test_topup_features_use_only_prior_weeks(spark, messy_folder):
    week_start = date(2023, 10, 23)
    transactions_df = Warehouse(spark, messy_folder)["transactions"]

    def build_features(df):
        examples_df = topup_propensity.weekly_examples(
            df, Period(week_start, week_start)
        )
        return examples_df.drop("deposited")

    assert_rows(
        build_features(transactions_df),
        collect_rows(
            build_features(transactions_df.where(col("transaction_dt") < week_start))
        ),
    )


def test_clusters_have_lower_sse_than_equity_weight_quantiles(sample, output):
    result_df = allocation_clusters.fit_clusters(
        sample["allocation_records"], CLUSTER_DAY, output
    )

    rows = sorted(
        result_df.collect(), key=lambda row: (row.weights[0], row.portfolio_id)
    )
    vectors = np.array([row.weights for row in rows])
    cluster_ids = np.array([row.cluster for row in rows])
    assert set(cluster_ids) == set(range(8))
    model_sse = scatter(vectors[cluster_ids == cluster_id] for cluster_id in range(8))
    assert model_sse < scatter(np.array_split(vectors, 8))

    centres = allocation_clusters.load_centres(sample.spark, output)
    reassigned_df = allocation_clusters.assign_clusters(
        result_df.drop("cluster"), centres
    )
    assert_rows(reassigned_df, collect_rows(result_df))


def test_cluster_vectors_on_messy_data(spark, messy_folder):
    expected = {}
    for row in read_table_rows(messy_folder, "allocation_records"):
        lines = by_hand.parse_asset_classes(by_hand.parse_root(row["payload"]))
        totals = [
            sum(value or 0 for _, name, value in lines if name == asset_class)
            for asset_class in allocation_clusters.ASSET_CLASSES
        ]
        if row["snapshot_dt"] == CLUSTER_DAY and sum(totals) > 0:
            expected[row["portfolio_id"]] = [total / sum(totals) for total in totals]

    result_df = plans.allocation_clusters(spark, messy_folder)

    assert_rows(
        result_df.where("cluster BETWEEN 0 AND 7").drop("cluster"), expected.items()
    )


def test_models_handle_empty_training_set(spark, warehouse_of):
    returns_by_day = dict.fromkeys(
        (jan(1) + timedelta(days=offset) for offset in range(60)), 0.01
    )
    folder = warehouse_of(
        accounts=[{"account_id": "A1", "potential_assets": money(5)}],
        daily_returns=series("P1", "daily_return", returns_by_day),
        transactions=[make_transaction("P1", date(2023, 12, 24), 1)],
    ).folder

    assert_rows(
        plans.potential_assets_model(spark, folder), [("A1", money(5), "test", None)]
    )
    assert_rows(
        plans.risk_level_model(spark, folder), [("P1", None, "unlabelled", 55.0)]
    )
    assert_rows(
        plans.topup_propensity_model(spark, folder),
        [(date(2023, 12, 25), "P1", False, 1, 1 / 13)],
    )
    assert_rows(plans.allocation_clusters(spark, folder), [])


def test_models_handle_single_training_example(spark, warehouse_of):
    cash_payload = payload(node("Total", 1, node("Cash", 1)))
    folder = warehouse_of(
        accounts=[{"account_id": "A", "potential_assets": money(1)}],
        transactions=[make_transaction("P1", date(2023, 9, 24), 1)],
        allocation_records=[
            {"portfolio_id": "P1", "snapshot_dt": CLUSTER_DAY, "payload": cash_payload}
        ],
    ).folder

    assert_rows(
        plans.potential_assets_model(spark, folder), [("A", money(1), "train", 1.0)]
    )
    assert (
        plans.topup_propensity_model(spark, folder).where("probability < 0.5").count()
        == 13
    )
    assert_rows(
        plans.allocation_clusters(spark, folder), [("P1", [0, 0, 0, 0, 1, 0], 0)]
    )


def test_predicts_high_risk_for_volatile_portfolio(sample, warehouse_of, output):
    returns_by_day = {
        date(2023, 1, 1) + timedelta(offset): 0.03 * (-1) ** offset
        for offset in range(90)
    }
    volatile_df = warehouse_of(
        daily_returns=series("wild", "daily_return", returns_by_day)
    )["daily_returns"]
    returns_df = sample["daily_returns"].union(volatile_df)
    benchmarks_df = sample["benchmark_returns"]

    result_df = risk_level.predict_risk_levels(
        returns_df, sample["portfolios"], benchmarks_df, output
    )

    assert result_df.where("portfolio_id = 'wild'").first().predicted_risk >= 90
