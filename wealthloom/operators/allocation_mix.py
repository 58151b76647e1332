"""Asset-class mixes of portfolios and cohorts, and how far they stray from the model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    struct,
    transform_values,
    when,
)

from wealthloom.domain import COHORT_KEY
from wealthloom.functions.cohorts import cohort_label
from wealthloom.functions.numbers import array_sum
from wealthloom.operators.allocations import SNAPSHOT_KEY, top_level
from wealthloom.operators.master import portfolio_cohorts, resolve_portfolio_ids
from wealthloom.scratch import materialize


def class_totals(records: DataFrame) -> DataFrame:
    """The ``value`` per snapshot and ``class_name``, over the lines that have both."""
    lines = top_level(records).dropna(subset=["class_name", "value"])
    return lines.groupBy(*SNAPSHOT_KEY, "class_name").agg(F.sum("value").alias("value"))


def class_weights(totals: DataFrame) -> DataFrame:
    """``class_totals`` as one map of ``weights`` per snapshot whose total is positive."""
    entries = collect_list(struct("class_name", "value"))
    weights = transform_values("values", lambda _, value: value / col("total"))
    return (
        totals.groupBy(*SNAPSHOT_KEY)
        .agg(map_from_entries(entries).alias("values"), F.sum("value").alias("total"))
        .filter(col("total") > 0)
        .select(*SNAPSHOT_KEY, weights.alias("weights"))
    )


def cohort_mix(records: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Each cohort's total per asset class and snapshot day, and the class's share of all."""
    mix = (
        class_totals(records)
        .join(portfolio_cohorts(portfolios), "portfolio_id")
        .groupBy("snapshot_dt", *COHORT_KEY, "class_name")
        .agg(F.sum("value").alias("total_value"), count("*").alias("portfolio_count"))
    )
    whole = F.sum("total_value").over(Window.partitionBy("snapshot_dt", *COHORT_KEY))
    return mix.withColumn("share", when(whole > 0, col("total_value") / whole))


def drift_from_model(
    records: DataFrame, portfolios: DataFrame, model_labels: DataFrame
) -> DataFrame:
    """``drift``: the share of a portfolio that must move to match its cohort's model portfolio.

    ``model_labels`` gives each cohort's ``label`` the ``external_id`` of its model.
    """
    # Known to be few, the models are broadcast: no payload is shuffled, and no cohort gathered.
    models = resolve_portfolio_ids(model_labels, portfolios).select(
        "label", "portfolio_id"
    )
    models = materialize(models)
    targets = materialize(
        class_weights(class_totals(records.join(models, "portfolio_id", "left_semi")))
        .join(models, "portfolio_id")
        .withColumnsRenamed(
            {"portfolio_id": "model_portfolio_id", "weights": "model_weights"}
        )
    )
    differences = map_values(
        map_zip_with("weights", "model_weights", _abs_weight_difference)
    )
    return (
        class_weights(class_totals(records))
        .join(
            portfolio_cohorts(portfolios).withColumn("label", cohort_label()),
            "portfolio_id",
        )
        .join(targets, ["label", "snapshot_dt"])
        .withColumn("drift", array_sum(differences) / 2)
        .select(
            "portfolio_id", *COHORT_KEY, "snapshot_dt", "model_portfolio_id", "drift"
        )
    )


def _abs_weight_difference(_: Column, own: Column, model: Column) -> Column:
    return F.abs(coalesce(own, lit(0.0)) - coalesce(model, lit(0.0)))
