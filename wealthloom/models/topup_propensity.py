"""Predict each portfolio's probability of a deposit in the coming week, for planning reviews.

Most repeat deposits come from weekly or monthly savings plans, so the features capture both.
"""

from datetime import timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    log1p,
    var_pop,
    when,
)

from wealthloom.domain import Period
from wealthloom.functions.dates import date_sequence, in_period, week_start
from wealthloom.models.regression import MODEL_DIR, SCORES_DIR
from wealthloom.operators.ledger import DEPOSIT, is_type
from wealthloom.scratch import materialize
from wealthloom.sources.exports import CsvExport, ModelExport

NAME = "topup_propensity"
TRAINING_WEEKS = 39
FEATURES = (
    "log_recent_deposits",
    "quarter_activity",
    "month_activity",
    "monthly_echoes",
)

_WEEK_KEY = ("portfolio_id", "week_start")
_LOOKBACK_WEEKS = 13
_LAG_MONTHS = [1, 2, 3]


def weekly_examples(transactions: DataFrame, period: Period) -> DataFrame:
    """Build ``FEATURES`` and the ``deposited`` label per Monday and portfolio with a prior deposit.

    Features use only deposits dated before that Monday.
    """
    deposits = transactions.filter(is_type(DEPOSIT)).select(
        "transaction_id", "portfolio_id", "transaction_dt"
    )
    daily_counts = (
        deposits.dropna().distinct().groupBy("portfolio_id", "transaction_dt").count()
    )
    weekly_counts = (
        _week_grid(daily_counts, period)
        .join(_weekly_signals(daily_counts), list(_WEEK_KEY), "left")
        .fillna(0, subset=["deposits", "monthly_echoes"])
    )

    def trailing_sum(value: Column, num_weeks: int) -> Column:
        window = Window.partitionBy("portfolio_id").orderBy("week_start")
        return F.sum(value).over(window.rowsBetween(-num_weeks, -1))

    has_deposit = col("deposits") > 0
    recent_deposits = trailing_sum(col("deposits"), _LOOKBACK_WEEKS)
    examples = weekly_counts.select(
        "week_start",
        "portfolio_id",
        has_deposit.alias("deposited"),
        recent_deposits.alias("recent_deposits"),
        log1p(recent_deposits).alias("log_recent_deposits"),
        (
            trailing_sum(has_deposit.cast("int"), _LOOKBACK_WEEKS) / _LOOKBACK_WEEKS
        ).alias("quarter_activity"),
        (trailing_sum(has_deposit.cast("int"), 4) / 4).alias("month_activity"),
        "monthly_echoes",
    )
    return examples.filter(
        in_period("week_start", period) & col("recent_deposits").isNotNull()
    )


def _week_grid(daily_counts: DataFrame, period: Period) -> DataFrame:
    """Generate a row per week since each portfolio's first deposit, bounded by the lookback."""
    lookback_start = lit(period.start - timedelta(weeks=_LOOKBACK_WEEKS))
    first_week = greatest(week_start(F.min("transaction_dt")), lookback_start)
    weeks = explode(date_sequence("first_week", lit(period.end), step=7))
    return (
        daily_counts.groupBy("portfolio_id")
        .agg(first_week.alias("first_week"))
        .filter(col("first_week") <= period.end)
        .select("portfolio_id", weeks.alias("week_start"))
    )


def _weekly_signals(daily_counts: DataFrame) -> DataFrame:
    """Count each week's deposits and the lagged months with a deposit on those days of the month."""
    months_ago = col("months_ago")
    matching_months = sum(F.max((months_ago == lag).cast("int")) for lag in _LAG_MONTHS)
    return (
        daily_counts.withColumn("months_ago", explode(lit([0, *_LAG_MONTHS])))
        .withColumn("week_start", week_start(add_months("transaction_dt", months_ago)))
        .groupBy(*_WEEK_KEY)
        .agg(
            F.sum(when(months_ago == 0, col("count"))).alias("deposits"),
            matching_months.alias("monthly_echoes"),
        )
    )


def predict_topups(
    transactions: DataFrame,
    period: Period,
    output_dir: str,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Train on the weeks before ``period`` and predict a ``probability`` for each Monday in it.

    The training set is each portfolio's last ``training_weeks`` Mondays before the period. Older
    weeks only contribute to features. More weeks give a more stable model, fewer a more current
    one. With no training data, the probability is the fraction of recent weeks with a deposit.
    """
    artifact_dir = f"{output_dir}/{NAME}"
    scoring_period = period.monday_to_monday()
    full_period = Period(
        scoring_period.start - timedelta(weeks=training_weeks), scoring_period.end
    )
    examples = materialize(weekly_examples(transactions, full_period)).withColumn(
        "label", col("deposited").cast("double")
    )
    in_scoring_period = in_period("week_start", scoring_period)
    scoring_examples = examples.filter(in_scoring_period)
    # The features have low cardinality, so grouping gives the optimiser a small table to scan.
    train = materialize(
        examples.filter(~in_scoring_period).groupBy(*FEATURES, "label").count()
    )

    if train.isEmpty():
        predictions = scoring_examples.withColumn(
            "probability", col("quarter_activity")
        )
    else:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        classifier = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4)
        model = Pipeline(stages=[assembler, classifier]).fit(train)
        ModelExport(train.sparkSession, artifact_dir, MODEL_DIR).save(model)
        probability = vector_to_array(col("probability"))[1]
        predictions = model.transform(scoring_examples).withColumn(
            "probability", probability
        )

    CsvExport(transactions.sparkSession, artifact_dir, SCORES_DIR).save(
        _scores(predictions)
    )
    return predictions.select(
        "week_start", "portfolio_id", "deposited", "recent_deposits", "probability"
    )


def _scores(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error for the model and its baselines.

    The AUC baseline ranks by recent deposit count. The error baseline is the best constant.
    """

    def area_under_roc(score_column: str) -> Column:
        grouped = predictions.groupBy(
            "label", col(score_column).cast("double").alias("rawPrediction")
        )
        return lit(
            BinaryClassificationEvaluator(weightCol="count").evaluate(grouped.count())
        )

    return predictions.agg(
        count("*").alias("rows"),
        area_under_roc("probability").alias("model_auc"),
        area_under_roc("recent_deposits").alias("baseline_auc"),
        avg((col("probability") - col("label")) ** 2).alias("model_squared_error"),
        var_pop("label").alias("baseline_squared_error"),
    )
