"""Data quality checks for source defects that silently drop, duplicate or distort report rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    lag,
    lit,
    when,
)

from wealthloom.domain import COHORT_KEY, PORTFOLIO_DAY_KEY
from wealthloom.functions.dates import month_start
from wealthloom.functions.numbers import is_finite
from wealthloom.operators.ledger import DEPOSIT, WITHDRAWAL, is_type
from wealthloom.operators.master import id_pairs, known_ids, portfolio_cohorts
from wealthloom.operators.performance import levels
from wealthloom.operators.series import (
    portfolio_date_window,
    finite_returns,
    get_non_null_navs,
    align_series,
    deduplicate_twrs,
)
from wealthloom.operators.skew import compute_exact_medians
from wealthloom.scratch import materialize

# Returns are stored with few decimals, so differences often fall exactly on a threshold.
# These tolerances prevent floating-point error from changing the result in those cases.
_BREAK_TOLERANCE = 1e-10
_OUTLIER_TOLERANCE = 1e-9


def audit(
    portfolios: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    cumulative_returns: DataFrame,
    navs: DataFrame,
    daily_rosters: DataFrame,
) -> DataFrame:
    """Run ten checks and return ``(check_name, failures)``. Each large table is scanned once."""
    results = [
        _check_master(portfolios),
        _count_failures(
            id_pairs(portfolios).groupBy("external_id").count(),
            external_ids_shared=col("count") > 1,
        ),
        _count_failures(
            _unmatched_keys(portfolios, accounts, "account_id"),
            accounts_unknown=lit(True),
        ),
        _check_ledger(transactions, portfolios),
        _check_series(cumulative_returns, navs),
        _count_failures(
            _unmatched_keys(daily_rosters, portfolios, "external_id"),
            roster_ids_unknown=lit(True),
        ),
    ]
    return reduce(DataFrame.unionByName, results)


def _check_master(portfolios: DataFrame) -> DataFrame:
    versions = (
        portfolios.distinct()
        .groupBy("portfolio_id")
        .agg(count("*").alias("versions"), count("external_id").alias("mapped"))
    )
    return _count_failures(
        versions,
        portfolios_conflicting=col("versions") > 1,
        portfolios_unmapped=col("mapped") == 0,
    )


def _check_ledger(transactions: DataFrame, portfolios: DataFrame) -> DataFrame:
    amount = col("amount")
    has_wrong_sign = (is_type(DEPOSIT) & (amount < 0)) | (
        is_type(WITHDRAWAL) & (amount > 0)
    )
    per_portfolio = (
        transactions.groupBy(
            "transaction_id", "portfolio_id", has_wrong_sign.alias("wrong_sign")
        )
        .count()
        .groupBy("portfolio_id")
        .agg(
            count("*").alias("bookings"),
            F.sum(col("count") - 1).alias("copies"),
            count_if("wrong_sign").alias("wrong_signs"),
        )
    )
    return _count_failures(
        per_portfolio.join(
            known_ids(portfolios, "portfolio_id"), "portfolio_id", "left"
        ),
        transactions_repeated=col("copies"),
        transactions_orphaned=when(col("is_known").isNull(), col("bookings")),
        transactions_wrong_sign=col("wrong_signs"),
    )


def _check_series(cumulative_returns: DataFrame, navs: DataFrame) -> DataFrame:
    return _count_failures(
        deduplicate_twrs(cumulative_returns).join(
            get_non_null_navs(navs), list(PORTFOLIO_DAY_KEY), "left"
        ),
        returns_unusable=col("twr").isNull() | (col("twr") <= -1),
        returns_without_nav=col("nav").isNull(),
    )


def _unmatched_keys(df: DataFrame, reference_df: DataFrame, join_key: str) -> DataFrame:
    """Return the distinct non-null keys in ``df`` that are missing from ``reference_df``."""
    keys = df.select(join_key).dropna().distinct()
    return keys.join(reference_df.select(join_key).distinct(), join_key, "left_anti")


def _count_failures(df: DataFrame, **checks: Column) -> DataFrame:
    """Return one row per check, summing its failure condition or count over ``df``."""
    totals = (
        coalesce(F.sum(failures.cast("bigint")), lit(0)).alias(name)
        for name, failures in checks.items()
    )
    return df.agg(*totals).unpivot([], list(checks), "check_name", "failures")


def return_reconciliation(
    cumulative_returns: DataFrame, daily_returns: DataFrame, tolerance: float = 0.0005
) -> DataFrame:
    """Reconcile stored daily returns against the cumulative series, per portfolio and month."""
    stored = daily_returns.filter(is_finite("daily_return")).select(
        *PORTFOLIO_DAY_KEY, "daily_return"
    )
    is_consecutive = lag("dt").over(portfolio_date_window()) == date_sub("dt", 1)
    implied = when(
        is_consecutive, col("level") / lag("level").over(portfolio_date_window()) - 1
    )
    aligned = align_series(
        levels(cumulative_returns), stored.toDF(*PORTFOLIO_DAY_KEY, "stored")
    )
    aligned = aligned.withColumn("implied", implied)
    has_implied = col("implied").isNotNull()
    has_stored = col("stored").isNotNull()
    difference = F.abs(col("implied") - col("stored"))
    return (
        aligned.filter(has_implied | has_stored)
        .groupBy("portfolio_id", month_start("dt").alias("month"))
        .agg(
            count(difference).alias("compared_days"),
            count_if(~has_stored).alias("implied_only_days"),
            count_if(~has_implied).alias("stored_only_days"),
            count_if(difference > tolerance + _BREAK_TOLERANCE).alias("break_days"),
            F.max(difference).alias("max_difference"),
        )
    )


def return_outliers(
    daily_returns: DataFrame,
    portfolios: DataFrame,
    *,
    min_distance: float = 0.005,
    mad_multiplier: float = 6,
    min_peers: int = 3,
) -> DataFrame:
    """Find outliers among each cohort's daily returns, which are likely pricing errors.

    An outlier differs from its cohort's median for the day by more than ``min_distance`` and
    by more than ``mad_multiplier`` median absolute deviations (MAD). Both medians are exact.
    """
    group_keys = ["dt", *COHORT_KEY]
    returns = materialize(
        finite_returns(daily_returns).join(
            portfolio_cohorts(portfolios), "portfolio_id"
        )
    )
    medians = materialize(
        compute_exact_medians(returns, group_keys, "daily_return")
        .filter(col("value_count") >= min_peers)
        .select(*group_keys, col("median").alias("cohort_median"))
    )
    distance = F.abs(col("daily_return") - col("cohort_median"))
    distances = returns.join(medians, group_keys).withColumn("distance", distance)
    median_deviations = compute_exact_medians(distances, group_keys, "distance").select(
        *group_keys, col("median").alias("median_deviation")
    )
    return (
        distances.filter(col("distance") > min_distance + _OUTLIER_TOLERANCE)
        .join(median_deviations, group_keys)
        .filter(
            col("distance")
            > mad_multiplier * col("median_deviation") + _OUTLIER_TOLERANCE
        )
        .select(
            *group_keys,
            "portfolio_id",
            "daily_return",
            "cohort_median",
            "median_deviation",
        )
    )
