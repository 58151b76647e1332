"""Find top-ups omitted from the weekly compliance report and the reason for each omission."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, isnotnull, isnull, lit, when

from wealthloom.domain import Period
from wealthloom.operators.topups import (
    CASH_ACCOUNT_KEY,
    TopupPolicy,
    get_snapshot_navs,
    find_topups,
)


def find_unreported_topups(
    transactions: DataFrame,
    accounts: DataFrame,
    portfolios: DataFrame,
    navs: DataFrame,
    period: Period,
    policy: TopupPolicy = TopupPolicy(),
) -> DataFrame:
    """Return the top-ups from ``find_topups`` that are missing from their Monday's report.

    ``reason`` is the first report condition that fails. Only ``out_of_scope`` is an intended
    exclusion. ``deposit_on_report_date`` is a gap in the policy's rules, and the others indicate
    missing data: ``unknown_portfolio``, ``unknown_account`` and ``no_nav``.
    """

    def is_recent_or_null(date_column: str) -> Column:
        return ~(col(date_column) < date_sub("report_date", 7)).eqNullSafe(True)

    reason = (
        when(isnull("is_known"), "unknown_portfolio")
        .when(is_recent_or_null("covered_from"), "out_of_scope")
        .when(is_recent_or_null("reportable_from"), "unknown_account")
        .when(isnull("has_nav"), "no_nav")
        .when(
            col("latest_deposit_date") == col("report_date"), "deposit_on_report_date"
        )
    )
    snapshot_navs = get_snapshot_navs(navs, period, policy).withColumn(
        "has_nav", lit(True)
    )
    return (
        find_topups(transactions, period)
        .join(
            _earliest_creation_dates(portfolios, accounts, policy),
            "portfolio_id",
            "left",
        )
        .join(snapshot_navs, ["portfolio_id", "report_date"], "left")
        .select(
            "report_date",
            *CASH_ACCOUNT_KEY,
            "topup_date",
            "net_deposit",
            reason.alias("reason")
        )
        .filter(isnotnull("reason"))
    )


def _earliest_creation_dates(
    portfolios: DataFrame, accounts: DataFrame, policy: TopupPolicy
) -> DataFrame:
    """Return each portfolio's earliest in-scope creation date, overall and with a matching account.

    These two dates determine eligibility for every week, so multiple master rows cause no fan-out.
    """
    clients = accounts.select("account_id", lit(True).alias("has_client"))
    covered_created_dt = when(policy.covers_portfolio(), col("created_dt"))
    return (
        portfolios.join(clients, "account_id", "left")
        .groupBy("portfolio_id")
        .agg(
            lit(True).alias("is_known"),
            F.min(covered_created_dt).alias("covered_from"),
            F.min(when(col("has_client"), covered_created_dt)).alias("reportable_from"),
        )
    )
