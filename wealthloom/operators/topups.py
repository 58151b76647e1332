"""Weekly top-up monitoring that checks clients' net deposits against their declared assets.

Each report is dated on a Monday and covers all history through that day. Instead of joining
each transaction to every later Monday, it is assigned to the first report that includes it and
carried forward by running totals. A multi-year backfill therefore scans and shuffles the ledger
only once, the same as a single-week run.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    weekday,
    when,
)

from wealthloom.domain import Period
from wealthloom.functions.dates import (
    MONDAY,
    date_sequence,
    in_period,
    monday_after,
    monday_on_or_after,
)
from wealthloom.functions.numbers import MONEY_TOTAL_TYPE, zero_amount
from wealthloom.operators.ledger import DEPOSIT, WEALTH, WITHDRAWAL, is_type
from wealthloom.operators.master import distinct_attributes
from wealthloom.operators.series import deduplicate_navs

BREACH = 0
WITHIN_LIMIT = 1
CASH_ACCOUNT_KEY = ("portfolio_id", "bank_account")
REPORT_KEY = ("report_date", *CASH_ACCOUNT_KEY, "account_id", "created_dt")
REPORT_SCHEMA = (
    "report_date date, portfolio_id string, bank_account string, account_id string, "
    "created_dt date, net_deposit decimal(28,2), potential_assets decimal(18,2), "
    "snapshot_nav decimal(18,2), latest_deposit_date date, check_flag int"
)


@dataclass(frozen=True)
class TopupPolicy:
    """Rules for which portfolios are monitored and how far deposits may exceed declared assets."""

    business_line: str = WEALTH
    created_from: date = date(2022, 10, 3)
    min_current_nav: Decimal | int = 2_000
    tolerance: Decimal | int = 5_000
    nav_lag_days: int = 2

    def covers_portfolio(self) -> Column:
        """Return the filter for monitored portfolios. Uses current NAV, not the snapshot NAV."""
        return (
            (col("business_line") == self.business_line)
            & (col("current_nav") > self.min_current_nav)
            & (col("created_dt") >= self.created_from)
        )

    def check_flag(self) -> Column:
        """``BREACH`` or ``WITHIN_LIMIT``; a client who declared nothing counts as owning 0."""
        limit = coalesce("potential_assets", zero_amount()) + lit(self.tolerance)
        return when(col("net_deposit") > limit, BREACH).otherwise(WITHIN_LIMIT)


def aggregate_weekly_activity(
    transactions: DataFrame, period: Period, point_in_time: bool = False
) -> DataFrame:
    """Aggregate new transactions per portfolio, bank account and report Monday (``week``).

    All earlier history is assigned to the period's first Monday. With ``point_in_time``, each
    report includes only rows loaded on or before its report date.
    """
    return combine_activity(
        _build_activity_entries(transactions, period, point_in_time)
    )


def _build_activity_entries(
    transactions: DataFrame, period: Period, point_in_time: bool = False
) -> DataFrame:
    report_period = period.monday_to_monday()
    visible_from = col("transaction_dt")
    if point_in_time:
        visible_from = greatest(visible_from, col("loaded_at").cast("date"))
    is_cash_flow = is_type(DEPOSIT, WITHDRAWAL)
    # Other transaction types contribute 0, so their duplicates do not affect totals. They make up
    # most of the ledger, and nulling their IDs reduces them to one row per week before the shuffle.
    entries = (
        transactions.filter(col("portfolio_id").isNotNull())
        .filter(
            (col("transaction_dt") <= report_period.end)
            & (visible_from <= report_period.end)
        )
        .select(
            *CASH_ACCOUNT_KEY,
            greatest(monday_on_or_after(visible_from), lit(report_period.start)).alias(
                "week"
            ),
            when(is_cash_flow, col("transaction_id")).alias("flow_id"),
            when(is_cash_flow, col("amount"))
            .otherwise(zero_amount())
            .alias("net_deposit"),
            when(is_type(DEPOSIT), col("transaction_dt")).alias("first_deposit_date"),
        )
        .distinct()
    )
    return entries.withColumn("latest_deposit_date", col("first_deposit_date"))


def combine_activity(partial_activity: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge weekly activity from disjoint subsets of the ledger, adding any ``extra_aggs``."""
    return partial_activity.groupBy(*CASH_ACCOUNT_KEY, "week").agg(
        F.min("first_deposit_date").alias("first_deposit_date"),
        F.max("latest_deposit_date").alias("latest_deposit_date"),
        F.sum("net_deposit").alias("net_deposit"),
        *extra_aggs,
    )


def _compute_cumulative_activity(activity: DataFrame, period: Period) -> DataFrame:
    """Compute cumulative metrics, with each row valid from ``week`` through ``last_week``."""
    account_window = Window.partitionBy(*CASH_ACCOUNT_KEY).orderBy("week")
    valid_through = date_sub(lead("week").over(account_window), 7)
    cumulative = activity.select(
        *activity.drop(
            "first_deposit_date", "latest_deposit_date", "net_deposit"
        ).columns,
        coalesce(valid_through, lit(period.monday_to_monday().end)).alias("last_week"),
        F.min("first_deposit_date").over(account_window).alias("first_deposit_date"),
        F.max("latest_deposit_date").over(account_window).alias("latest_deposit_date"),
        F.sum("net_deposit")
        .over(account_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("net_deposit"),
    )
    has_topup = ~col("first_deposit_date").eqNullSafe(col("latest_deposit_date"))
    return cumulative.withColumn("has_topup", has_topup)


def net_deposits(transactions: DataFrame, period: Period) -> DataFrame:
    """Return first and latest deposit dates and cumulative net deposits as of each Monday."""
    cumulative = _compute_cumulative_activity(
        aggregate_weekly_activity(transactions, period), period
    )
    report_date = explode(date_sequence("week", "last_week", step=7)).alias(
        "report_date"
    )
    return cumulative.select(report_date, "*").drop("week", "last_week")


def find_topups(transactions: DataFrame, period: Period) -> DataFrame:
    """Find cash accounts with a repeat deposit in the seven days before each Monday.

    ``topup_date`` is the date of the latest such deposit. The other metrics include the Monday
    itself.
    """
    deposit_date = col("latest_deposit_date")
    week = col("week")
    midweek_deposit = F.max(when(deposit_date < week, deposit_date)).alias(
        "midweek_deposit"
    )
    cumulative = _compute_cumulative_activity(
        combine_activity(
            _build_activity_entries(transactions, period), midweek_deposit
        ),
        period,
    )
    previous_deposit_date = F.lag(deposit_date).over(
        Window.partitionBy(*CASH_ACCOUNT_KEY).orderBy("week")
    )
    # A Monday deposit belongs to the next report, even if that week has no other transactions.
    report_candidates = array(
        struct(week.alias("report_date"), col("before_monday").alias("topup_date")),
        struct(
            date_add(week, 7).alias("report_date"), deposit_date.alias("topup_date")
        ),
    )
    return (
        cumulative.withColumn(
            "before_monday", greatest(previous_deposit_date, "midweek_deposit")
        )
        .select("*", inline(report_candidates))
        .filter(col("report_date") <= least("last_week", date_add("topup_date", 7)))
        .filter(col("topup_date") > col("first_deposit_date"))
        .select(
            "report_date",
            *CASH_ACCOUNT_KEY,
            "topup_date",
            "latest_deposit_date",
            "net_deposit",
        )
    )


def account_snapshot(
    accounts: DataFrame,
    portfolios: DataFrame,
    navs: DataFrame,
    period: Period,
    policy: TopupPolicy = TopupPolicy(),
) -> DataFrame:
    """Return portfolios created before each Monday, with their NAVs and declared client assets."""
    master = (
        portfolios.filter(col("business_line") == policy.business_line)
        .select("account_id", "portfolio_id", "created_dt", "current_nav")
        .distinct()
    )
    return (
        _with_assets_and_navs(master, accounts, navs, period, policy)
        .filter(col("created_dt") < col("report_date"))
        .select("report_date", *master.columns, "potential_assets", "snapshot_nav")
    )


def get_monitored_portfolios(
    accounts: DataFrame,
    portfolios: DataFrame,
    navs: DataFrame,
    period: Period,
    policy: TopupPolicy = TopupPolicy(),
) -> DataFrame:
    """Return portfolios that are covered by the policy and over a week old as of each Monday."""
    master = (
        portfolios.filter(policy.covers_portfolio())
        .select("account_id", "portfolio_id", "created_dt")
        .distinct()
    )
    meets_min_age = col("created_dt") < date_sub("report_date", 7)
    return _with_assets_and_navs(master, accounts, navs, period, policy).filter(
        meets_min_age
    )


def _with_assets_and_navs(
    master: DataFrame,
    accounts: DataFrame,
    navs: DataFrame,
    period: Period,
    policy: TopupPolicy,
) -> DataFrame:
    declared_assets = accounts.select("account_id", "potential_assets")
    snapshots = get_snapshot_navs(navs, period, policy)
    return master.join(declared_assets, "account_id").join(snapshots, "portfolio_id")


def get_snapshot_navs(
    navs: DataFrame, period: Period, policy: TopupPolicy
) -> DataFrame:
    """Return NAVs dated exactly ``nav_lag_days`` before each report, without forward filling."""
    lag = timedelta(days=policy.nav_lag_days)
    report_date = date_add("dt", policy.nav_lag_days)
    in_lagged_period = in_period("dt", Period(period.start - lag, period.end - lag))
    return deduplicate_navs(
        navs.filter(in_lagged_period & (weekday(report_date) == MONDAY))
    ).select(
        "portfolio_id",
        report_date.alias("report_date"),
        col("nav").alias("snapshot_nav"),
    )


def find_topup_candidates(
    activity: DataFrame, monitored: DataFrame, period: Period
) -> DataFrame:
    """Find monitored portfolios whose weekly activity shows a repeat deposit in the prior week.

    A deposit is reported on the following Monday, provided it is still the latest deposit on
    that date. A deposit on the Monday itself therefore defers the portfolio by a week.
    """
    return (
        _compute_cumulative_activity(activity, period)
        .withColumn("report_date", monday_after("latest_deposit_date"))
        .filter(
            col("has_topup") & col("report_date").between(col("week"), col("last_week"))
        )
        .join(monitored, ["portfolio_id", "report_date"])
    )


def check_topup_limits(
    candidates: DataFrame, policy: TopupPolicy = TopupPolicy()
) -> DataFrame:
    """Build report rows from top-up candidates, checking each against its client's limit."""
    return candidates.select(
        *REPORT_KEY,
        "net_deposit",
        coalesce("potential_assets", zero_amount()).alias("potential_assets"),
        "snapshot_nav",
        "latest_deposit_date",
        policy.check_flag().alias("check_flag"),
    )


def build_topup_history(
    transactions: DataFrame,
    accounts: DataFrame,
    portfolios: DataFrame,
    navs: DataFrame,
    period: Period,
    policy: TopupPolicy = TopupPolicy(),
    point_in_time: bool = False,
) -> DataFrame:
    """Build the top-up report for every Monday in the period.

    With ``point_in_time``, each report uses only the transactions and NAVs loaded on or before
    its report date.
    """
    if point_in_time:
        navs = navs.filter(
            col("loaded_at").cast("date") <= date_add("dt", policy.nav_lag_days)
        )
    monitored = get_monitored_portfolios(accounts, portfolios, navs, period, policy)
    activity = aggregate_weekly_activity(transactions, period, point_in_time)
    # Catalyst pushes this semi join down to the scan only if the IDs are broadcastable,
    # so the raw ledger is never shuffled by portfolio.
    covered_ids = (
        portfolios.filter(policy.covers_portfolio()).select("portfolio_id").distinct()
    )
    activity = activity.join(covered_ids, "portfolio_id", "left_semi")
    return check_topup_limits(
        find_topup_candidates(activity, monitored, period), policy
    )


def filter_breaches(reports: DataFrame) -> DataFrame:
    """Return the report rows that exceed the limit."""
    return reports.filter(col("check_flag") == BREACH)


def build_breach_cases(reports: DataFrame) -> DataFrame:
    """Aggregate limit breaches into one case per client and portfolio."""
    excess = (col("net_deposit") - col("potential_assets")).cast(MONEY_TOTAL_TYPE)
    return (
        filter_breaches(reports)
        .groupBy("account_id", "portfolio_id")
        .agg(
            F.min("report_date").alias("first_breach_date"),
            F.max("report_date").alias("latest_breach_date"),
            count_distinct("report_date").alias("breach_weeks"),
            F.max(excess).alias("max_excess"),
        )
    )


def find_restatements(known_reports: DataFrame, final_reports: DataFrame) -> DataFrame:
    """Find rows that were added, removed or amended between two versions of the reports."""

    def prefix_metrics(reports: DataFrame, name: str) -> DataFrame:
        return reports.select(
            *REPORT_KEY,
            col("net_deposit").alias(f"{name}_net"),
            col("check_flag").alias(f"{name}_flag"),
        )

    metric_cols = ("known_net", "final_net", "known_flag", "final_flag")
    # Union and group because a plain equi-join would not match null bank accounts.
    paired = (
        prefix_metrics(known_reports, "known")
        .unionByName(prefix_metrics(final_reports, "final"), allowMissingColumns=True)
        .groupBy(*REPORT_KEY)
        .agg(*(F.max(name).alias(name) for name in metric_cols))
    )
    change_type = (
        when(col("known_flag").isNull(), "added")
        .when(col("final_flag").isNull(), "removed")
        .when(~col("known_net").eqNullSafe(col("final_net")), "amended")
    )
    return paired.select(*REPORT_KEY, change_type.alias("change"), *metric_cols).dropna(
        subset="change"
    )


def account_topup_check(
    flows: DataFrame,
    accounts: DataFrame,
    portfolios: DataFrame,
    period: Period,
    policy: TopupPolicy = TopupPolicy(),
) -> DataFrame:
    """Check the limit across all of a client's portfolios on each Monday following a deposit.

    ``flows`` is the output of ``cash_flows``. Portfolios are not filtered by NAV or age.
    """
    portfolio_accounts = distinct_attributes(
        portfolios.filter(col("business_line") == policy.business_line), "account_id"
    )
    account_window = Window.partitionBy("account_id").orderBy("report_date")
    totals = (
        _aggregate_portfolio_weeks(flows, period.monday_to_monday())
        .join(portfolio_accounts, "portfolio_id")
        .groupBy("account_id", "report_date")
        .agg(
            F.sum("amount").alias("amount"),
            count_if("is_first").alias("newcomers"),
            bool_or("is_due").alias("is_due"),
        )
        .withColumn("portfolio_count", F.sum("newcomers").over(account_window))
        .withColumn(
            "net_deposit", F.sum("amount").over(account_window).cast(MONEY_TOTAL_TYPE)
        )
    )
    return (
        totals.filter("is_due")
        .join(accounts, "account_id")
        .select(
            "report_date",
            "account_id",
            "portfolio_count",
            "net_deposit",
            coalesce("potential_assets", zero_amount()).alias("potential_assets"),
            policy.check_flag().alias("check_flag"),
        )
    )


def _aggregate_portfolio_weeks(flows: DataFrame, report_period: Period) -> DataFrame:
    """Sum cash flows per portfolio and Monday, and flag weeks where a deposit triggers a check.

    Each flow emits two events, because a Monday deposit is booked that day but checked a week
    later.
    """

    def build_event(report_date: Column, amount: Column, is_due: Column) -> Column:
        return struct(
            report_date.alias("report_date"),
            amount.alias("amount"),
            is_due.alias("is_due"),
        )

    booking_week = greatest(
        monday_on_or_after("transaction_dt"), lit(report_period.start)
    )
    events = array(
        build_event(booking_week, col("amount"), lit(False)),
        build_event(monday_after("transaction_dt"), zero_amount(), is_type(DEPOSIT)),
    )
    row_number = F.row_number().over(
        Window.partitionBy("portfolio_id").orderBy("report_date")
    )
    return (
        flows.filter(col("transaction_dt") <= report_period.end)
        .select("portfolio_id", inline(events))
        .filter(in_period("report_date", report_period))
        .groupBy("portfolio_id", "report_date")
        .agg(F.sum("amount").alias("amount"), bool_or("is_due").alias("is_due"))
        .withColumn("is_first", row_number == 1)
    )
