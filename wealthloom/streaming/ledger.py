"""Streaming jobs over the transaction ledger."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wealthloom.domain import Period
from wealthloom.operators import flows, ledger, topups
from wealthloom.operators.ledger import DEPOSIT, WEALTH, WITHDRAWAL, is_type
from wealthloom.operators.pruning import matches_dates_in, filter_portfolios
from wealthloom.operators.topups import TopupPolicy
from wealthloom.sources.schemas import SCHEMAS
from wealthloom.sources.warehouse import Warehouse
from wealthloom.streaming.job import StreamJob


class LedgerJob(StreamJob):
    """Base class for jobs that deduplicate transactions within and across batches."""

    def first_seen(self, batch: DataFrame, version: int) -> DataFrame:
        """Deduplicate the batch and drop transactions seen in previous batches.

        Duplicates have the same ``loaded_at``, so only ids from the same load days are looked up.
        Streaming ``dropDuplicates`` would keep every id in state indefinitely, and would not
        combine large numbers of duplicates before the shuffle.
        """
        batch_ids = batch.select(
            "transaction_id", col("loaded_at").cast("date").alias("load_day")
        )
        seen_ids = self.log("seen_ids", batch_ids, version)
        previous_ids = seen_ids.earlier.filter(
            matches_dates_in(seen_ids.new, "load_day")
        ).select("transaction_id")
        return batch.distinct().join(
            previous_ids.distinct(), "transaction_id", "left_anti"
        )


class TransactionFeed(LedgerJob):
    """Appends each of a business line's transactions exactly once, with its external ids."""

    name = "transaction_feed"
    schema = f"{SCHEMAS['transactions']}, external_id string"

    def __init__(self, warehouse: Warehouse, output: str, business_line: str = WEALTH):
        super().__init__(warehouse, output)
        self.business_line = business_line

    def changes(self) -> DataFrame:
        return ledger.filter_by_business_line(
            self.warehouse.stream("transactions"), self.business_line
        )

    def store(self, batch: DataFrame, version: int) -> None:
        new_transactions = self.first_seen(batch, version)
        portfolios = self.warehouse["portfolios"]
        self.table.upsert(
            version,
            ledger.with_external_ids(new_transactions, portfolios, sized_by=batch),
        )


class WeeklyFlows(LedgerJob):
    """Maintains weekly deposit and withdrawal totals per business line."""

    name = "weekly_flows"
    schema = (
        "week_start date, business_line string, flow_count bigint, "
        "deposits decimal(28,2), withdrawals decimal(28,2), late_count bigint"
    )
    key = ("week_start", "business_line")

    def changes(self) -> DataFrame:
        transactions = self.warehouse.stream("transactions").filter(
            is_type(DEPOSIT, WITHDRAWAL)
        )
        return transactions.drop("portfolio_id", "bank_account", "memo")

    def store(self, batch: DataFrame, version: int) -> None:
        batch_totals = ledger.weekly_flows(self.first_seen(batch, version))
        sum_exprs = (
            F.sum(name).alias(name) for name in batch_totals.drop(*self.key).columns
        )
        totals = (
            batch_totals.unionByName(self.table.read())
            .groupBy(*self.key)
            .agg(*sum_exprs)
        )
        self.table.upsert(version, totals)


class PortfolioRevisionJob(LedgerJob):
    """Base class for jobs where a late transaction can update or delete any row of its portfolio.

    Each batch is aggregated into a few subtotals per portfolio, which are appended to a log.
    Only the portfolios affected by the batch are then recomputed, from their full subtotal history.
    """

    key = ("portfolio_id",)

    @abstractmethod
    def subtotals(self, batch: DataFrame, version: int) -> DataFrame:
        """Aggregate the batch into subtotals per portfolio and day or week."""

    @abstractmethod
    def derive(self, subtotals: DataFrame, affected_ids: DataFrame) -> DataFrame:
        """Compute output rows for the affected portfolios from their subtotals across all batches."""

    def store(self, batch: DataFrame, version: int) -> None:
        subtotal_log = self.log("subtotals", self.subtotals(batch, version), version)
        affected_ids = subtotal_log.new.select("portfolio_id").distinct()
        recomputed_rows = self.derive(
            filter_portfolios(subtotal_log.history(), affected_ids), affected_ids
        )
        self.table.replace_keys(version, affected_ids, recomputed_rows)


class DepositBursts(PortfolioRevisionJob):
    """Maintains deposit bursts. A late-arriving deposit can extend a burst or merge two."""

    name = "deposit_bursts"
    schema = (
        "portfolio_id string, first_dt date, last_dt date, "
        "deposit_count bigint, deposit_total decimal(28,2)"
    )

    def changes(self) -> DataFrame:
        deposits = self.warehouse.stream("transactions").filter(is_type(DEPOSIT))
        return deposits.drop("bank_account", "business_line", "memo")

    def subtotals(self, batch: DataFrame, version: int) -> DataFrame:
        return flows.daily_deposits(ledger.cash_flows(self.first_seen(batch, version)))

    def derive(self, subtotals: DataFrame, affected_ids: DataFrame) -> DataFrame:
        return flows.deposit_bursts(subtotals)


class TopupMonitor(PortfolioRevisionJob):
    """Maintains the top-up report for each Monday in a period, revising weeks already reported.

    Only transactions trigger a revision. Master data and NAVs are read as of that revision.
    """

    name = "topup_monitor"
    schema = topups.REPORT_SCHEMA

    def __init__(
        self,
        warehouse: Warehouse,
        output: str,
        period: Period,
        policy: TopupPolicy = TopupPolicy(),
    ):
        super().__init__(warehouse, output)
        self.period = period
        self.policy = policy

    def changes(self) -> DataFrame:
        return self.warehouse.stream("transactions").drop("business_line", "memo")

    def subtotals(self, batch: DataFrame, version: int) -> DataFrame:
        # Deduplicate only cash flows. Other types contribute 0, so their ids need not be logged.
        is_cash_flow = is_type(DEPOSIT, WITHDRAWAL).eqNullSafe(True)
        transactions = self.first_seen(batch.filter(is_cash_flow), version).unionByName(
            batch.filter(~is_cash_flow)
        )
        return topups.aggregate_weekly_activity(transactions, self.period)

    def derive(self, subtotals: DataFrame, affected_ids: DataFrame) -> DataFrame:
        static_tables = ("accounts", "portfolios", "navs")
        monitored = self.prepared(
            "monitored",
            static_tables,
            _build_sorted_monitored_portfolios,
            self.period,
            self.policy,
        )
        activity = topups.combine_activity(subtotals)
        candidates = topups.find_topup_candidates(
            activity, filter_portfolios(monitored, affected_ids), self.period
        )
        return topups.check_topup_limits(candidates, self.policy)


def _build_sorted_monitored_portfolios(
    *arguments: DataFrame | Period | TopupPolicy,
) -> DataFrame:
    """Return the monitored portfolios sorted by id.

    Sorting lets a batch with few portfolios skip most of the materialized files.
    """
    return topups.get_monitored_portfolios(*arguments).orderBy("portfolio_id")
