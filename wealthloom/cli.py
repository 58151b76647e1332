"""Portfolio performance, compliance and holdings jobs on Spark."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.types import StructType

from wealthloom.domain import COHORT_KEY, STANDARD_COHORTS, Cohort, Period
from wealthloom.jobs import (
    adhoc,
    allocations,
    bucketing,
    composites,
    daily_cohorts,
    extracts,
    lookup_copies,
    release,
    requests,
    rosters,
    topups,
    weekday_returns,
)
from wealthloom.jobs.loaded_ledger import LoadedLedger
from wealthloom.models import (
    allocation_clusters,
    potential_assets,
    risk_level,
    topup_propensity,
)
from wealthloom.operators.deliveries import DeliveryFormat
from wealthloom.operators.ledger import WEALTH
from wealthloom.operators.master import portfolio_info
from wealthloom.operators.returns import NAV_THRESHOLD, period_return
from wealthloom.operators.topups import TopupPolicy
from wealthloom.plans.catalogue import PLANS
from wealthloom.session import build_session
from wealthloom.sources.exports import CsvExport, ParquetExport
from wealthloom.sources.schemas import SCHEMAS
from wealthloom.sources.warehouse import Warehouse
from wealthloom.streaming.allocations import CurrentAllocations
from wealthloom.streaming.ledger import (
    DepositBursts,
    TopupMonitor,
    TransactionFeed,
    WeeklyFlows,
)
from wealthloom.streaming.valuations import CohortReturns, DailyReturns, LatestNav

Handler = Callable[[Warehouse, Namespace], None]

_EXPORTS = {"parquet": ParquetExport, "csv": CsvExport}
_STREAMS = {
    job.name: job
    for job in (
        TransactionFeed,
        WeeklyFlows,
        DepositBursts,
        LatestNav,
        DailyReturns,
        CohortReturns,
        CurrentAllocations,
    )
}


def _parse_pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_labelled_id(text: str) -> tuple[str, str]:
    return _parse_pair(text) if "=" in text else (text, text)


_DAY = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
_DAYS = {**_DAY, "nargs": 2, "metavar": ("FIRST_DAY", "LAST_DAY")}
_PAIRS = {
    "type": _parse_pair,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_LABELLED = {
    "type": _parse_labelled_id,
    "nargs": "+",
    "default": [],
    "metavar": "[LABEL=]ID",
}
_OPTIONS = {
    "--data": {"required": True, "help": "the warehouse folder"},
    "--output": {"required": True, "help": "the folder to write into"},
    "--landing": {**_PAIRS, "help": "read a table from a folder of its raw files"},
    "--table": {**_PAIRS, "help": "read a table from the catalog"},
    "--ledger": {"help": "read the transactions from the output folder of load-ledger"},
    "--copies": {"help": "read the series from the output folder of partition-series"},
    "--partitions": {
        "type": int,
        "required": True,
        "help": "several times a request's ids",
    },
    "--rebuild": {
        "action": "store_true",
        "help": "copy everything anew, into few files",
    },
    "--deliveries": {
        "nargs": "+",
        "required": True,
        "help": "Parquet files or folders",
    },
    "--ids": {"nargs": "+", "help": "only these portfolios"},
    "--portfolios": {**_LABELLED, "help": "portfolio ids"},
    "--external-ids": {**_LABELLED, "help": "ids in the second system"},
    "--list-name": {"default": "request", "help": "what to call the list of those ids"},
    "--request": {"help": "a CSV of list_name, label, and portfolio_id or external_id"},
    "--training-weeks": {
        "type": int,
        "default": topup_propensity.TRAINING_WEEKS,
        "help": "how many weeks before the period give labelled examples (default: %(default)s)",
    },
    "--start": {**_DAY, "help": "the first day"},
    "--end": {**_DAY, "help": "the last day"},
    "--day": _DAY,
    "--composite-period": _DAYS,
    "--cohort-period": _DAYS,
    "--topup-period": _DAYS,
    "--cutoff": {**_DAY, "help": "a member's history must start by this day"},
    "--min-nav": {"type": Decimal, "default": NAV_THRESHOLD},
    "--cohorts": {"type": Cohort.from_label, "nargs": "+", "default": STANDARD_COHORTS},
    "--split-by": {
        "choices": daily_cohorts.SPLIT_COLUMNS,
        "nargs": "+",
        "default": COHORT_KEY,
    },
    "--breaches-only": {"action": "store_true"},
    "--business-line": {"default": WEALTH},
    "--tolerance": {"type": Decimal, "default": TopupPolicy.tolerance},
    "--created-from": {**_DAY, "required": False, "default": TopupPolicy.created_from},
    "--table-prefix": {
        "required": True,
        "help": "what the new tables' names start with",
    },
    "--buckets": {"type": int, "required": True},
    "--prefix": {
        "default": DeliveryFormat.prefix,
        "help": "where in the landing folder to look",
    },
    "--id-field": {"default": DeliveryFormat.id_field},
    "--payload-field": {"default": DeliveryFormat.payload_field},
    "--max-report-chars": {"type": int, "default": DeliveryFormat.max_report_chars},
    "--before": {
        "type": datetime.fromisoformat,
        "help": "ignore rows loaded from this time on",
    },
    "--param": {**_PAIRS, "help": "text to bind to the marker :NAME"},
    "--interval": {"help": "such as '5 minutes'; without it, stop once caught up"},
    "--format": {"choices": _EXPORTS, "default": "parquet"},
    "statement": {"help": "Spark SQL over the source tables"},
    "report": {
        "choices": PLANS,
        "metavar": "REPORT",
        "help": "a name from 'wealthloom list'",
    },
    "stream": {"choices": _STREAMS},
}
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    """Register a handler as a subcommand that accepts the given options from ``_OPTIONS``."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, ("--data", "--output", *options)
        return handler

    return register


_PERIOD = ("--start", "--end")
_SOURCES = ("--landing", "--table")
_SCOPE = (*_PERIOD, "--min-nav", "--cohorts", "--split-by", *_SOURCES)
_POLICY = ("--business-line", "--created-from", "--tolerance", "--table")
_REQUEST = ("--portfolios", "--external-ids", "--list-name", "--request")
_DELIVERIES = (
    "--prefix",
    "--id-field",
    "--payload-field",
    "--max-report-chars",
    *_SOURCES,
)
_RELEASE = (
    "--day",
    "--cutoff",
    "--composite-period",
    "--cohort-period",
    "--topup-period",
)


@_register_command("report", "report", "--format")
def _report(warehouse: Warehouse, args: Namespace) -> None:
    """Save one of the standard reports."""
    df = PLANS[args.report](warehouse.spark, warehouse.folder)
    _EXPORTS[args.format](warehouse.spark, args.output, args.report).save(df)


@_register_command("sql", "statement", "--param", "--format", "--ledger", *_SOURCES)
def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a SQL statement and save its result."""
    export = _EXPORTS[args.format](warehouse.spark, args.output, "query_result")
    adhoc.run_sql(warehouse, args.statement, dict(args.param), export)


@_register_command(
    "period-return", *_PERIOD, "--ids", "--format", "--table", "--copies"
)
def _period_return(warehouse: Warehouse, args: Namespace) -> None:
    """Save each portfolio's close-to-close return between two dates."""
    df = period_return(warehouse["cumulative_returns"], args.start, args.end, args.ids)
    _EXPORTS[args.format](warehouse.spark, args.output, "period_return").save(df)


@_register_command("portfolio-info", "--ids", "--format", "--table")
def _portfolio_info(warehouse: Warehouse, args: Namespace) -> None:
    """Save all master records for the selected portfolios, including extra columns."""
    df = portfolio_info(warehouse.with_extras("portfolios"), args.ids)
    _EXPORTS[args.format](warehouse.spark, args.output, "portfolio_info").save(df)


@_register_command("lookup", *_REQUEST, *_PERIOD, "--table", "--copies")
def _lookup(warehouse: Warehouse, args: Namespace) -> None:
    """Save the time series, period returns and NAV matrices for the requested portfolios."""
    spark = warehouse.spark
    ids = dict(args.portfolios), dict(args.external_ids)
    request_df = requests.build_request(spark, args.list_name, *ids)
    if args.request:
        csv_df = spark.read.csv(args.request, header=True, escape='"', multiLine=True)
        request_df = request_df.union(
            csv_df.to(StructType.fromDDL(SCHEMAS["id_labels"]))
        )
    request_df = request_df.fillna({"list_name": args.list_name})
    requests.export(warehouse, args.output, request_df, args.start, args.end)


@_register_command("composite", "--cutoff", *_PERIOD, *_SOURCES)
def _composite(warehouse: Warehouse, args: Namespace) -> None:
    """Build the fixed-composite report, resuming an interrupted run."""
    composites.run(warehouse, args.output, args.cutoff, _period(args))


@_register_command("composite-roster", "--cutoff", *_SOURCES)
def _composite_roster(warehouse: Warehouse, args: Namespace) -> None:
    """Run composite stage 1 only: export the eligible roster."""
    composites.export_roster(warehouse, args.output, args.cutoff)


@_register_command("composite-matrix", *_PERIOD, "--table")
def _composite_matrix(warehouse: Warehouse, args: Namespace) -> None:
    """Run composite stage 2 only: export the return matrix for the saved roster."""
    composites.export_matrix(warehouse, args.output, _period(args))


@_register_command("composite-upload")
def _composite_upload(warehouse: Warehouse, args: Namespace) -> None:
    """Run composite stage 3 only: export the long-format report from the saved files."""
    composites.export_report(warehouse.spark, args.output)


@_register_command("daily-cohorts", *_SCOPE)
def _daily_cohorts(warehouse: Warehouse, args: Namespace) -> None:
    """Build the daily-roster matrices of means and counts, with the detail rows."""
    daily_cohorts.run(warehouse, args.output, _build_scope(args), args.split_by)


@_register_command("cohort-detail", *_SCOPE)
def _cohort_detail(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite the detail rows for the selected dates and cohorts."""
    daily_cohorts.export_detail(
        warehouse, args.output, _build_scope(args), args.split_by
    )


@_register_command("topup-week", "--day", "--breaches-only", *_POLICY)
def _topup_week(warehouse: Warehouse, args: Namespace) -> None:
    """Build the top-up report for a given Monday."""
    topups.run_week(
        warehouse, args.output, args.day, _build_policy(args), args.breaches_only
    )


@_register_command("topup-backfill", *_PERIOD, "--breaches-only", *_POLICY)
def _topup_backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill the top-up report for every Monday in a period."""
    topups.backfill(
        warehouse, args.output, _period(args), _build_policy(args), args.breaches_only
    )


@_register_command("extract", "--business-line", "--ledger", "--table")
def _extract(warehouse: Warehouse, args: Namespace) -> None:
    """Export a business line's transactions with external ids, and the list of its portfolios."""
    extracts.export_transactions(warehouse, args.output, args.business_line)
    extracts.export_portfolios(warehouse, args.output, args.business_line)


@_register_command(
    "release", *_RELEASE, "--min-nav", "--cohorts", "--landing", *_POLICY
)
def _release(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the four main reports together, using data loaded as of a given date."""
    plan = release.ReleasePlan(
        args.day,
        args.cutoff,
        Period(*args.composite_period),
        daily_cohorts.Scope(Period(*args.cohort_period), args.min_nav, args.cohorts),
        Period(*args.topup_period),
        _build_policy(args),
        args.business_line,
    )
    print(release.publish(warehouse, args.output, plan).folder)


@_register_command("load-ledger", "--deliveries")
def _load_ledger(warehouse: Warehouse, args: Namespace) -> None:
    """Load ledger deliveries into one table, preserving any extra columns."""
    for path in args.deliveries:
        delivery_df = warehouse.spark.read.parquet(path, mergeSchema=True)
        LoadedLedger(warehouse.spark, args.output).load(delivery_df)


@_register_command("load-daily-rosters", *_SOURCES)
def _load_daily_rosters(warehouse: Warehouse, args: Namespace) -> None:
    """Load the daily roster files into a membership table."""
    rosters.load_daily(warehouse, args.output)


@_register_command("load-fixed-roster", *_SOURCES)
def _load_fixed_roster(warehouse: Warehouse, args: Namespace) -> None:
    """Load the wide-format roster files into a membership table."""
    rosters.load_fixed(warehouse, args.output)


@_register_command("load-allocations", "--day", *_DELIVERIES)
def _load_allocations(warehouse: Warehouse, args: Namespace) -> None:
    """Load one day's holdings files."""
    allocations.load_day(warehouse, args.output, args.day, _build_delivery_format(args))


@_register_command("merge-allocations", *_DELIVERIES)
def _merge_allocations(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert the landed holdings files into the snapshot table."""
    allocations.merge(warehouse, args.output, _build_delivery_format(args))


@_register_command("update-weekday-returns", "--before", "--table")
def _update_weekday_returns(warehouse: Warehouse, args: Namespace) -> None:
    """Merge newly loaded cumulative returns into the weekday return table."""
    weekday_returns.update(warehouse, args.output, args.before)


@_register_command("stream", "stream", "--interval", *_SOURCES)
def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Start or resume a streaming job."""
    _STREAMS[args.stream](warehouse, args.output).start(
        args.interval
    ).awaitTermination()


@_register_command("stream-topups", *_PERIOD, "--interval", *_POLICY)
def _stream_topups(warehouse: Warehouse, args: Namespace) -> None:
    """Start or resume the streaming job that refreshes a period's top-up reports."""
    job = TopupMonitor(warehouse, args.output, _period(args), _build_policy(args))
    job.start(args.interval).awaitTermination()


@_register_command("bucket-series", "--table-prefix", "--buckets", "--table")
def _bucket_series(warehouse: Warehouse, args: Namespace) -> None:
    """Save the daily series as bucketed catalog tables so reports can avoid a shuffle."""
    bucketing.bucket_series(warehouse, args.output, args.table_prefix, args.buckets)


@_register_command("partition-series", "--partitions", "--rebuild", "--table")
def _partition_series(warehouse: Warehouse, args: Namespace) -> None:
    """Build or refresh partitioned copies of the daily series so lookups can prune partitions."""
    write_copies = lookup_copies.rebuild if args.rebuild else lookup_copies.refresh
    write_copies(warehouse, args.output, args.partitions)


@_register_command("train-risk-levels", "--table")
def _train_risk_levels(warehouse: Warehouse, args: Namespace) -> None:
    """Train a risk-level model on returns; save the model, metrics and predictions."""
    tables = (
        warehouse[name] for name in ("daily_returns", "portfolios", "benchmark_returns")
    )
    predictions = risk_level.predict_risk_levels(*tables, args.output)
    ParquetExport(warehouse.spark, args.output, "predicted_risk_levels").save(
        predictions
    )


@_register_command("train-assets", "--table")
def _train_assets(warehouse: Warehouse, args: Namespace) -> None:
    """Train a model to estimate client wealth; save the model, metrics and estimates."""
    tables = (warehouse[name] for name in ("accounts", "portfolios", "transactions"))
    estimates = potential_assets.estimate_assets(*tables, args.output)
    ParquetExport(warehouse.spark, args.output, "estimated_assets").save(estimates)


@_register_command("train-topups", *_PERIOD, "--training-weeks", "--table")
def _train_topups(warehouse: Warehouse, args: Namespace) -> None:
    """Train a top-up propensity model on prior weeks and score each week in the period."""
    probabilities = topup_propensity.predict_topups(
        warehouse["transactions"], _period(args), args.output, args.training_weeks
    )
    ParquetExport(warehouse.spark, args.output, "topup_probabilities").save(
        probabilities
    )


@_register_command("train-clusters", "--day", "--table")
def _train_clusters(warehouse: Warehouse, args: Namespace) -> None:
    """Cluster portfolios by one day's holdings; save the centroids and cluster assignments."""
    records = warehouse["allocation_records"]
    assignments = allocation_clusters.fit_clusters(records, args.day, args.output)
    ParquetExport(warehouse.spark, args.output, "allocation_clusters").save(assignments)


def _period(args: Namespace) -> Period:
    return Period(args.start, args.end)


def _build_scope(args: Namespace) -> daily_cohorts.Scope:
    return daily_cohorts.Scope(_period(args), args.min_nav, args.cohorts)


def _build_policy(args: Namespace) -> TopupPolicy:
    return TopupPolicy(args.business_line, args.created_from, tolerance=args.tolerance)


def _build_delivery_format(args: Namespace) -> DeliveryFormat:
    return DeliveryFormat(
        args.prefix, args.id_field, args.payload_field, args.max_report_chars
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="wealthloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the standard reports.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(
            handler=handler, landing=[], table=[], ledger=None, copies=None
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in PLANS.items():
            print(f"{name}: {inspect.getdoc(plan)}")
        return
    spark = build_session(f"wealthloom {args.command}")
    warehouse = Warehouse(spark, args.data, dict(args.landing), dict(args.table))
    if args.ledger:
        warehouse = LoadedLedger(spark, args.ledger).within(warehouse)
    if args.copies:
        warehouse = lookup_copies.with_lookup_copies(warehouse, args.copies)
    args.handler(warehouse, args)
