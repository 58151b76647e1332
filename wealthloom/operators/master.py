"""Lookups in the portfolio master data.

A portfolio can have several master rows. The lookups deduplicate them on the columns they
need, so that a join never double-counts a portfolio.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wealthloom.domain import COHORT_KEY
from wealthloom.operators.pruning import Ids, filter_portfolios


def distinct_attributes(portfolios: DataFrame, *columns: str) -> DataFrame:
    """Return distinct combinations of ``portfolio_id`` and ``columns``, dropping any with nulls."""
    return portfolios.select("portfolio_id", *columns).dropna().distinct()


def id_pairs(portfolios: DataFrame) -> DataFrame:
    """Return the many-to-many ``(portfolio_id, external_id)`` mapping."""
    return distinct_attributes(portfolios, "external_id")


def portfolio_cohorts(portfolios: DataFrame) -> DataFrame:
    """Return ``(portfolio_id, strategy, risk_level)`` from the current master data."""
    return distinct_attributes(portfolios, *COHORT_KEY)


def known_ids(portfolios: DataFrame, id_col: str) -> DataFrame:
    """Return distinct ids with an ``is_known`` flag, null for unmatched rows after a left join."""
    return portfolios.select(id_col).distinct().withColumn("is_known", lit(True))


def portfolio_info(portfolios: DataFrame, ids: Ids | None) -> DataFrame:
    """Return all master rows for the portfolios in ``ids``, including duplicates."""
    return filter_portfolios(portfolios, ids)


def resolve_portfolio_ids(labels: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Add the minimum portfolio id for each label's ``external_id``, dropping unmatched labels."""
    return _resolve_ids(labels, portfolios, given="external_id", wanted="portfolio_id")


def resolve_external_ids(labels: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Add the minimum external id for each label's ``portfolio_id``, or null if it has none.

    Labels of unknown portfolios are dropped.
    """
    return _resolve_ids(labels, portfolios, given="portfolio_id", wanted="external_id")


def _resolve_ids(
    labels: DataFrame, portfolios: DataFrame, given: str, wanted: str
) -> DataFrame:
    labels = labels.drop(wanted)
    min_ids = portfolios.groupBy(given).agg(F.min(wanted).alias(wanted))
    return labels.join(min_ids, given).select(*labels.columns, wanted)
