"""Check that approximate reports match exact results within their error bounds."""

import bisect
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.support.compare import connect, collect_rows
from tests.support.tables import jan, read_table_rows, make_transaction
from wealthloom.plans.common_sql import FINITE_RETURNS, NAV_DAYS, PORTFOLIO_COHORTS
from wealthloom.plans.ledger import approx_active_portfolios

NAVS_PER_MONTH = f"""
WITH {NAV_DAYS}
SELECT date_trunc('month', dt)::DATE, strategy, list(nav ORDER BY nav)
FROM nav_days JOIN (SELECT DISTINCT portfolio_id, strategy FROM portfolios) USING (portfolio_id)
WHERE nav IS NOT NULL AND strategy IS NOT NULL
GROUP BY 1, 2
"""

RETURNS_PER_PERIOD = f"""
WITH {FINITE_RETURNS}, {PORTFOLIO_COHORTS}
SELECT strategy, risk_level, period, list(daily_return ORDER BY daily_return)
FROM (SELECT *, unnest([year(dt) || '-Q' || quarter(dt), 'all']) AS period FROM finite_returns)
JOIN portfolio_cohorts USING (portfolio_id)
WHERE isodow(dt) <= 5
GROUP BY 1, 2, 3
"""


@pytest.fixture(params=["sample", "messy"])
def folder(request, sample_folder, messy_folder):
    return sample_folder(0.1) if request.param == "sample" else messy_folder


def query_sorted_groups(sql, folder):
    with connect(folder) as connection:
        return {tuple(key): values for *key, values in connection.sql(sql).fetchall()}


def assert_quantile(estimate, values, quantile, relative_error):
    min_rank = bisect.bisect_left(values, estimate) + 1
    max_rank = bisect.bisect(values, estimate)
    tolerance = relative_error * len(values) + 1
    assert min_rank <= max_rank, "the estimate is not one of the values"
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def assert_active_counts(spark, folder):
    active_ids = defaultdict(lambda: defaultdict(set))
    for row in read_table_rows(folder, "transactions"):
        txn_type, day, pid = (
            row["transaction_type"],
            row["transaction_dt"],
            row["portfolio_id"],
        )
        if None not in (txn_type, day, pid):
            active_ids[txn_type][day - timedelta(days=day.weekday())].add(pid)

    rows = collect_rows(approx_active_portfolios(spark, folder))

    assert sorted(row[:2] for row in rows) == sorted(
        (txn_type, week) for txn_type in active_ids for week in active_ids[txn_type]
    )
    for txn_type, week, *estimates in rows:
        for estimate, days in zip(estimates, [7, 91, 10**6], strict=True):
            id_sets = (
                ids
                for start, ids in active_ids[txn_type].items()
                if 0 <= (week - start).days < days
            )
            assert estimate == pytest.approx(
                len(set().union(*id_sets)), rel=0.05, abs=2
            )


def test_active_portfolios_on_messy_data(spark, messy_folder):
    assert_active_counts(spark, messy_folder)


def test_active_portfolios_at_high_cardinality(spark, warehouse_of):
    rng = random.Random(1)
    rows = [
        make_transaction(f"P{rng.randrange(10**6)}", jan(1) + timedelta(weeks=week), 1)
        for week in (0, 1, 12, 13, 30)
        for _ in range(10_000)
    ]
    assert_active_counts(spark, warehouse_of(transactions=rows).folder)
