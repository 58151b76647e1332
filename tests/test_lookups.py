from pathlib import Path

import pytest

from tests.support.compare import assert_rows
from tests.support.files import read_csv
from tests.support.tables import jan, money, portfolio, series, make_transaction
from wealthloom.jobs import extracts
from wealthloom.operators import labels, ledger, master

ID_PAIRS = [
    ("P1", "X1"),
    ("P1", "X1"),
    ("P2", "X1"),
    ("P3", None),
    ("P4", "X4"),
    ("P4", "X5"),
]


@pytest.fixture
def tables(warehouse_of):
    return warehouse_of(
        portfolios=[
            portfolio(portfolio_id, external_id=external_id)
            for portfolio_id, external_id in ID_PAIRS
        ],
        navs=series("P1", "nav", {jan(4): 10}) + series("P3", "nav", {jan(5): 30}),
        transactions=[
            *(
                make_transaction(portfolio_id, jan(4), 100)
                for portfolio_id in ("P1", "P3", "P4", "P9", None)
            ),
            make_transaction("P2", jan(4), 100, business_line="Savings"),
        ],
        id_labels=[
            {"label": "a", "portfolio_id": "P1", "external_id": "X1"},
            {"label": "b", "portfolio_id": "P3", "external_id": "X9"},
            {"label": "c", "portfolio_id": "P9"},
        ],
    )


def test_external_id_resolves_to_lowest_portfolio_id(tables):
    resolved_df = master.resolve_portfolio_ids(
        tables["id_labels"], tables["portfolios"]
    )
    assert_rows(resolved_df.select("label", "portfolio_id"), [("a", "P1")])


def test_resolve_external_ids_keeps_unmapped_and_drops_unknown_portfolios(tables):
    resolved_df = master.resolve_external_ids(tables["id_labels"], tables["portfolios"])
    assert_rows(resolved_df.select("label", "external_id"), [("a", "X1"), ("b", None)])


def test_nav_matrix_includes_all_dates_and_null_columns(tables):
    assert_rows(
        labels.nav_matrix(tables["navs"], tables["id_labels"], ["a", "b", "c"]),
        [(jan(4), money(10), None, None), (jan(5), None, money(30), None)],
    )


def test_label_table_can_be_built_from_dict(spark, tables):
    ids_by_label = {"first": "X1", "gone": "X9"}
    labels_df = labels.label_table(spark, ids_by_label, "external_id")
    matrix_df = labels.labelled_nav_matrix(
        tables["navs"], tables["portfolios"], labels_df, list(ids_by_label)
    )
    assert_rows(matrix_df, [(jan(4), money(10), None)])


def test_nav_matrix_without_labels_is_empty(tables):
    assert_rows(labels.nav_matrix(tables["navs"], tables["id_labels"], []), [])


def test_transaction_extract_has_one_row_per_external_id(tables, output):
    extract_df = extracts.export_transactions(tables, output)
    assert_rows(
        extract_df.select("portfolio_id", "external_id"),
        [("P1", "X1"), ("P4", "X4"), ("P4", "X5")],
    )


def test_excluded_transactions_are_reported_with_reason(tables):
    excluded_df = ledger.undeliverable_transactions(
        tables["transactions"], tables["portfolios"]
    )
    assert_rows(
        excluded_df.select("portfolio_id", "reason"),
        [
            ("P3", "no external id"),
            ("P9", "unknown portfolio"),
            (None, "no portfolio id"),
        ],
    )


def test_export_overwrites_previous_extract(tables, output):
    extracts.export_portfolios(tables, output)
    extracts.export_portfolios(tables, output, business_line="Savings")
    assert read_csv(Path(output, extracts.PORTFOLIOS)) == (["portfolio_id"], [["P2"]])
