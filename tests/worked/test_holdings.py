from tests.support.compare import assert_rows
from tests.support.tables import jan, node, payload, portfolio, series


def record(portfolio_id, payload_json, day=jan(1)):
    return {"portfolio_id": portfolio_id, "snapshot_dt": day, "payload": payload_json}


def holding(*asset_classes):
    return payload(
        node("Total", 0, *(node(name, value) for name, value in asset_classes))
    )


def test_allocation_profile(report):
    # The last two payloads are intentionally invalid.
    payloads = [
        '{"z": null, "resultLine": {"subLines": []}, "headers": ["a", 1]}',
        "[1]",
        '{"a": 1',
    ]
    records = [record(f"P{i}", payload_json) for i, payload_json in enumerate(payloads)]
    assert_rows(
        report("allocation_profile", allocation_records=records * 2).drop(
            "snapshot_dt"
        ),
        [
            ("P0", ["z", "resultLine", "headers"], ["subLines"], ["a", "1"], 0),
            ("P1", None, None, None, None),
            ("P2", None, None, None, None),
        ],
    )


def test_cohort_allocation_mix(report):
    records = [
        record(
            "P1", holding(("Cash", 10), ("Cash", "20"), (None, 99), ("Gold", "n/a"))
        ),
        record("P2", holding(("Cash", 45), ("cash", 25))),
        record("P3", holding(("Cash", 0))),
    ]
    portfolios = [portfolio("P1"), portfolio("P2"), portfolio("P3", risk_level=20)]
    assert_rows(
        report(
            "cohort_allocation_mix",
            allocation_records=records * 2,
            portfolios=portfolios * 2,
        ),
        [
            (jan(1), "Core", 10, "Cash", 75.0, 2, 0.75),
            (jan(1), "Core", 10, "cash", 25.0, 1, 0.25),
            (jan(1), "Core", 20, "Cash", 0.0, 1, None),
        ],
    )


def test_allocation_drift_from_model(report):
    result = report(
        "allocation_drift_from_model",
        id_labels=[{"list_name": "model", "label": "Core 10", "external_id": "X1"}],
        portfolios=[
            portfolio("P1"),
            portfolio("P2", external_id="X1"),
            portfolio("P3"),
        ],
        allocation_records=[
            record("P1", holding(("Cash", 1), ("Equity", 3))),
            record("P2", holding(("Gold", 50), ("Equity", 20), ("Equity", 30))),
            record("P2", holding(("Gold", 1)), jan(2)),
            record("P3", holding(("Cash", 0))),
        ],
    )
    drifts = result["portfolio_id", "model_portfolio_id", "drift"]
    assert_rows(drifts, [("P1", "P1", 0.0), ("P2", "P1", 0.5)])


def test_invested_returns_with_money_market(report):
    days = [jan(day) for day in range(8, 14)]
    result = report(
        "invested_returns_with_money_market",
        portfolios=[portfolio("P1", created_dt=jan(1))],
        cumulative_returns=series("P1", "twr", dict.fromkeys(days, 0.1)),
        navs=series("P1", "nav", {**dict.fromkeys(days, "40000.01"), jan(13): 40_000}),
        allocation_records=[
            record("P1", holding(("Money Market", 5), ("Money Market", 6)), jan(10)),
            record("P1", None, jan(11)),
            record("P1", holding(("money market", 7)), jan(12)),
        ],
    )
    assert_rows(
        result["dt", "snapshot_dt", "money_market_value"],
        [(jan(9), None, None), (jan(12), jan(12), None)]
        + [(jan(day), jan(10), 5.0) for day in (10, 11)],
    )
