"""Generate a small warehouse full of edge cases that still satisfies the tables' key constraints.

All data is synthetic, including the deliberately corrupted strings and files.
"""

import gzip
import json
import math
import random
from datetime import date, datetime, timedelta

from tests.support.tables import (
    make_landed_file,
    money,
    night_after,
    node,
    payload,
    make_roster,
    make_roster_lines,
    series,
    make_transaction,
)

PORTFOLIO_IDS = [f"P{number}" for number in range(18)] + [
    "p1",
    " P1",
    "00535",
    "",
    "Pü",
    "P😀",
]
EXTERNAL_IDS = [f"X{number}" for number in range(12)]
EXTERNAL_IDS += [
    "x1",
    " X1",
    "X1 ",
    "00535",
    "535",
    "578e3",
    "0",
    "#7",
    "a,b",
    'q"t',
    "ｚ",
    "😀",
]
COHORTS = [
    ("Core", 10),
    ("Core", 10),
    ("Core Green", 100),
    ("Active+", 50),
    ("core", 10),
]
COHORTS += [("My_Plan 2.0", 5)]
ASSET_CLASSES = [
    "Equity",
    "Bonds",
    "Money Market",
    "Money Market",
    "Cash",
    "cash",
    "Alternatives",
    None,
]
MEMOS = [
    None,
    "",
    " padded ",
    'a "quote", a comma',
    "two\r\nlines\n",
    "back\\",
    "Grüße 😀",
    "#1",
]

# Consecutive date ranges around the reporting dates, with long gaps between them.
DAYS = [
    start + timedelta(days=offset)
    for start, length in [
        (date(2022, 6, 27), 14),
        (date(2022, 12, 26), 68),
        (date(2023, 9, 22), 45),
        (date(2023, 12, 20), 16),
    ]
    for offset in range(length)
]

MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[1, 2]",
    '"text"',
    "{}",
    '{"error": "timeout"}',
    '{"headers": [], "resultLine": null}',
    '{"headers": "Value", "resultLine": []}',
    '{"resultLine": "{}"}',
    '{"resultLine": {"name": "cut off", "subLines": [{"name": "Cash"}',
    '{"resultLine": {"subLines": [{"name": "Cash"}]}} and more',
    '{"resultLine": {"subLines": [{"name": "Cash"}]}}, {}',
    '{"resultLine": {"subLines": [{"name": "Cash"}]}}]}',
    "{'resultLine': {'name': 'single quotes'}}",
]


def generate_messy_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all source tables, with duplicate rows wherever the key constraints allow them."""
    dice = random.Random(seed)
    tables_with_duplicates = {
        "portfolios": _generate_portfolios(dice),
        "transactions": _generate_transactions(dice),
        "cumulative_returns": _generate_series(dice, "twr", _random_twr),
        "daily_returns": _generate_series(dice, "daily_return", _random_daily_return),
        "navs": _generate_series(dice, "nav", _random_nav),
        "daily_rosters": _generate_daily_rosters(dice),
        "allocation_records": _generate_allocation_records(dice),
    }
    for rows in tables_with_duplicates.values():
        rows += dice.choices(rows, k=len(rows) // 8)
        dice.shuffle(rows)
    return {
        **tables_with_duplicates,
        "accounts": _generate_accounts(dice),
        "fixed_roster_lines": _generate_fixed_roster_lines(dice),
        "allocation_files": _generate_allocation_files(dice),
        "id_labels": _generate_id_labels(dice),
        "benchmark_returns": _generate_benchmark_returns(dice),
    }


def _maybe_edge_case(dice, default, *edge_cases, odds=0.15):
    return dice.choice(edge_cases) if dice.random() < odds else default


def _random_load_time(dice, day):
    return night_after(day) + timedelta(
        days=_maybe_edge_case(dice, 0, -1, 1, 2, 9, 300)
    )


def _generate_portfolios(dice):
    rows = []
    for portfolio_id in PORTFOLIO_IDS[1:] + dice.choices(PORTFOLIO_IDS[1:], k=10):
        strategy, risk_level = _maybe_edge_case(
            dice, dice.choice(COHORTS), (None, 10), ("Core", None)
        )
        rows.append(
            {
                "portfolio_id": portfolio_id,
                "external_id": _maybe_edge_case(
                    dice, dice.choice(EXTERNAL_IDS), None, None, ""
                ),
                "account_id": _maybe_edge_case(
                    dice, f"A{dice.randrange(30)}", None, "X1"
                ),
                "bank_account": _maybe_edge_case(
                    dice, f"B{portfolio_id}", None, "shared"
                ),
                "state": _maybe_edge_case(dice, "Invested", "invested", "Closed", None),
                "strategy": strategy,
                "risk_level": risk_level,
                "business_line": _maybe_edge_case(
                    dice, "Wealth", "wealth", "Savings", None
                ),
                "created_dt": _maybe_edge_case(
                    dice, dice.choice(DAYS[12:40]), None, date(2022, 10, 3)
                ),
                "current_nav": money(_maybe_edge_case(dice, 9_000, 2_000, 0, None)),
            }
        )
    return rows


def _generate_accounts(dice):
    return [
        {
            "account_id": f"A{number}",
            "potential_assets": money(dice.choice([None, 0, 5e3, 4e4])),
        }
        for number in range(27)
    ]


def _generate_transactions(dice):
    rows = []
    for transaction_id in dice.sample(range(-(2**40), 2**40), 1_200):
        portfolio_id = _maybe_edge_case(
            dice, dice.choice(PORTFOLIO_IDS), "P3", "P3", "P3", None, odds=0.4
        )
        transaction_type = dice.choice(
            ["Deposit"] * 4 + ["Withdrawal"] * 2 + ["Fee", "deposit", None]
        )
        amount = dice.randrange(1, 9) * (
            -500 if transaction_type == "Withdrawal" else 500
        )
        day = dice.choice(DAYS)
        row = make_transaction(
            portfolio_id,
            _maybe_edge_case(dice, day, None, date(1969, 12, 28), odds=0.04),
            _maybe_edge_case(dice, amount, None, None, 0, -amount, 0.01),
            transaction_type,
            transaction_id=transaction_id,
            bank_account=_maybe_edge_case(dice, "main", "second", None, odds=0.3),
            business_line=_maybe_edge_case(dice, "Wealth", "Savings", "wealth", None),
            memo=dice.choice(MEMOS),
            loaded_at=_random_load_time(dice, day)
            + timedelta(microseconds=dice.randrange(10**6)),
        )
        rows.append(row)
    return rows


def _random_twr(dice):
    return _maybe_edge_case(
        dice, dice.randrange(-4, 9) / 100, None, math.nan, math.inf, -1.0, -1.25
    )


def _random_daily_return(dice):
    return _maybe_edge_case(
        dice, round(dice.gauss(0, 0.004), 3), None, math.nan, -math.inf, -1.0, -1.5, 0.3
    )


def _random_nav(dice):
    return _maybe_edge_case(
        dice, dice.randrange(3_500_000, 9_000_000) / 100, None, 0, -5, 40_000
    )


def _generate_series(dice, column, generate_value):
    rows = []
    for portfolio_id in dice.sample(PORTFOLIO_IDS, len(PORTFOLIO_IDS) - 1):
        for day in DAYS[_maybe_edge_case(dice, 0, 4, 5, 60, odds=0.3) :]:
            if dice.random() < 0.9:
                loaded_at = _random_load_time(dice, day)
                rows += series(
                    portfolio_id,
                    column,
                    {day: generate_value(dice)},
                    loaded_at=loaded_at,
                )
    return rows


def _generate_benchmark_returns(dice):
    return [
        {
            "risk_level": risk_level,
            "dt": day,
            "daily_return": _maybe_edge_case(dice, value, None, math.nan),
        }
        for day in DAYS
        for risk_level, value in [(10, dice.gauss(0, 0.01)), (100, 0.001)]
        if dice.random() < 0.8
    ]


def _generate_daily_rosters(dice):
    rows = []
    for index, external_id in enumerate([*EXTERNAL_IDS, "", None, "unknown"]):
        primary_cohort = dice.choice(COHORTS)
        for day in DAYS:
            secondary_cohort = dice.choice(COHORTS) if index % 2 else primary_cohort
            for cohort in _maybe_edge_case(
                dice, [primary_cohort], [], [primary_cohort, secondary_cohort]
            ):
                rows += make_roster(*cohort, day, external_id)
    edge_case_file_names = [
        "ids_Core_10_2023-02-30.csv",
        "ids_Core_10_2023-01-05.csv.bak",
        "ids_Core_10_2023-01-05 (copy).csv",
        "ids__10_2023-01-05.csv",
        "ids_Core_1000_2023-01-05.csv",
        "ids_Core_010_2023-01-05.csv",
        "ids_Core_10.csv",
        "ids_50%/50%_10_2023-01-05.csv",
    ]
    return rows + [
        {"file_name": name, "external_id": "X1"} for name in edge_case_file_names
    ]


def _generate_fixed_roster_lines(dice):
    def format_csv_field(text):
        needs_quotes = "," in text or '"' in text or dice.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def format_csv_line(fields):
        return ",".join(map(format_csv_field, fields))

    rows = []
    headers = [f"{strategy} {risk}" for strategy, risk in COHORTS] + [
        "note",
        " 10",
        "Core 1000",
    ]
    for name in ("a/one.csv", "a/two.csv", "headless.csv"):
        body = [
            format_csv_line(
                [
                    str(index),
                    *dice.choices(
                        [*EXTERNAL_IDS, "", "", "?"], k=dice.randrange(5, 11)
                    ),
                ]
            )
            for index in range(5)
        ]
        lines = make_roster_lines(
            name, format_csv_line(["Active 10", *dice.sample(headers, 8)]), *body, ""
        )
        rows += lines[1:] if name == "headless.csv" else lines
    return rows


def _generate_id_labels(dice):
    labels_by_list = {
        "model": sorted({f"{strategy} {risk}" for strategy, risk in COHORTS}),
        "showcase": ["cautious", "balanced", "growth", "bold", "unlisted"],
        "watch": [f"w{number:02d}" for number in range(2, 13)],
    }
    return [
        {
            "list_name": list_name,
            "label": label,
            "external_id": _maybe_edge_case(dice, dice.choice(EXTERNAL_IDS), None),
            "portfolio_id": _maybe_edge_case(dice, dice.choice(PORTFOLIO_IDS), None),
        }
        for list_name, labels in labels_by_list.items()
        for label in labels
    ]


def _random_tree(dice, depth=0):
    names = (
        ASSET_CLASSES if depth == 1 else ["Fund A", 'Fund "B"', "Fonds Süd", "", None]
    )
    num_children = dice.choice(
        [3, 4, 5] if depth == 0 else [0, 1, 2, 2] if depth < 3 else [0, 0, 1]
    )
    edge_case_values = [
        None,
        "n/a",
        "12.5",
        "1e2",
        "NaN",
        "Infinity",
        "5d",
        True,
        -300,
        0,
    ]
    tree = node(
        dice.choice(names),
        _maybe_edge_case(dice, dice.randrange(1, 9) * 12.25, *edge_case_values),
        *(
            _maybe_edge_case(dice, _random_tree(dice, depth + 1), None, 7, odds=0.04)
            for _ in range(num_children)
        ),
    )
    tree["values"] += dice.choice([[], [{"rawValue": 1}], [{}, 3]])
    field = dice.choice(list(tree))
    tree_without_field = {key: value for key, value in tree.items() if key != field}
    return _maybe_edge_case(
        dice,
        tree,
        tree_without_field,
        {**tree, field: None},
        {"id": 1, **tree, "values": []},
    )


def _random_payload(dice):
    return _maybe_edge_case(
        dice, payload(_random_tree(dice)), *MALFORMED_PAYLOADS, payload({}), odds=0.2
    )


def _generate_allocation_records(dice):
    days = [date(2023, 1, 31), date(2023, 2, 28), date(2023, 9, 30), date(2023, 10, 9)]
    rows = [
        {
            "portfolio_id": portfolio_id,
            "snapshot_dt": day,
            "payload": _random_payload(dice),
        }
        for portfolio_id in PORTFOLIO_IDS
        for day in days
        if dice.random() < 0.9
    ]
    return rows + [
        {
            "portfolio_id": portfolio_id,
            "snapshot_dt": date(2023, 2, 10),
            "payload": malformed_payload,
        }
        for portfolio_id, malformed_payload in zip(PORTFOLIO_IDS, MALFORMED_PAYLOADS)
    ]


def _generate_allocation_files(dice):
    def generate_records():
        ids = dice.choices([*PORTFOLIO_IDS[:9], None], k=dice.randrange(7))
        return [
            _maybe_edge_case(
                dice,
                {"portfolio_id": portfolio_id, "payload": _random_payload(dice)},
                {},
                None,
                5,
            )
            for portfolio_id in ids
        ]

    json_bytes = json.dumps(
        [{"portfolio_id": "P1", "payload": payload(node("Total", 1))}]
    ).encode()
    gzip_bytes = gzip.compress(json_bytes)
    contents = [generate_records() for _ in range(30)] + [
        {"resultLine": _random_tree(dice)} for _ in range(4)
    ]
    contents += [
        [],
        None,
        5,
        {"error": "timeout"},
        {"resultLine": []},
        {"resultLine": {}},
    ]
    contents += [
        b"",
        json_bytes,
        gzip_bytes[:-4],
        gzip_bytes + b"junk",
        gzip.compress(b'["\xff"]'),
    ]
    contents += [
        gzip.compress(json_bytes[:-1]),
        gzip.compress(json_bytes + b"[]"),
        gzip_bytes[:20] + gzip_bytes[25:],
    ]
    contents += [gzip.compress(json_bytes[:9]) + gzip.compress(json_bytes[9:])]
    return [
        make_landed_file(
            _maybe_edge_case(
                dice,
                "snapshots/re sent+",
                "scratch",
                "snapshots/run_20230930_",
                odds=0.1,
            )
            + _maybe_edge_case(
                dice,
                "/a_20231009_",
                "/a_20231010_",
                "/a_20231399_",
                "/a20231009-",
                odds=0.4,
            )
            + f"{index}{dice.choice(['.json.gz', '.json'])}",
            content,
            datetime(2023, 10, dice.randrange(10, 13)),
        )
        for index, content in enumerate(contents)
    ]
