"""Build source tables from Python rows. All clients, IDs and amounts are synthetic."""

import gzip
import itertools
import json
import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wealthloom.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
_transaction_ids = itertools.count(1)


def write_tables(warehouse_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write every warehouse table, creating empty tables for those not provided."""
    for table_name in SCHEMAS:
        append_rows(warehouse_dir, table_name, tables.get(table_name, []))
    return str(warehouse_dir)


def append_rows(
    warehouse_dir: Path | str, table_name: str, rows: Iterable[dict]
) -> Path:
    """Append one Parquet file to a table and return its path. Missing columns are null."""
    columns = (column.split(" ") for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns
    )
    table_dir = Path(warehouse_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Spark ignores hidden files, so a running stream never reads a partially written file.
    temp_path = part_path.with_name(f".{part_path.name}")
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
    return temp_path.rename(part_path)


def jan(day: int) -> date:
    """Return a date in January 2024. January 1 is a Monday."""
    return date(2024, 1, day)


def money(amount: float | str | None) -> Decimal | None:
    return None if amount is None else round(Decimal(str(amount)), 2)


def night_after(day: date) -> datetime:
    return datetime.combine(day + timedelta(days=1), time(1))


def portfolio(portfolio_id: str, **columns) -> dict:
    """Build a portfolio master row. For ``P1``, the IDs default to ``X1``, ``A1`` and ``B1``."""
    id_suffix = portfolio_id.removeprefix("P")
    return {
        "portfolio_id": portfolio_id,
        "external_id": f"X{id_suffix}",
        "account_id": f"A{id_suffix}",
        "bank_account": f"B{id_suffix}",
        "state": "Invested",
        "strategy": "Core",
        "risk_level": 10,
        "business_line": "Wealth",
        "created_dt": date(2023, 1, 1),
        "current_nav": money(50_000),
        **columns,
    }


def make_transaction(
    portfolio_id: str | None,
    day: date | None,
    amount: float | None,
    kind="Deposit",
    **columns,
) -> dict:
    return {
        "transaction_id": next(_transaction_ids),
        "portfolio_id": portfolio_id,
        "bank_account": portfolio_id and re.sub("^P", "B", portfolio_id),
        "transaction_dt": day,
        "transaction_type": kind,
        "amount": money(amount),
        "business_line": "Wealth",
        "loaded_at": night_after(day or jan(1)),
        **columns,
    }


def series(
    portfolio_id: str, column: str, values: Mapping[date, float | None], **columns
):
    """Build one portfolio's rows for ``navs``, ``daily_returns`` or ``cumulative_returns``."""
    return [
        {
            "portfolio_id": portfolio_id,
            "dt": day,
            column: money(value) if column == "nav" else value,
            "loaded_at": night_after(day),
            **columns,
        }
        for day, value in values.items()
    ]


def make_roster(
    strategy: str, risk_level: int, day: date, *external_ids: str | None
) -> list[dict]:
    file_name = f"ids_{strategy}_{risk_level}_{day}.csv"
    return [
        {"file_name": file_name, "external_id": external_id}
        for external_id in external_ids
    ]


def make_roster_lines(file_name: str, *lines: str) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines)
    ]


def node(name: str | None, value: object, *children: object) -> dict:
    return {"name": name, "values": [{"rawValue": value}], "subLines": list(children)}


def payload(root: object) -> str:
    return json.dumps({"headers": ["Value"], "resultLine": root})


def make_landed_file(
    path: str, content: object, modified_at: datetime = datetime(2023, 10, 10)
) -> dict:
    """Build a landed file row. Bytes are stored as is; other content becomes gzipped JSON."""
    if not isinstance(content, bytes):
        content = gzip.compress(json.dumps(content).encode())
    return {"file_path": path, "modified_at": modified_at, "file_bytes": content}


def read_table_rows(warehouse_dir: str, table_name: str) -> list[dict]:
    """Read an entire table as a list of dicts."""
    return pq.read_table(Path(warehouse_dir, f"{table_name}.parquet")).to_pylist()
