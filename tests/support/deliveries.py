"""Pure-Python reference parser for the holdings report files in the landing folder."""

import gzip
import json
import math
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import date, datetime
from typing import NamedTuple

UNREADABLE = object()


class Delivery(NamedTuple):
    """A single record from a snapshot file. Instances sort from oldest to newest."""

    snapshot_dt: date | None
    modified_at: datetime
    file_path: str
    position: int
    portfolio_id: str | None
    payload: str | None


def field(obj: object, name: str) -> object:
    return obj.get(name) if isinstance(obj, dict) else None


def parse_root(payload: str | None) -> dict | None:
    try:
        root = field(json.loads(payload), "resultLine")
    except (TypeError, ValueError):
        return None
    return root if isinstance(root, dict) else None


def parse_node_value(node: object) -> float | None:
    try:
        value = float(str(field(node, "values")[0]["rawValue"]))
    except (LookupError, TypeError, ValueError):
        return None
    return value if math.isfinite(value) else None


def parse_asset_classes(root: dict | None) -> list[tuple]:
    lines = field(root, "subLines") or []
    return [
        (position, field(line, "name"), parse_node_value(line))
        for position, line in enumerate(lines)
    ]


def parse_path_date(path: str) -> date | None:
    try:
        return datetime.strptime(re.search(r"_(\d{8})_", path)[1], "%Y%m%d").date()
    except (TypeError, ValueError):
        return None


def documents(files: Iterable[dict]) -> Iterator[tuple[dict, object]]:
    """Yield each file under ``snapshots/`` with its parsed JSON, or ``UNREADABLE`` if corrupt."""
    for file in files:
        if file["file_path"].startswith("snapshots/"):
            try:
                document = json.loads(gzip.decompress(file["file_bytes"]).decode())
            except (OSError, EOFError, ValueError, zlib.error):
                document = UNREADABLE
            yield file, document


def deliveries(files: Iterable[dict]) -> list[Delivery]:
    return [
        Delivery(
            parse_path_date(file["file_path"]),
            file["modified_at"],
            file["file_path"],
            position,
            field(record, "portfolio_id"),
            field(record, "payload"),
        )
        for file, document in documents(files)
        if isinstance(document, list)
        for position, record in enumerate(document)
    ]


def get_latest_deliveries(
    files: Iterable[dict], key: Callable[[Delivery], object]
) -> dict[object, Delivery]:
    """Return the latest valid delivery for each key."""
    valid_deliveries = (
        delivery
        for delivery in deliveries(files)
        if None
        not in (
            delivery.snapshot_dt,
            delivery.portfolio_id,
            parse_root(delivery.payload),
        )
    )
    return {key(delivery): delivery for delivery in sorted(valid_deliveries)}
