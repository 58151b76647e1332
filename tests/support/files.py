"""Helpers for reading job output without Spark, as a downstream consumer would."""

import csv
from pathlib import Path


def read_csv(output_dir: Path | str) -> tuple[list[str], list[list[str]]]:
    """Read the directory's top-level CSV files in order and return their shared header and rows."""
    headers, rows = [], []
    for part_file in sorted(Path(output_dir).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *file_rows = csv.reader(csv_file)
        headers.append(header)
        rows += file_rows
    assert headers and all(header == headers[0] for header in headers), headers
    return headers[0], rows


def list_data_files(output_dir: Path | str) -> set[str]:
    """Return the relative paths of all part files. Spark generates new names on every write."""
    return {
        str(part_file.relative_to(output_dir))
        for part_file in Path(output_dir).rglob("part-*")
    }
