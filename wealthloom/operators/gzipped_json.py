"""Read gzipped JSON files of any size using streaming decompression.

Spark has no function to decompress a binary column, so this step runs in Python. It splits a
top-level array into records and leaves payload parsing to Spark.
"""

import gzip
import json
import re
import sys
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wealthloom.operators.json_reading import (
    STRICT_JSON,
    as_text,
    has_balanced_brackets,
    get_field,
)

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORDS = "records"
DOCUMENT = "document"
UNREADABLE = "unreadable"
OVERSIZED = "oversized"

_SCHEMA = (
    "file_path string, modified_at timestamp_ntz, layout string, "
    "position int, portfolio_id string, payload string"
)
_READ_CHARS = 2**20
_BATCH_BYTES = 16 * 2**20
_ROW_BYTES = 200
_BLANKS = re.compile(r"[ \t\r\n]*")

# A token within this many characters of the end of the buffer may be truncated.
_LOOKAHEAD = 16

# The position, id and payload of a record.
_Record = tuple[int | None, bytes | None, bytes | None]
_NO_RECORD = (None, None, None)


def extract_records(
    files: DataFrame, fields: Sequence[str], max_value_chars: int
) -> DataFrame:
    """Return one row per element of each file's array, with its id and payload ``fields`` as text.

    A file with no elements yields one row with a null ``position``. Its ``layout`` distinguishes
    an empty array, a non-array ``DOCUMENT`` (returned as the payload) and an ``UNREADABLE`` file.
    A file is ``OVERSIZED`` if a single value exceeds ``max_value_chars`` or is nested thousands of
    levels deep, or if ``file_bytes`` is null. Unreadable and oversized files yield no records.
    """
    schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path, modified_at, content in (
            file for batch in batches for file in zip(*batch)
        ):
            file_metadata = path.as_py(), modified_at.as_py()
            layout, records = _validate_and_read(
                content.as_buffer(), fields, max_value_chars
            )
            for record in records:
                rows.append((*file_metadata, layout, *record))
                if (size := size + _record_size(record)) >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema)
                    rows, size = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema)

    projected = files.select("file_path", "modified_at", "file_bytes")
    return projected.mapInArrow(extract_partition, _SCHEMA)


def _validate_and_read(
    content: pa.Buffer | None, fields: Sequence[str], max_value_chars: int
) -> tuple[str, Iterator[_Record]]:
    """Return a file's layout and records. Files too large to buffer are validated, then reread."""

    def iter_records() -> Iterator[_Record]:
        for position, element in enumerate(
            _JsonStreamBuffer(content, max_value_chars).elements()
        ):
            yield position, *(as_text(get_field(element, field)) for field in fields)

    if content is None:
        return OVERSIZED, iter([_NO_RECORD])
    try:
        if (stream := _JsonStreamBuffer(content, max_value_chars)).peek() != "[":
            return DOCUMENT, iter([(None, None, stream.document().encode())])
        buffered, size = [], 0
        for record in iter_records():
            if (size := size + _record_size(record)) <= _BATCH_BYTES:
                buffered.append(record)
    except OverflowError:
        return OVERSIZED, iter([_NO_RECORD])
    except (OSError, EOFError, zlib.error, ValueError):
        return UNREADABLE, iter([_NO_RECORD])
    return RECORDS, (
        iter(buffered or [_NO_RECORD]) if size <= _BATCH_BYTES else iter_records()
    )


def _record_size(record: _Record) -> int:
    return _ROW_BYTES + sum(len(text or b"") for text in record[1:])


class _JsonStreamBuffer:
    """Sliding buffer of decompressed text from the current value on. Raises on invalid JSON."""

    def __init__(self, content: pa.Buffer, max_value_chars: int):
        self._stream = gzip.open(
            pa.BufferReader(content), "rt", encoding="utf-8", newline=""
        )
        self._decoder = json.JSONDecoder(**STRICT_JSON)
        self._text = self._stream.read(_LOOKAHEAD)
        self._at = 0
        self._limit = max_value_chars

    def peek(self) -> str:
        """Return the next non-whitespace character, or an empty string at EOF."""
        while True:
            self._at = _BLANKS.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_on():
                return self._text[self._at : self._at + 1]

    def document(self) -> str:
        """Return the text of the file's single top-level value."""
        _, length = self._value()
        text = self._text[self._at - length : self._at]
        self._take("")
        return text

    def elements(self) -> Iterator[object]:
        """Yield the elements of the file's top-level array."""
        self._take("[")
        if self.peek() != "]":
            yield self._value()[0]
        while self._take(",", "]") == ",":
            yield self._value()[0]
        self._take("")

    def _take(self, *expected: str) -> str:
        if (found := self.peek()) not in expected:
            raise ValueError(f"found {found!r} instead of one of {expected}")
        self._at += len(found)
        return found

    def _value(self) -> tuple[object, int]:
        """Parse the next value and return it with its length in characters."""
        self.peek()
        at_eof = False
        while True:
            try:
                value, end = self._decoder.raw_decode(self._text, self._at)
                if at_eof or end + _LOOKAHEAD <= len(self._text):
                    length, self._at = end - self._at, end
                    return value, length
            except json.JSONDecodeError as error:
                is_truncated = (
                    error.pos + _LOOKAHEAD > len(self._text)
                    or "Unterminated" in error.msg
                )
                if at_eof or not is_truncated:
                    raise
            except RecursionError:
                if at_eof:
                    remaining = self._text[self._at :]
                    is_complete = has_balanced_brackets(
                        remaining
                    ) or has_balanced_brackets(f"[{remaining}")
                    raise (OverflowError if is_complete else ValueError)(
                        "too deep"
                    ) from None
            at_eof = not self._read_on()

    def _read_on(self) -> bool:
        """Drop consumed text and at least double the rest, up to the limit. Return False at EOF."""
        pending = len(self._text) - self._at
        capacity = self._limit + _LOOKAHEAD - pending
        if capacity <= 0:
            raise OverflowError(f"a value is longer than {self._limit} characters")
        chunk = self._stream.read(min(max(pending, _READ_CHARS), capacity))
        self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)
