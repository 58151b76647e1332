"""Parse JSON text into typed columns without losing any valid document.

Spark parses nearly all documents in a single pass in the JVM. However, it treats valid documents
as malformed if they are nested more than 1,000 levels deep, contain a string over 20 MB or have
duplicate keys. Spark's results are materialized, and only the rejected rows fall back to Python's
parser, whose result is final.
"""

import json
import re
import sys
import uuid
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from wealthloom.scratch import materialize

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keep integers of any length as strings. ``int`` rejects NaN and Infinity, which are invalid JSON.
STRICT_JSON = {"parse_int": str, "parse_constant": int}

_SEAL = uuid.uuid4().hex


class JsonExtractor(NamedTuple):
    """Extraction logic for a JSON document, implemented once for each parser.

    ``in_spark`` receives the document as a variant. ``in_python`` receives it as plain Python
    objects, and its result is coerced to the type that ``in_spark`` returns.
    """

    in_spark: Callable[[Column], Column]
    in_python: Callable[[object], object]


def get_field(obj: object, name: str) -> object:
    """Return a field of a parsed JSON object, or None if it is missing or ``obj`` is not a dict."""
    return obj.get(name) if isinstance(obj, dict) else None


def elements(obj: object, name: str) -> list:
    """Return the named field if it is an array, otherwise an empty list."""
    return value if isinstance(value := get_field(obj, name), list) else []


def as_text(value: object) -> bytes | None:
    """Encode a parsed value as UTF-8 for a string column, serializing non-strings as JSON."""
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    return text.encode(errors="replace")


def has_balanced_brackets(text: str) -> bool:
    """Check whether opening and closing bracket counts match, ignoring string literals."""
    unquoted = re.sub(r'"[^"\\]*(?:\\.[^"\\]*)*"', "", text)
    return all(
        unquoted.count(opening) == unquoted.count(closing)
        for opening, closing in ("[]", "{}")
    )


def read_json(
    df: DataFrame, text: str, name: str, extractor: JsonExtractor
) -> DataFrame:
    """Replace the JSON column ``text`` with a column ``name`` holding the ``extractor`` result.

    The result is null unless the text is exactly one JSON document. A field of the wrong type
    becomes null without affecting other fields. A complete document nested too deeply even for
    Python (thousands of levels) fails the job with a clear error.
    """
    # Spark stops parsing after the first value, so wrap the text in an array with a sentinel. The
    # sentinel comes second only if the text is one complete value; being random, it can't be forged.
    envelope = array(try_parse_json(concat(lit("["), text, lit(f',"{_SEAL}"]'))))
    validated = F.filter(
        envelope, lambda parsed: try_variant_get(parsed, "$[1]", "string") == _SEAL
    )
    spark_result = transform(
        validated,
        lambda parsed: extractor.in_spark(try_variant_get(parsed, "$[0]", "variant")),
    )
    # A generator is evaluated once, however many columns and filters use its result.
    parsed_df = df.withColumn("_attempt", explode(array(spark_result)))
    result_type = parsed_df.schema.toNullable()["_attempt"].dataType.elementType
    arrow_type = to_arrow_type(result_type)
    in_python = extractor.in_python

    @arrow_udf(result_type)
    def parse_fallback(texts: pa.Array) -> pa.Array:
        documents = map(_load, texts.to_pylist())
        results = (in_python(*document) if document else None for document in documents)
        return pa.array(
            [_coerce_to_type(result, arrow_type) for result in results], arrow_type
        )

    result_columns = {
        name: get("_attempt", 0),
        text: when(size("_attempt") == 0, col(text)),
    }
    materialized_df = materialize(
        parsed_df.withColumns(result_columns).drop("_attempt")
    )
    fallback_df = materialized_df.where(isnotnull(text)).withColumn(
        name, explode(array(parse_fallback(text)))
    )
    return materialized_df.where(isnull(text)).unionByName(fallback_df).drop(text)


def _load(text: str | None) -> list:
    """Return the parsed document in a one-element list, or an empty list for invalid JSON."""
    try:
        return [] if text is None else [json.loads(text, **STRICT_JSON)]
    except ValueError:
        return []
    except RecursionError:
        if not has_balanced_brackets(text):
            return []
        raise ValueError(
            f"a JSON document nests too deeply to be read: {text[:80]}"
        ) from None


def _coerce_to_type(value: object, wanted: pa.DataType) -> object:
    if pa.types.is_struct(wanted):
        fields = (
            (field.name, _coerce_to_type(value.get(field.name), field.type))
            for field in wanted
        )
        return dict(fields) if isinstance(value, dict) else None
    if pa.types.is_list(wanted):
        is_array = isinstance(value, list)
        return (
            [_coerce_to_type(item, wanted.value_type) for item in value]
            if is_array
            else None
        )
    return as_text(value) if pa.types.is_string(wanted) else value
