"""All credentials in this module are fake test data and grant no access."""

import random
import string

import pyarrow as pa
import pytest
from wealthloom.llm.corpus import read_table
from wealthloom.llm.markov import RandomnessModel

IDENTIFIERS = [
    "getElementsByClassName",
    "AbstractSingletonProxyFactoryBean",
    "maximum_number_of_connections",
    "DEFAULT_REQUEST_TIMEOUT_SECONDS",
    "internationalization",
    "usr/local/share/applications",
    "quarterly-report-2023-final",
    "12345678901234567890",
]


def spans(scanned, condition):
    format_span = "span -> concat_ws(':', span.kind, span.start, span.end)"
    return scanned.selectExpr(
        "doc_id", f"transform(filter(secrets, {condition}), {format_span})"
    )


def test_randomness_model_learns_from_labels(spark):
    samples = [
        ("abab", True),
        ("aabb", False),
        (None, True),
        ("é!", False),
        ("ab", None),
    ] * 50
    training_df = spark.createDataFrame(samples, "token string, is_random boolean")

    alternating_bits, doubled_bits, empty_bits = RandomnessModel.fit(training_df).bits(
        pa.array(["abab", "aabb", ""])
    )

    assert alternating_bits > empty_bits == 0 > doubled_bits
