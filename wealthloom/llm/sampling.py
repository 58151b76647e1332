"""Size-bounded sampling of labelled texts for model training."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    substr,
    xxhash64,
)

from wealthloom.scratch import materialize

MIN_SHARE_BYTES = 1024

# Added to each text's size so that a byte limit also bounds the row count.
_ROW_OVERHEAD_BYTES = 64
_SPARE_ROWS = 32
_PASSAGES_PER_SHARE = 4


def text_key() -> Column:
    """Return a struct of the text's hash and size, used in place of the text during sampling."""
    size = octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES
    return struct(xxhash64("text").alias("draw"), size.alias("size")).alias("text_key")


def stratified_sample(
    documents: DataFrame, labelled: DataFrame, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_bytes`` of text, with an equal byte budget for each label.

    Every label is represented: its budget is at least ``MIN_SHARE_BYTES``, however many labels
    there are. A text over a quarter of the budget is cut to a deterministic passage of that size.

    ``labelled`` holds the ``text_key`` and string ``label`` of the documents to sample. Returns
    ``text``, ``label``, the pseudorandom ``draw`` and a ``weight``: the number of distinct texts
    the row represents. Duplicates count once, and null texts and labels are excluded. Only the
    sampled texts are shuffled.
    """
    keys = materialize(labelled.select("text_key.*", "label").dropna().distinct())
    label_budget = max(
        max_bytes // max(keys.select("label").distinct().count(), 1), MIN_SHARE_BYTES
    )
    keys = keys.withColumn(
        "taken", least("size", lit(label_budget // _PASSAGES_PER_SHARE))
    )
    label_totals = keys.groupBy("label").agg(
        count("*").alias("rows"), F.sum("taken").alias("bytes")
    )

    # Downsample each label to about twice its budget, then collect and trim only those keys.
    fraction = 2 * label_budget / col("bytes") + _SPARE_ROWS / col("rows")
    candidates = keys.join(materialize(label_totals), "label").where(
        col("draw") / 2.0**64 + 0.5 <= fraction
    )
    sampled_keys = documents.sparkSession.createDataFrame(
        _take_first_per_label(candidates.toArrow(), label_budget)
    )

    texts = documents.select("text", text_key()).select("text", "text_key.*")
    sample = texts.join(broadcast(sampled_keys), ["draw", "size"])
    return sample.select(
        _extract_passage().alias("text"), "label", "draw", "weight"
    ).distinct()


def _take_first_per_label(candidates: pa.Table, label_budget: int) -> pa.Table:
    keys = candidates.to_pandas().sort_values(["draw", "size"])
    keys = keys[keys.groupby("label")["taken"].cumsum() <= label_budget]
    weight = keys["rows"] / keys.groupby("label")["rows"].transform("count")
    return candidates.take(keys.index.to_numpy()).append_column(
        "weight", pa.array(weight, "double")
    )


def _extract_passage() -> Column:
    start = pmod("draw", col("size") - col("taken") + 1) + 1
    passage = substr(
        col("text").cast("binary"), start, col("taken") - _ROW_OVERHEAD_BYTES
    )
    return make_valid_utf8(passage.cast("string"))
