"""Mine (anchor, positive, hard negative) triplets, using similar rows with a different label.

A negative that scores about as high as the positive is often mislabelled, while one that scores
far lower gives no training signal. Negatives are therefore drawn from a range between two
percentages of the positive's score. Both searches are exact and use an inverted multi-index.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
)

from wealthloom.llm.inverted_multi_index import MultiIndex, MultiIndexSettings
from wealthloom.llm.vectors import (
    Extent,
    has_finite_embedding,
    quantize_embedding,
    limit_duplicates,
)
from wealthloom.scratch import materialize

_TRIPLET_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, "
    "positive_score long, negative_score long"
)
_UNBOUNDED_SCORE = 2**63 - 1


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    settings: MultiIndexSettings = MultiIndexSettings(),
) -> DataFrame:
    """Find the top ``negatives`` hard negatives for each of an anchor's top ``positives``.

    Negatives must score within the ``percent`` range of the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score``
    and ``negative_score``. A score is the inner product with the anchor after quantizing each
    component x to floor(scale * x). Results are ranked by descending score, then by ascending id.
    A positive with no negatives in range, such as one that scores below zero, produces no rows.

    The input needs an integer ``vec_id``, a ``label`` and an ``embedding``; other columns are used
    only by ``is_anchor``. A row is dropped if any of the three is null, or if a component is null
    or non-finite. Rows are deduplicated by id, keeping the smallest vector and label. Shorter
    vectors are zero-padded, and empty input returns an empty result.
    """
    prepared = _prepare_vectors(vectors, is_anchor, scale)
    dedup_keys = ["vector", "label"]
    max_duplicates = max(positives + 1, negatives)
    candidates = materialize(
        limit_duplicates(prepared.drop("is_anchor"), dedup_keys, max_duplicates)
    )
    extent = Extent.of(candidates)
    if not extent.rows:
        return vectors.sparkSession.createDataFrame([], _TRIPLET_SCHEMA)
    index = MultiIndex.build(candidates, extent, settings)

    anchors = prepared.filter("is_anchor").drop("is_anchor")
    anchors = materialize(_with_positive_quota(anchors, candidates, positives))
    positive_queries = anchors.withColumns(
        {"floors": lit([-_UNBOUNDED_SCORE]), "highs": lit([_UNBOUNDED_SCORE])}
    )
    positive_pairs = index.search(positive_queries, positives, same_label=True).filter(
        col("score") >= 0
    )

    negative_queries = materialize(
        anchors.join(_negative_score_ranges(positive_pairs, *percent), "vec_id")
    )
    positives_by_window = positive_pairs.select(
        "query_id",
        (col("rank") - 1).alias("window"),
        col("vec_id").alias("positive_id"),
        col("score").alias("positive_score"),
    )
    negative_pairs = index.search(
        negative_queries.withColumn("quota", lit(negatives)),
        negatives,
        same_label=False,
    )
    return negative_pairs.join(positives_by_window, ["query_id", "window"]).select(
        col("query_id").alias("anchor_id"),
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _prepare_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    label = col("label").cast("string").alias("label")
    row = struct(quantize_embedding(scale), label, is_anchor.alias("is_anchor"))
    valid_rows = vectors.filter(
        isnotnull("vec_id") & isnotnull("label") & has_finite_embedding()
    )
    by_id = valid_rows.select(col("vec_id").cast("long"), row.alias("row")).groupBy(
        "vec_id"
    )
    return materialize(by_id.agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def _with_positive_quota(
    anchors: DataFrame, candidates: DataFrame, max_positives: int
) -> DataFrame:
    """Add ``quota``, the number of positives to retrieve, and drop anchors that have none.

    Without a quota, an anchor with a rare label would probe every cell for rows that do not exist.
    A few rows per label are enough to detect this, so frequent labels are never grouped in full.
    """
    label_sample = limit_duplicates(
        candidates.select("vec_id", "label"), ["label"], max_positives + 1
    )
    quota = (count("*").over(Window.partitionBy("label")) - 1).alias("quota")
    rare_quotas = label_sample.select("vec_id", quota).filter(
        col("quota") < max_positives
    )
    return (
        anchors.join(rare_quotas, "vec_id", "left")
        .fillna({"quota": max_positives})
        .filter("quota > 0")
    )


def _negative_score_ranges(
    positive_pairs: DataFrame, min_percent: int, max_percent: int
) -> DataFrame:
    """Return each anchor's score bounds (``floors`` and ``highs``), ordered by positive rank."""
    scores = sort_array(collect_list(col("score").cast("decimal(19,0)")), asc=False)
    min_scores = transform(
        scores, lambda score: ceil(score * min_percent / 100).cast("long")
    )
    max_scores = transform(
        scores, lambda score: floor(score * max_percent / 100).cast("long")
    )
    by_anchor = positive_pairs.groupBy(col("query_id").alias("vec_id"))
    return by_anchor.agg(min_scores.alias("floors"), max_scores.alias("highs"))
