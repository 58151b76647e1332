"""Mix sources to target weights, with a cap on epochs per source. Uses only Spark SQL.

A document's size is its word count. Each source's target is its weighted share of the budget,
capped at ``max_epochs`` times its size. The excess from capped sources is redistributed among the
others by weight until every target is feasible.

Each source is repeated for as many full epochs as its target allows. For the remainder, documents
are selected in seeded random order until one does not fit. The gap is then filled by either that
document or shorter ones after it, whichever is closer to the target. Each source therefore ends
up within half a document (usually a short one) of its target. The selection is stored as two
cutoffs per source, so applying a plan never needs to shuffle the texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wealthloom.operators.skew import with_running_totals
from wealthloom.scratch import materialize


class Mixture:
    """Plans and samples a weighted mix of a corpus with ``doc_id``, ``text`` and ``source``.

    A null text has size 0, and a null source is treated as its own source. Duplicate rows are all
    counted and sampled equally often. Sources with no words or no positive weight are excluded,
    and empty input produces an empty mix. Texts are not truncated, and extra columns may have any
    name. The result is deterministic for a given ``seed``, regardless of partitioning.
    """

    def __init__(self, documents: DataFrame, seed: int = 0):
        self._documents = documents
        self._draw = xxhash64(lit(seed), "doc_id", "text").alias("draw")
        size = _word_count("text").alias("size")
        self._sized = materialize(
            documents.select("doc_id", _source_key(), self._draw, size)
        )
        self._sources = materialize(
            self._sized.groupBy("key").agg(F.sum("size").alias("source_size"))
        )

    def sources(self) -> DataFrame:
        """Return each ``source`` with its ``source_size``."""
        return self._sources.select("key.source", "source_size")

    def plan(
        self, weights: DataFrame, budget: float = 1.0, max_epochs: int = 3
    ) -> DataFrame:
        """Compute each source's ``target`` word count, full ``epochs`` and partial-epoch cutoffs.

        ``weights`` has ``source`` and ``weight`` columns and is summed per source. ``budget`` is
        a multiple of the corpus size. If the budget cannot be reached, the plan uses
        ``max_epochs`` of every included source.
        """
        weights = weights.groupBy(_source_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
        sources = materialize(
            self._sources.join(weights, "key", "left").withColumn("weight", weight)
        )

        max_words = col("source_size").cast("double") * max_epochs
        target = least(
            max_words,
            col("weight") * _solve_words_per_weight(sources, max_words, budget),
        )
        epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
        targets = sources.withColumns({"target": target, "epochs": epochs})

        remainder = col("target") - col("epochs") * col("source_size")
        cutoffs = self._cutoffs(
            targets.select("key", remainder.alias("rest")).filter(remainder > 0)
        )
        plan = targets.join(cutoffs, "key", "left")
        return materialize(plan.select("key.source", *plan.drop("key").columns))

    def copies(self, plan: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``size``, source totals and number of ``copies``."""
        docs_with_plan = self._sized.join(plan.select("*", _source_key()), "key")
        copies = _copy_count(col("size"))
        return docs_with_plan.select(
            "doc_id", "source", "size", "source_size", "target", copies
        )

    def sample(self, plan: DataFrame) -> DataFrame:
        """Return each document as many times as ``plan`` specifies, with all columns unchanged."""
        keyed_docs = self._documents.select(
            struct("*").alias("document"), _source_key(), self._draw
        )
        docs_with_plan = keyed_docs.join(plan.select("*", _source_key()), "key")
        repeats = array_repeat(
            lit(True), _copy_count(_word_count("document.text")).cast("int")
        )
        return docs_with_plan.select("document", explode(repeats)).select("document.*")

    def _cutoffs(self, remainders: DataFrame) -> DataFrame:
        """Compute the sampling thresholds for each source's partial epoch.

        A document is selected if ``draw <= cutoff``, or if ``draw <= short_cutoff`` and its size
        is at most ``gap``.
        """
        draws = self._sized.groupBy("key", "draw").agg(
            F.sum("size").alias("words"), F.max("size").alias("size")
        )
        running_totals = with_running_totals(draws, ["key"], ["draw"], col("words"))
        excess = col("running_total") - col("rest")
        boundaries = running_totals.join(remainders, "key").groupBy("key", "rest")
        boundaries = materialize(
            boundaries.agg(
                F.max(when(excess <= 0, col("draw"))).alias("last_fitting"),
                F.min(when(excess > 0, col("draw"))).alias("first_beyond"),
                coalesce(F.min(when(excess <= 0, -excess)), "rest").alias("gap"),
                F.min(when(excess > 0, excess)).alias("excess"),
            )
        )

        draws_with_boundaries = running_totals.drop(
            "running_total", "running_peak"
        ).join(boundaries, "key")
        fill_candidates = draws_with_boundaries.filter(
            "draw > first_beyond AND size <= gap"
        )
        fill_stats = (
            with_running_totals(fill_candidates, ["key"], ["draw"], col("words"))
            .filter(col("running_total") - col("words") / 2 < col("gap"))
            .groupBy("key")
            .agg(
                F.max("draw").alias("last_filler"),
                F.max("running_total").alias("filled"),
            )
        )
        should_overshoot = col("excess") < F.abs(
            col("gap") - coalesce("filled", lit(0))
        )
        cutoff = when(should_overshoot, col("first_beyond")).otherwise(
            col("last_fitting")
        )
        short_cutoff = when(~should_overshoot, col("last_filler"))
        return boundaries.join(fill_stats, "key", "left").select(
            "key", cutoff.alias("cutoff"), short_cutoff.alias("short_cutoff"), "gap"
        )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, budget: float
) -> float:
    """Solve for the number of words per unit of weight allocated to uncapped sources."""
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or num_capped == prev_num_capped:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _source_key() -> Column:
    """Wrap ``source`` in a struct, which is never null, to get a null-safe join key."""
    return struct("source").alias("key")


def _word_count(text_col: str) -> Column:
    return coalesce(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def _copy_count(size: Column) -> Column:
    draw = col("draw")
    fits_gap = (size <= col("gap")).cast("int")
    extra_copy = when(draw <= col("cutoff"), 1).when(
        draw <= col("short_cutoff"), fits_gap
    )
    return (col("epochs") + extra_copy.otherwise(0)).alias("copies")
