"""Five-stage pipeline that converts raw documents into training shards.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
Intermediate results are materialized as Parquet on shared storage, so losing an executor
recomputes at most one stage. Upstream resources are released once a result is materialized.

Stages preserve all input columns regardless of name and return an empty DataFrame for empty
input. Texts are processed in full, without truncation.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from wealthloom import build_session
from wealthloom.llm import sharding
from wealthloom.llm.corpus import SHARDS, assign_cyclic_weights, read_table
from wealthloom.llm.decontamination import decontaminate
from wealthloom.llm.languages import fit_language_model, filter_by_language_score
from wealthloom.llm.mixing import Mixture
from wealthloom.llm.near_duplicates import drop_near_duplicates
from wealthloom.scratch import materialize_step, released_afterwards
from wealthloom.sources.exports import ParquetExport


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or have no language covering half the words.

    The model is trained on the ``lang`` labels. Documents with a null ``lang`` are still scored.
    """
    return filter_by_language_score(docs, fit_language_model(docs), min_score=0.5)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the lowest ID per group.

    Duplicate rows are kept once. Rows with no ID or no words are not grouped and pass through.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight.

    The total word count is preserved. Each document appears at most three times and keeps its ID.
    """
    mixture = Mixture(docs)
    return mixture.sample(
        mixture.plan(assign_cyclic_weights(mixture.sources()), max_epochs=3)
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle documents into shards balanced by byte size, adding ``shard`` and ``slot``.

    Copies of a document are shuffled independently. Existing columns with those names are
    renamed to ``input_shard`` and ``input_slot``.
    """
    return sharding.shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``. The caller writes the final result."""

    def run_through_stage(index: int) -> DataFrame:
        _, stage = STAGES[index]
        if index == 0:
            return stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
        return stage(
            spark, materialize_step(spark, lambda: run_through_stage(index - 1)), sf_dir
        )

    return run_through_stage(len(STAGES) - 1)


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Like ``run``, but checkpoint intermediate results in ``work`` and skip completed stages."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in upstream_stages:
        checkpoint = ParquetExport(spark, work, name)
        if not checkpoint.is_complete():
            with released_afterwards():
                checkpoint.save(stage(spark, docs, sf_dir))
        docs = checkpoint.read(docs.schema)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline on a corpus folder and save its shards."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="a new folder for the result")
    parser.add_argument(
        "--work", help="a folder for this corpus's stages, to resume after a stop"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    sharded_df = (
        run_with_checkpoints(spark, args.corpus, args.work)
        if args.work
        else run(spark, args.corpus)
    )
    sharding.write_shards(sharded_df, args.shards)


if __name__ == "__main__":
    main()
