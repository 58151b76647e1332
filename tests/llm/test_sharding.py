from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support.compare import assert_rows, collect_rows
from tests.support.query_plans import physical_plan
from wealthloom.llm import sharding


def collect_shards(sharded, *columns):
    """Return each shard's rows in slot order, asserting that slots are contiguous from zero."""
    rows = sorted(
        collect_rows(sharded.select("shard", "slot", *columns)), key=lambda row: row[:2]
    )
    shards = {
        shard: list(shard_rows)
        for shard, shard_rows in groupby(rows, lambda row: row[0])
    }
    assert all(
        [row[1] for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return {
        shard: [row[2:] for row in shard_rows] for shard, shard_rows in shards.items()
    }


@pytest.mark.parametrize(
    "key, partitions",
    [
        ("xxhash64(id)", "3"),
        ("if(id % 3 = 0, xxhash64(id), id)", "3"),
        ("id * id * id", "20"),
    ],
    ids=["even keys", "a dense cluster", "several pieces per shard"],
)
def test_shards_are_sorted_and_sizes_are_within_tolerance(
    spark, configure, key, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    df = spark.range(20_000).selectExpr(f"{key} AS key", "if(id < 3000, 40, 1) AS size")

    sharded = sharding.assign_shards(df, 7, col("key"), col("size"), tolerance=0.002)

    assert physical_plan(sharded).count("Exchange") == 1
    shards = collect_shards(sharded, "key", "size")
    keys = [key for shard_rows in shards.values() for key, _ in shard_rows]
    assert len(keys) == 20_000 and keys == sorted(keys)
    shard_sizes = [
        sum(size for _, size in shard_rows) for shard_rows in shards.values()
    ]
    assert shard_sizes == pytest.approx([137_000 / 7] * 7, rel=0.004)


def test_heavily_duplicated_text_stays_contiguous_without_skewing_shards(spark):
    documents = spark.range(9_000).selectExpr(
        "id AS doc_id", "md5(string(if(id % 3 = 0, 0, id))) AS text"
    )

    sharded = sharding.assign_shards(
        documents, 10, sharding.text_hash_key(), sharding.stored_size()
    )

    shards = collect_shards(sharded, "text")
    assert [len(shard_rows) for shard_rows in shards.values()] == [900] * 10
    assert (
        len(
            list(groupby(text for shard_rows in shards.values() for text in shard_rows))
        )
        == 6_001
    )


@pytest.mark.parametrize("count", [1, 3, 40])
def test_assigns_slots_to_edge_case_and_duplicate_rows(documents_of, count):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, None),
        (3, "x"),
        (2**63 - 1, "last"),
    ]
    documents = documents_of(rows)

    sharded = sharding.assign_shards(
        documents, count, col("doc_id"), sharding.stored_size()
    )

    assert sharded.columns == documents.columns
    assert set(collect_shards(sharded)) <= set(range(count))
    assert_rows(
        sharded.drop("shard", "slot"), collect_rows(documents.drop("shard", "slot"))
    )


def test_write_shards_preserves_slot_order(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "6"})
    sharded = sharding.assign_shards(spark.range(600), 2, xxhash64("id"), lit(1))

    sharding.write_shards(sharded, str(tmp_path / "shards"))

    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(300))


def test_equal_keys_are_ordered_by_tiebreaker_columns(spark):
    df = spark.range(90).orderBy(F.hash("id"))

    sharded = sharding.assign_shards(df, 3, col("id") % 3, lit(1), then_by=["id"])

    assert_rows(sharded, [(i, i % 3, i // 3) for i in range(90)])


def test_shuffle_separates_document_epochs_and_is_deterministic(documents_of):
    documents = documents_of([(i, f"text {i}") for i in range(200)] * 3)

    sharded = sharding.shuffle_into_shards(documents, 4)

    doc_order = [
        doc_id
        for shard_rows in collect_shards(sharded, "doc_id").values()
        for doc_id in shard_rows
    ]
    assert len(doc_order) == 600 and len(list(groupby(doc_order))) > 590
    assert_rows(
        sharding.shuffle_into_shards(documents.repartition(5), 4), collect_rows(sharded)
    )
