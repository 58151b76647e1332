from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, TextGenerator, write_corpus
from tests.support.compare import collect_rows
from wealthloom.scratch import materialize, get_shared_folder


def test_each_stage_processes_previous_stage_output(spark, documents_of, tmp_path):
    generator = TextGenerator(18)
    languages = list(SYLLABLES) * 40
    rows = [
        (i, generator.prose(80, lang), lang, f"s{i % 4}")
        for i, lang in enumerate(languages)
    ]
    question = generator.prose(12)
    rows += [
        (200, None, "north", "s0"),
        (201, "1 2 3", None, None),
        (202, rows[0][1], None, "s1"),
        (203, generator.edited(rows[1][1], 1), "south", None),
        (204, f"{generator.prose(40)} {question}", "north", "s2"),
        (205, generator.prose(9_000), None, None),
        rows[5],
    ]
    corpus_dir, docs = write_corpus(tmp_path, benchmark=[(1, question)]), documents_of(
        rows
    )
    input_columns = docs.columns
    input_rows = set(collect_rows(docs))
    stage_doc_counts = []

    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        stage_doc_counts.append(
            Counter(doc_id for (doc_id,) in collect_rows(docs.select("doc_id")))
        )
        assert {row[: len(input_columns)] for row in collect_rows(docs)} <= input_rows
        assert docs.columns == input_columns or stage is corpus_pipeline.cut_into_shards

    renamed_columns = [
        f"input_{name}" if name in ("shard", "slot") else name for name in input_columns
    ]
    assert docs.columns == [*renamed_columns, "shard", "slot"]

    clean_ids = [*range(120), 205]
    identified, deduplicated, decontaminated, mixed, sharded = stage_doc_counts
    assert identified == Counter([*clean_ids, 5, 202, 203, 204])
    assert deduplicated == Counter([*clean_ids, 204])
    assert decontaminated == Counter(clean_ids)
    assert set(mixed) < set(clean_ids) and max(mixed.values()) == 3
    assert sharded == mixed
    assert docs.select("shard", "slot").distinct().count() == mixed.total()


@pytest.fixture
def stages(monkeypatch):
    """Replace the pipeline stages with mocks that each materialize an intermediate table."""
    mocks = [Mock(side_effect=lambda _, docs, __: materialize(docs)) for _ in range(4)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(zip("abcd", mocks)))
    return mocks


def test_run_retains_only_final_stage_tables(spark, tmp_path, stages):
    existing_paths = set(Path(get_shared_folder(spark)).iterdir())

    result = corpus_pipeline.run(spark, write_corpus(tmp_path, documents=[(1, "text")]))

    assert len(set(Path(get_shared_folder(spark)).iterdir()) - existing_paths) == 2
    assert result.count() == 1 and all(stage.call_count == 1 for stage in stages)


def test_interrupted_run_resumes_from_last_checkpoint(spark, tmp_path, output, stages):
    corpus_dir = write_corpus(tmp_path, documents=[(1, "text")])
    original_side_effect = stages[2].side_effect
    stages[2].side_effect = InterruptedError
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_with_checkpoints(spark, corpus_dir, output)
    stages[2].side_effect = original_side_effect

    assert corpus_pipeline.run_with_checkpoints(spark, corpus_dir, output).count() == 1
    assert [stage.call_count for stage in stages] == [1, 1, 2, 1]


def test_fully_filtered_corpus_produces_no_shards(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=list(enumerate(EDGE_CASE_TEXTS[:3])))

    result = corpus_pipeline.run(spark, corpus_dir)

    assert result.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
    assert result.isEmpty()
