"""Small test corpora. All texts, numbers and names are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "north": ["th", "er", "ing", "an", "wh", "ed", "ly", "ou"],
    "south": ["ció", "ña", "os", "que", "ll", "ado", "ez", "mi"],
    "east": ["ка", "ов", "ни", "ст", "ры", "ще", "ло", "ть"],
}

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "\0" * 70,
    "— … ¿",
    "😀 naïve İß Ω",
    "ab " * 9_000,
]

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [1.0, None],
    [math.nan] * 16,
    [1.0, -math.inf],
    [0.5, -0.25],
]

# Column names that the operators use themselves, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = [
    *"key size draw row document piece shard slot found hits digest sign count label".split(),
    *"score group kept target epochs secrets pseudonyms vector leaf toxic_score".split(),
    *"cell block lane turn is_anchor window coded code error length ids copy place".split(),
    "a.b",
    "with space",
]


class TextGenerator(random.Random):
    """Seeded random text generator for synthetic languages."""

    def words(self, count, language="north"):
        syllables = SYLLABLES[language]
        return [
            "".join(self.choices(syllables, k=self.randint(2, 4))) for _ in range(count)
        ]

    def prose(self, count, language="north"):
        return " ".join(self.words(count, language))

    def edited(self, text, n_edits):
        words = text.split()
        for index in self.sample(range(len(words)), n_edits):
            words[index] = f"edit{self.randrange(10**9)}"
        return " ".join(words)


def clustered_vectors(count, dim, clusters, spread=0.05, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(clusters, dim)) / math.sqrt(dim)
    vectors = centroids[rng.integers(clusters, size=count)]
    return (
        (vectors + spread * rng.normal(size=vectors.shape)).astype(np.float32).tolist()
    )


def arrow_table(name, rows):
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_corpus(folder, **tables):
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder, name, *columns):
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
