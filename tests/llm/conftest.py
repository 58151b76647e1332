import pyarrow as pa
import pytest

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, arrow_table
from wealthloom.llm.tokens import read_vocabulary


@pytest.fixture(scope="session")
def table_of(spark):
    """Return a factory for multi-partition corpus tables with extra columns to test name collisions."""

    def build_table(name, rows):
        table = arrow_table(name, rows)
        for column in CONFLICTING_COLUMN_NAMES:
            if column not in table.column_names:
                table = table.append_column(column, pa.repeat("extra", len(table)))
        return spark.createDataFrame(table).repartition(3)

    return build_table


@pytest.fixture(scope="session")
def documents_of(table_of):
    """Return a factory that builds a DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    return lambda rows: table_of("documents", rows)


@pytest.fixture(scope="session")
def vocabulary():
    """Load a public byte-level BPE vocabulary."""
    return read_vocabulary("byte_bpe_50k.json")
