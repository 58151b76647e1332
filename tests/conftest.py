import os
from contextlib import ExitStack

import pytest

from tests.support.messy import generate_messy_tables
from tests.support.query_plans import physical_plan
from tests.support.tables import write_tables
from wealthloom import Warehouse, build_session
from wealthloom.plans.catalogue import PLANS
from wealthloom.session import configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "3",
            # Use a large UTC offset to expose time zone dependencies.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            # Reduce codegen and bookkeeping overhead, which dominates thousands of tiny queries.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    """Return a function that maps a scale factor to its sample warehouse path."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return lambda scale: os.path.join(data_dir, f"sf{scale}")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    """Return the path to a small warehouse with every kind of data quality issue."""
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables())


@pytest.fixture
def warehouse_of(spark, tmp_path_factory):
    """Return a warehouse factory that takes rows by table name. Omitted tables are empty."""
    return lambda **tables: Warehouse(
        spark, write_tables(tmp_path_factory.mktemp("data"), tables)
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "job output")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config for the duration of a test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_getter = dataframe_cls.write.fget

    def write_spy(df):
        plans.append(physical_plan(df))
        return original_getter(df)

    monkeypatch.setattr(dataframe_cls, "write", property(write_spy))
    return plans


@pytest.fixture
def report(spark, warehouse_of):
    """Return a function that runs a standard report on a warehouse built from the given rows."""
    return lambda name, **tables: PLANS[name](spark, warehouse_of(**tables).folder)
