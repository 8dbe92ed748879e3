import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.samples import generate_dirty_company, build_small_company, write_extracts


@pytest.fixture(scope="session")
def spark():
    # This time zone skipped 30 December 2011, so it exposes any result that depends on the session time zone.
    spark_conf = {
        "spark.sql.session.timeZone": "Pacific/Apia",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the session config: `with settings({...}):`."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("small"), build_small_company())


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("messy"), generate_dirty_company(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
