"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from pyspark.sql import DataFrameWriter, SparkSession

from kerbstone.operators import joins
from kerbstone.session import build_session, default_settings
from kerbstone.sources.parquet import table_path
from tests.compare import get_physical_plan
from tests.odd_rows import EDGE_CASE_ROWS
from tests.rows import make_arrow_table

# Every Hypothesis example runs Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark", max_examples=5, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_at_scale(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to mimic query plans for large tables."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, overrides):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch) -> None:
    """Run a test once with tables under the broadcast threshold, and once with all tables over it."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during a test, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir) -> str:
    """Return a directory containing the small tables with hand-written edge-case rows prepended."""
    data_dir = str(tmp_path_factory.mktemp("odd"))
    for spec, rows in EDGE_CASE_ROWS.items():
        edge_cases = make_arrow_table(spec, rows, first_row=1_000_000)
        base_table = pq.read_table(table_path(small_dir, spec.name)).cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([edge_cases, base_table]), table_path(data_dir, spec.name)
        )
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for spec in EDGE_CASE_ROWS:
        pq.write_table(make_arrow_table(spec, []), table_path(data_dir, spec.name))
    return data_dir
