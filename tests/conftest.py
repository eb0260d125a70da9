import os
from collections.abc import Callable, Iterator
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from linkwright.operators.frames import create_literal_df
from linkwright.schemas import SCHEMAS
from linkwright.sources.tables import ParquetTables
from linkwright.storage.staging import Staging
from linkwright.storage.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]).absolute()


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a Spark session that differs from a typical development setup: tasks are retried, workers cannot
    import the package, and the time zone observes daylight saving time."""
    work_dir = tmp_path_factory.mktemp("spark")
    config = {
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(work_dir / "shared"),
        # The remaining settings only reduce startup overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.python.sql.dataFrameDebugging.enabled": False,
    }
    with chdir(work_dir):
        session = (
            SparkSession.builder.master("local[*,2]").config(map=config).getOrCreate()
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=1))


@pytest.fixture
def odd(spark: SparkSession, odd_folder: str) -> ParquetTables:
    return ParquetTables(spark, odd_folder)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema (or table name) and rows."""
    return lambda schema, *rows: create_literal_df(
        spark, rows, SCHEMAS.get(schema, schema)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def staging(spark: SparkSession) -> Iterator[Staging]:
    with Staging(spark) as staging_area:
        yield staging_area


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that every table is treated as large."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("no_broadcast")
