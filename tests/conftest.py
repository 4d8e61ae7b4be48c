from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from policyloom import Sources, build_session
from policyloom.sources.scratch import Workspace
from tests.messy import generate_messy_sources
from tests.support import data_dir, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tables are tiny, so large memory pages and whole-stage codegen would dominate the run time.
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    with Workspace(spark) as temp_workspace:
        yield temp_workspace


@pytest.fixture(scope="session")
def sources_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Sources]:
    """Return a factory that writes the given rows to extract files and loads them as `Sources`."""
    return lambda **rows: Sources.from_extracts(
        spark, write_sources(tmp_path_factory.mktemp("extracts"), rows)
    )


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("messy"), generate_messy_sources(seed=1)
    )


@pytest.fixture(scope="session", params=["sf0.01", "messy"])
def input_dir(request: pytest.FixtureRequest, messy_dir: str) -> str:
    """Return the directory of the realistic extracts or of the small ones with frequent edge cases."""
    return messy_dir if request.param == "messy" else data_dir(request.param)
