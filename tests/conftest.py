import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hallwatch.session import BROADCAST_BYTES, HOT_KEY_ROWS, TILE_ROWS, build_session
from hallwatch.storage import CHECKPOINT_DIR_KEY
from hallwatch.streaming.runs import RunConfig
from tests.sites import (
    BASIC_RULES,
    RULE_HEADER,
    TopicFeed,
    generate_edge_case_tables,
    write_site_tables,
)

# Limits low enough that a few hundred rows exercise the code paths for large and skewed data.
LOW_LIMIT_SETTINGS = {BROADCAST_BYTES.key: -1, HOT_KEY_ROWS.key: 6, TILE_ROWS.key: 3}
# Small jobs finish before the optimizing JIT compiler pays off. They also benefit from sharing generated code.
_SHORT_JOB_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:MetaspaceSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session with a time zone far from UTC, since results must not depend on the time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _SHORT_JOB_JVM_OPTIONS,
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.codegen.fallback": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def new_session(spark: SparkSession) -> Callable[..., SparkSession]:
    """Return a factory for sessions with isolated configuration; `tight=True` applies `LOW_LIMIT_SETTINGS`."""

    def create_session(tight: bool = False) -> SparkSession:
        session = spark.newSession()
        for key, value in LOW_LIMIT_SETTINGS.items() if tight else ():
            session.conf.set(key, value)
        return session

    return create_session


@pytest.fixture(scope="session")
def tight(new_session: Callable[..., SparkSession]) -> SparkSession:
    return new_session(tight=True)


@pytest.fixture(params=["roomy", "tight"])
def session(
    request: pytest.FixtureRequest, spark: SparkSession, tight: SparkSession
) -> SparkSession:
    """Run a test once on the default code paths and once on those for large and skewed data."""
    return tight if request.param == "tight" else spark


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_site(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def large_site(data_root: str) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_site(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_site_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_site_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def rule_file(tmp_path_factory: pytest.TempPathFactory) -> str:
    path = tmp_path_factory.mktemp("rules") / "rules.csv"
    path.write_text(
        "\n".join([RULE_HEADER, *(",".join(map(str, rule)) for rule in BASIC_RULES)])
    )
    return str(path)


@pytest.fixture
def feed(tmp_path: Path) -> TopicFeed:
    return TopicFeed(tmp_path / "topic.parquet")


@pytest.fixture
def run(tmp_path: Path) -> RunConfig:
    return RunConfig(f"{tmp_path}/checkpoint")


@pytest.fixture(scope="module")
def ahead(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[[Callable], dict[str, Future]]]:
    """Submit `func(**params)` for each selected parametrized test in the module and return futures by test name.

    Small jobs are dominated by query planning, which is single-threaded, so several are run concurrently.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield lambda func: {
        test.name: pool.submit(func, **test.callspec.params) for test in tests
    }
    pool.shutdown(cancel_futures=True)
