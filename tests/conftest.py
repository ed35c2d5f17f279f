import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.tables import EdgeCaseDataGenerator, write_tables
from touchline.session import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF, build_session
from touchline.sources.scratch import checkpointed


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("local[*]", settings)
    session._jvm.System.setProperty("derby.system.home", str(base_dir))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session that treats nearly every key as hot, broadcasts no lookups, and uses a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, "4")
    session.conf.set(BROADCAST_BYTES_CONF, "0")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return EdgeCaseDataGenerator(seed=0).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def scenario(request, spark, splitting_spark):
    """Return a session and a data directory. The edge-case scenario also exercises every hot-key splitting path."""
    session = splitting_spark if request.param == "awkward" else spark
    return session, request.getfixturevalue(f"{request.param}_data")


@pytest.fixture(scope="session")
def pending_results(request, scenario):
    """Yield a future for each selected test's query. They run concurrently, as one query leaves most cores idle."""
    tests = (test for test in request.session.items if "result" in test.fixturenames)
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(6)
    yield {
        query: pool.submit(lambda query_fn: checkpointed(query_fn(*scenario)), query)
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(query, pending_results):
    """Return the result of the test's ``query`` parameter for the current scenario."""
    return pending_results[query].result()


@pytest.fixture
def data_dir(scenario):
    return scenario[1]


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
