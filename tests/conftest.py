import os
from threading import Event, Thread

import pytest

from grantgraph.session import LOCAL_SETTINGS, get_session
from tests import odd_tables
from tests.compare import connect_duckdb


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[*]", LOCAL_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(sample_root) -> str:
    return os.path.join(sample_root, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(sample_root) -> str:
    return os.path.join(sample_root, "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a data folder of small tables that cover edge cases."""
    return odd_tables.write_folder(
        tmp_path_factory.mktemp("odd"), **odd_tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small_dir", "large_dir"])
def sample_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def download_dir(odd_dir, tmp_path_factory) -> str:
    """Write the edge-case export files to a temporary download folder."""
    folder = tmp_path_factory.mktemp("downloads")
    for path, content in (
        connect_duckdb(odd_dir)
        .sql("SELECT file_path, content FROM export_files")
        .fetchall()
    ):
        (folder / path).parent.mkdir(exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def losses(spark, configure):
    """Simulate executor loss by dropping all shuffle output and cached RDDs three times, Spark's stage retry limit."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def simulate_executor_loss() -> None:
        for _ in range(3):
            if stop_event.wait(0.8):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = Thread(target=simulate_executor_loss)
    thread.start()
    yield
    stop_event.set()
    thread.join()
