import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from meterline.sources.folders import Folder
from tests import odd_fleet
from tests.builders import LARGE_INPUT_CONF, FakeTopic

pytest.register_assert_rewrite("tests.compare")


class SimulatedCrash(Exception):
    pass


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in an unusual time zone, which no result may depend on."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The rest only makes thousands of tiny jobs start faster.
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """A function that changes session settings until the end of the test."""
    earlier = {}

    def apply(settings: dict) -> None:
        for key, value in settings.items():
            earlier.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply
    for key, value in earlier.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_INPUT_CONF)


@pytest.fixture(params=["as_small", "as_large"])
def either_size(request):
    """Run a test twice: as it is, and with ``as_if_large``."""
    if request.param == "as_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(params=["true", "false"], ids=["ansi", "not_ansi"])
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


@pytest.fixture
def despite_crashes(monkeypatch):
    """A function that restarts a job until it ends, and returns how often it crashed.

    The job crashes right after each of its tables has committed its second version.
    """
    publish = Folder.publish

    def publish_and_crash(folder, draft, name):
        publish(folder, draft, name)
        if name in (f"_commits/{1:012d}.json", f"part={1:012d}-batch"):
            raise SimulatedCrash

    def run(job) -> int:
        for crashes in range(10):
            try:
                job()
                return crashes
            except SimulatedCrash:
                continue
            except StreamingQueryException as error:
                if SimulatedCrash.__name__ not in str(error):
                    raise
        pytest.fail("The job makes no progress")

    monkeypatch.setattr(Folder, "publish", publish_and_crash)
    return run


@pytest.fixture
def topic(spark, tmp_path):
    return FakeTopic(spark, tmp_path / "topic")


@pytest.fixture
def out(spark, tmp_path):
    """An empty folder for a test's tables; ``out / name`` is a path as text."""
    return Folder(spark, tmp_path)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_tables():
    return odd_fleet.generate_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables):
    return odd_fleet.write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_fleet.write_tables(tmp_path_factory.mktemp("empty"), {})
