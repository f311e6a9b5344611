"""Shared Spark session and dataset fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.support")

GENERATED_DATASETS = ("awkward", "empty")


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="sf0.001,awkward,empty",
        help="data sets to check exact results on: awkward, empty or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        names = metafunc.config.getoption("data").split(",")
        metafunc.parametrize("data", names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # Some tests collect whole tables of vectors.
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Reduce per-job overhead, since the tests run thousands of tiny jobs.
        .config("spark.default.parallelism", "4")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Use a large UTC offset to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_set(tmp_path_factory):
    """Return a function that loads datasets by name, generating synthetic ones on first use."""
    from tests.support import made_up
    from tests.support.data_set import DataSet

    cache = {}

    def load_dataset(name):
        if name not in cache and name in GENERATED_DATASETS:
            folder = tmp_path_factory.mktemp(name)
            made_up.write_tables(folder, getattr(made_up, f"{name}_tables")())
            cache[name] = DataSet(str(folder))
        elif name not in cache:
            cache[name] = DataSet(os.path.join(os.environ["TEST_DATA_DIR"], name))
        return cache[name]

    return load_dataset


@pytest.fixture
def data(request, data_set):
    return data_set(request.param)


@pytest.fixture
def awkward(data_set):
    return data_set("awkward")


@pytest.fixture
def empty(data_set):
    return data_set("empty")


@pytest.fixture
def learnable(data_set):
    """Return a dataset with enough labelled images to verify that a model learns."""
    return data_set("sf0.01")


@pytest.fixture
def output(tmp_path):
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")
