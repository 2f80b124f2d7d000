import os

import pytest

from reelwright.session import build_session
from reelwright.storage.warehouse import Warehouse
from tests import awkward_tables

# The tests run thousands of tiny jobs, whose generated code is too short-lived to benefit from C2 JIT compilation.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn1g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "400",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


def _get_sample_dir(data_root, name):
    sample_dir = os.path.join(data_root, name)
    if name == "odd" and not os.path.isdir(sample_dir):
        pytest.skip("the sample data has no odd tables")
    return sample_dir


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    """Directory of the sample tables, or of a variant with extra nulls, duplicate rows and duplicate keys."""
    return _get_sample_dir(data_root, request.param)


@pytest.fixture(scope="session", params=["sf0.01", "awkward"])
def catalog_dir(request, data_root, tmp_path_factory):
    """Directory of the sample tables, or of a small catalog with duplicates, ties and edge-case text."""
    if request.param == "awkward":
        return awkward_tables.write(tmp_path_factory.mktemp("awkward"))
    return _get_sample_dir(data_root, request.param)


@pytest.fixture(scope="session")
def tiny_tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")
