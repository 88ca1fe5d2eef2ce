import os
from pathlib import Path

import pytest

from barloom.session import get_session
from tests.awkward_tables import make_edge_case_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Provide a SparkSession in a time zone with DST gaps to expose unintended shifts of market timestamps."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def table_dirs(request, awkward_dir):
    """Return the edge-case data directory, plus the sample data directory if ``TEST_DATA_DIR`` is set."""
    return [
        awkward_dir,
        *(
            [request.getfixturevalue("sample_dir")]
            if "TEST_DATA_DIR" in os.environ
            else []
        ),
    ]


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
