import os
import uuid
from pathlib import Path

import pytest

from tests.support.awkward import write_edge_case_tables
from wickwork.session import build_session
from wickwork.sources.files import Location


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession whose time zone has a DST transition within the test data's range.

    Results must not depend on the time zone. Failed tasks are retried, as on a cluster.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={base_dir}",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / uuid.uuid4().hex))


@pytest.fixture
def database_url():
    """Return the JDBC URL of an empty in-memory Derby database in the driver JVM."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
