import os

import pytest

from tests import odd_tables
from wattloom.session import build_session

# Tests run many plans once each, so the JVM's optimizing compiler would only slow them down.
QUICK_START = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[8,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": QUICK_START,
            # A time zone with DST exposes any step that treats naive timestamps as timezone-aware.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd-tables")
    odd_tables.write(data_dir, odd_tables.generate_tables())
    return str(data_dir)
