import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from keelson.session import build_session

    checkpoint = tmp_path_factory.mktemp("shared")
    session = build_session(master="local[8]", shuffle_partitions=8, app_name="keelson-tests",
                            extra={"spark.checkpoint.dir": str(checkpoint),
                                   "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
