import os
import tempfile

import pytest

from paddock.session import get_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 deliveries (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = get_session("paddock-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": scratch + "/warehouse",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture()
def fresh_store(spark, scratch):
    """Point the jobs at an empty store for one test."""
    root = tempfile.mkdtemp(prefix="store-", dir=scratch)
    previous = spark.conf.get("paddock.output.dir", None)
    spark.conf.set("paddock.output.dir", root)
    yield root
    if previous:
        spark.conf.set("paddock.output.dir", previous)
    else:
        spark.conf.unset("paddock.output.dir")
