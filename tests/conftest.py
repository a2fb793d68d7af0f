import os
from collections.abc import Iterator
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables
from thermowatch.operators import joins
from thermowatch.session import get_session
from thermowatch.streaming.job import Endpoint, StreamJob


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = get_session("local[*]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def nothing_fits_a_broadcast(spark, monkeypatch):
    """Disable broadcast joins to exercise the code paths used for millions of devices."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HEAVY_KEYS", 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def job(spark, tmp_path) -> Iterator[StreamJob]:
    """Yield a streaming job with only two state partitions, since each opens its own state store on every start."""
    (tmp_path / "topic").mkdir()
    source = Endpoint.folder(str(tmp_path / "topic"), maxFilesPerTrigger="1")
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield StreamJob(
        spark, source, str(tmp_path / "output"), str(tmp_path / "checkpoint")
    )
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(sample_root) -> str:
    """Return the path to a sample dataset of about 80 devices."""
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(sample_root) -> str:
    """Return the path to a sample dataset of about 800 devices, large enough to evaluate a model."""
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
