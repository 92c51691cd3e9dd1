import os

import pytest

from shelfcast.session import build_session
from tests import odd_shop
from tests.support import LARGE_TABLE_CONF, configured


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny plans once each, so the JVM's optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def shop(tmp_path_factory):
    """A data directory of edge-case rows whose initial export has no foreign key violations."""
    return odd_shop.write(odd_shop.tables(), tmp_path_factory.mktemp("shop"))


@pytest.fixture(scope="session")
def broken_shop(tmp_path_factory):
    return odd_shop.write(
        odd_shop.with_broken_references(odd_shop.tables()),
        tmp_path_factory.mktemp("broken"),
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return odd_shop.write({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def nothing_is_small(spark):
    with configured(spark, LARGE_TABLE_CONF):
        yield
