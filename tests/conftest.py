from __future__ import annotations

import pytest

from deskferry.session import get_session
from tests.desks import make_edge_case_dataset, make_small_dataset
from tests.helpers import LARGE_DATA_SETTINGS, settings, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # The tests run many short queries, for which the JVM's optimising JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            # A zone with daylight saving and a half-hour offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["as planned for small tables", "as planned for large tables"])
def either_plan(request, spark):
    with settings(spark, LARGE_DATA_SETTINGS if "large" in request.param else {}):
        yield


@pytest.fixture(scope="session")
def small(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("small"), **make_small_dataset())


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), **make_edge_case_dataset())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))
