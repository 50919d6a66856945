"""Shared fixtures for the local Spark session and the test data folders."""

from __future__ import annotations

import os

import pytest

from linkscore.plans.workspace import SHARED_FOLDER_SETTING
from linkscore.session import LOCAL_SETTINGS, build_session, temporary_settings
from tests import odd_tables

# The tests run thousands of tiny jobs, so start-up cost matters and peak throughput does not.
TEST_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        f"{LOCAL_SETTINGS['spark.driver.extraJavaOptions']} -XX:TieredStopAtLevel=1"
    ),
    # Use a non-UTC zone to verify that results do not depend on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    workspace_settings = {SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared"))}
    session = build_session(
        "linkscore-tests", local_cores=3, settings=TEST_SETTINGS | workspace_settings
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable auto-broadcast and partition coalescing so small inputs get large-input plans."""
    cluster_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, cluster_settings):
        yield


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def medium_data(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )
