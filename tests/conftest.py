"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests import made_up
from tillhouse.session import create_session
from tillhouse.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Tests run many tiny queries, so planning and compilation dominate the runtime.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "400",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(samples, tmp_path_factory) -> str:
    """Write the smallest sample tables with edge cases, ties, duplicates and skewed keys holding a third of all rows."""
    return made_up.write_edge_case_tables(
        samples / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(samples, tmp_path_factory) -> str:
    """Write an empty version of every input table."""
    return made_up.write_empty_tables(
        samples / "sf0.001", tmp_path_factory.mktemp("empty")
    )


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session configuration until the end of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Force multiple partitions and shuffle joins so that small inputs execute like large ones."""
    settings(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def executed_plans(spark):
    """Return a function that lists the final physical plans of all queries executed since its previous call."""
    status_store, last_seen_id = spark._jsparkSession.sharedState().statusStore(), -1

    def get_plans_since_last_call():
        nonlocal last_seen_id
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        newest_first, plans, previous_id = (
            status_store.executionsList().reverseIterator(),
            [],
            last_seen_id,
        )
        while (
            newest_first.hasNext()
            and (query := newest_first.next()).executionId() > previous_id
        ):
            last_seen_id = max(last_seen_id, query.executionId())
            if previous_id < 0:
                break
            plans.append(query.physicalPlanDescription().split("== Initial Plan ==")[0])
        return plans

    spark.range(1).collect()
    get_plans_since_last_call()
    return get_plans_since_last_call
