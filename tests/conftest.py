"""Sessions and input folders for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from quotelens.session import build_session
from quotelens.sizing import SMALL_TABLE_SETTING

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """A session in which no table counts as small, so that the plans for huge inputs are run."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Runs a test once with the plans for small inputs and once with those for huge ones."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Fills with the physical plan of every DataFrame that the test writes or fetches."""
    frame_type, explained = type(spark.range(0)), []

    def recorded(action):
        def run(frame):
            computed = frame.groupBy().count() if action.__name__ == "count" else frame
            execution = computed._jdf.queryExecution()
            explained.append(
                spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
            )
            return action(frame)

        return run

    monkeypatch.setattr(frame_type, "write", property(recorded(frame_type.write.fget)))
    for action in ("collect", "count", "isEmpty", "toArrow"):
        monkeypatch.setattr(frame_type, action, recorded(getattr(frame_type, action)))
    return explained


@pytest.fixture(scope="session")
def small_data() -> str:
    """A few thousand quotes."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Enough quotes to measure the accuracy of a model."""
    return _get_data_dir("sf0.01")


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
