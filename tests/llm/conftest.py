"""Spark session fixture with few shuffle partitions and automatic broadcast joins disabled."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def session(spark: SparkSession) -> SparkSession:
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "3")
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    return new_session
