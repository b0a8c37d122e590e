"""Run the corpus tests on a few partitions so that results must be merged across tasks."""

import pytest


@pytest.fixture
def spark(spark):
    """Return an isolated session with three shuffle partitions and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
