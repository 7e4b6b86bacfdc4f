from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def large_scale_plans(spark: SparkSession, low_skew_limit: None) -> Iterator[None]:
    """Force small inputs through the shuffle and salted joins used at scale."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
