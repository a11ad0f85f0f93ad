"""Temporarily override Spark session settings."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from lateline.scaling.crowding import GROUP_LIMIT_SETTING
from lateline.storage.scratch import BROADCAST_LIMIT_SETTING

# Disable broadcasts, split all but the smallest groups, and use a distant session time zone.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: 0,
    GROUP_LIMIT_SETTING: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.session.timeZone": "America/St_Johns",
}


@contextmanager
def changed_settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
