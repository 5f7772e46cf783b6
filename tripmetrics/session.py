"""SparkSession helpers and the recommended Spark configuration for these jobs.

Results do not depend on this configuration: every job also accepts a caller-provided session.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Only affects files with timezone-aware timestamps, which become wall-clock times in this zone.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # HotSpot does not JIT-compile methods over 8000 bytes, making whole-stage codegen slower there.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Sketches per zone and day would otherwise use sort-based aggregation after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every expression dominates the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "tripmetrics", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource settings come from ``spark-submit``."""
    conf = {**SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with the caller's config plus ``overrides``, leaving ``spark`` unchanged."""
    session = spark.newSession()
    runtime_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in {**runtime_conf, **overrides}.items():
        session.conf.set(key, value)
    return session


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply config overrides, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
