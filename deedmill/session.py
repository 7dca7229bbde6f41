"""Spark session setup and tuning. These settings do not affect job results."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A Python worker needs several times the memory of its Arrow batch, which is up to 64 MB by default.
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Pages and checkpoints compress about 20x, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": str(128 * 1024),
    # Listing a store's partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # A single collection job generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULTS_LOCK = threading.Lock()
_DEFAULTS_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when spark-submit provides it."""
    builder = SparkSession.builder.appName("deedmill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Contexts may overlap, including across threads. Each setting is reference counted and is unset
    when the last context using it exits.
    """
    with _DEFAULTS_LOCK:
        applied_keys = [
            key
            for key in settings
            if _DEFAULTS_REF_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _DEFAULTS_REF_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            for key in applied_keys:
                _DEFAULTS_REF_COUNTS[spark, key] -= 1
                if not _DEFAULTS_REF_COUNTS[spark, key]:
                    del _DEFAULTS_REF_COUNTS[spark, key]
                    spark.conf.unset(key)
