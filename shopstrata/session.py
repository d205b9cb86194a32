"""Spark sessions, shared scratch space and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shopstrata.sinks.files import Folder

BATCH_SETTINGS = {
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes to few partitions, so use concurrent file writers to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # The JVM does not JIT-compile larger methods, such as those generated for wide CDC messages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep the last value of a duplicate JSON key instead of rejecting the object.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Each file has a fixed write overhead, so avoid coalescing many small date partitions into one task.
MULTI_DAY_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

CONCURRENT_JOBS = 8

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the warehouse's SparkSession. `master` defaults to the spark-submit value."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # A layer builds many tables concurrently, which would overflow the default codegen cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Capturing each expression's Python call site makes building a plan several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("shopstrata")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**defaults, **BATCH_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    Settings are reference-counted across concurrent jobs and unset when the last job exits.
    """
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        held_keys = [
            key
            for key in settings
            if key in unset_keys or _setting_ref_counts[spark, key]
        ]
        _setting_ref_counts.update((spark, key) for key in held_keys)
        for key in unset_keys:
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _settings_lock:
            for key in held_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def scratch_folder(spark: SparkSession) -> Folder:
    """Return a new folder that all executors can access until the application ends.

    The folder is under `spark.checkpoint.dir`. That setting is optional only in local mode, which
    falls back to a local temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopstrata-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).temporary_child(
        f"shopstrata-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch space and read it back.

    This truncates lineage, survives executor loss and gives downstream joins accurate size stats.
    """
    folder = scratch_folder(df.sparkSession) / "rows"
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def run_in_parallel[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order.

    Every item is attempted; the first failure is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
