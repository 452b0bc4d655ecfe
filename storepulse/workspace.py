"""Cluster utilities: shared storage for results that must survive executor loss, caching and concurrent execution."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_settings_lock = threading.Lock()
_scope_tables: ContextVar[list[str]] = ContextVar("scope_tables")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for non-adaptive shuffles: the session's, or one per core if unset in local mode."""
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not set on the session, for a short operation that copies the session conf."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="storepulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    return (
        output
        or f"{get_shared_folder(spark).rstrip('/')}/storepulse-{uuid.uuid4().hex}"
    ).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared folder and return a DataFrame that reads it back.

    Besides truncating the lineage, this enables column pruning downstream and gives the planner the actual size
    instead of an estimate, which would otherwise grow without bound across iterative joins.
    """
    spark = df.sparkSession
    scratch_dir = f"{get_shared_folder(spark).rstrip('/')}/storepulse-scratch/{spark.sparkContext.applicationId}"
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    register_scope_cleanup(path)
    return spark.read.schema(df.schema).parquet(path)


def register_scope_cleanup(temp_path: str) -> None:
    """Register a table just written to a new random path for deletion by the enclosing ``scratch_scope``, if any."""
    _scope_tables.get([]).append(temp_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables ``materialize`` wrote in this scope. DataFrames that read them must not outlive it."""
    temp_paths: list[str] = []
    token = _scope_tables.set(temp_paths)
    try:
        yield
    finally:
        _scope_tables.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, temp_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint_to_shared_folder(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder. Partitioning is preserved, and Spark can clean up the files."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    # Let AQE coalesce the cached partitions; otherwise a small DataFrame is written as hundreds of files.
    with default_settings(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, so that one step's straggler tasks do not leave the cluster idle."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
