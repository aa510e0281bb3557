"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, field
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quotelens.sources.filesystem import remove_owned_folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.scheduler.mode": "FAIR",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per-write override for narrow rows processed in Python. Arrow batches are then limited by row
# count only, so Spark does not recompute the size of every column after each row.
NARROW_ROW_ARROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}

Result = TypeVar("Result")

_settings_lock = threading.RLock()
_scope: ContextVar[ScratchScope | None] = ContextVar("scratch_scope", default=None)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. Master, memory and shuffle partitions are left to ``spark-submit``."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("quotelens").config(map=options).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, e.g. while a streaming query copies them at start."""
    with _settings_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind ``df`` to a cloned session so that ``settings`` apply only to its own actions."""
    spark = df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    for name, value in settings.items():
        cloned_session.conf().set(name, value)
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(cloned_session, df._jdf.logicalPlan()), spark)


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _settings_lock:
        configured = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        current = sc.getCheckpointDir()
        if configured and not (
            current and urlparse(configured).path.rstrip("/") in current
        ):
            sc.setCheckpointDir(configured)
        elif not current:
            sc.setCheckpointDir(_get_local_scratch_dir(sc.master))
        return sc.getCheckpointDir()


def _get_local_scratch_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="quotelens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    path = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    if scope := _scope.get():
        scope.paths.append(path)
    return path


@dataclass
class ScratchScope:
    """Tracks the scratch paths allocated within a ``scratch_scope``."""

    paths: list[str] = field(default_factory=list)
    kept: set[str] = field(default_factory=set)

    def keep(self, df: DataFrame) -> DataFrame:
        """Retain the scratch tables that ``df`` reads, passing them to the parent scope on exit."""
        self.kept.update(self._read_by(df))
        return df

    def free(self, df: DataFrame) -> None:
        """Immediately delete the scratch tables in this scope that ``df`` reads."""
        for path in self._read_by(df):
            remove_owned_folder(df.sparkSession, path)
            self.paths.remove(path)

    def _read_by(self, df: DataFrame) -> list[str]:
        dir_names = {name for file in df.inputFiles() for name in file.split("/")[:-1]}
        return [path for path in self.paths if path.rpartition("/")[2] in dir_names]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[ScratchScope]:
    """Track the scratch tables created in the block (e.g. one batch) and delete them on exit."""
    scope, parent_scope = ScratchScope(), _scope.get()
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        for path in scope.paths:
            if path not in scope.kept:
                remove_owned_folder(spark, path)
            elif parent_scope:
                parent_scope.paths.append(path)


def materialize(
    df: DataFrame, prefix: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared scratch directory and read it back.

    Unlike a cache, the table survives executor loss, supports column pruning on later reads,
    and gives the planner an accurate size for subsequent joins. ``settings`` apply to this
    write only.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    (with_settings(df, settings) if settings else df).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that short ones do not leave the cluster idle."""
    targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
