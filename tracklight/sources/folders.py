"""Folder utilities and checkpointing on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tracklight.session import is_local


class Folder:
    """A path on any Hadoop-compatible file system."""

    _made_in_this_run: ClassVar[set[str]] = set()

    def __init__(self, spark: SparkSession, path: str | Folder) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _location(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> Any:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def numbered(self, key: str) -> list[int]:
        """Return the numbers of the entries named ``key=<number>``, in ascending order."""
        return sorted(int(name[len(key) + 1 :]) for name in self.names(f"{key}="))

    def names(self, prefix: str) -> list[str]:
        """List the entry names in this folder that start with ``prefix``."""
        if not self.exists():
            return []
        # Fetch the listing as a single string to avoid one JVM call per entry.
        statuses = self._files.listStatus(self._location)
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(jvm, "scala.runtime.ScalaRunTime")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        return [
            name
            for path in listing.split("\n")
            if (name := path.rpartition("/")[2]).startswith(prefix)
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def fresh(self, purpose: str) -> Folder:
        """Return a unique subfolder path and register it as owned by this run."""
        folder = self / f"{purpose}-{uuid.uuid4().hex}"
        self._made_in_this_run.add(folder.path)
        return folder

    def rename_to(self, target: Folder) -> None:
        """Publish this folder with a single rename to ``target``, which must not exist."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise FileExistsError(f"could not publish {self} as {target}")
        if self.path in self._made_in_this_run:
            self._made_in_this_run.remove(self.path)
            self._made_in_this_run.add(target.path)

    def discard(self) -> bool:
        """Delete the folder only if this run created it or its parent. Return whether it was deleted."""
        parent = self.path.rpartition("/")[0]
        if self._made_in_this_run.isdisjoint((self.path, parent)):
            return False
        self._made_in_this_run.discard(self.path)
        return self._files.delete(self._location, True)


_scratch_to_release: ContextVar[list[Folder]] = ContextVar("scratch_to_release")


def _get_checkpoint_root(spark: SparkSession) -> Folder:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tracklight-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return Folder(spark, root)


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a new scratch folder on shared storage, for output with no caller-supplied path."""
    folder = (_get_checkpoint_root(spark) / "tracklight").fresh(purpose)
    _scratch_to_release.get([]).append(folder)
    return folder


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block when it exits."""
    scratch_folders: list[Folder] = []
    token = _scratch_to_release.set(scratch_folders)
    try:
        yield
    finally:
        _scratch_to_release.reset(token)
        for folder in scratch_folders:
            folder.discard()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    _get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute aggregate ``metrics`` in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return checkpointed_df, observation.get


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Unlike ``checkpoint``, this resets size estimates, as iterative joins need."""
    path = create_scratch_folder(rows.sparkSession, "stored").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints the latest state of a loop as Parquet to keep query plans and storage bounded."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._folder = create_scratch_folder(spark, purpose)
        self._latest: Folder | None = None

    def advance(
        self, state: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Replace the previous checkpoint with ``state``, computing ``metrics`` during the write."""
        observation = Observation()
        target = self._folder.fresh("state")
        state.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ).write.parquet(target.path)
        if self._latest is not None:
            self._latest.discard()
        self._latest = target
        return (
            state.sparkSession.read.schema(state.schema).parquet(target.path),
            observation.get,
        )
