"""Typed tables written between stages, with restart-safe commits.

A stage writes into a new ``attempt-*`` folder under its table path and is
committed once Spark's job commit has left ``_SUCCESS`` there.  A restarted
job reuses the first committed attempt instead of recomputing it, and never
sees a half-written one.  Such tables are never deleted: an attempt that died
stays as it was and is ignored.  Tables that only cut a plan belong to one run
and go with it if the run is inside :func:`temporary_tables`.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Folders that cut_lineage has made inside the innermost temporary_tables block.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def path_is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` in name order; empty if it is absent."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath) if s.isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of the file system Spark resolves it on."""
    fs, jpath = _hadoop_fs(spark, path)
    return str(fs.makeQualified(jpath).toString())


def run_identity(spark: SparkSession, data_dir: str, **parameters) -> str:
    """A short name for the inputs and parameters of a run.

    Inputs count by the path, length and time of change of every file, so a
    stage is never read back for other data or other parameters.
    """
    fs, root = _hadoop_fs(spark, data_dir)
    files = fs.listFiles(root, True)
    seen = []
    while files.hasNext():
        f = files.next()
        seen.append((str(f.getPath()), f.getLen(), f.getModificationTime()))
    text = repr((sorted(seen), sorted(parameters.items())))
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def committed_attempt(spark: SparkSession, path: str, identity: str = "") -> str | None:
    """The first committed attempt folder of a table, of the run ``identity`` if given, or None."""
    for name in list_dirs(spark, path):
        if name.startswith(f"attempt-{identity}") and path_exists(spark, f"{path}/{name}/{SUCCESS_MARKER}"):
            return f"{path}/{name}"
    return None


def new_attempt(path: str, identity: str = "") -> str:
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime())
    return f"{path}/attempt-{identity and identity + '-'}{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                identity: str = "") -> str:
    """Writes ``df`` as a new attempt of the table at ``path``; returns the attempt folder."""
    attempt = new_attempt(path, identity)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    return attempt


def stage_table(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                partition_by: list[str] | None = None, identity: str = "") -> DataFrame:
    """Returns the committed table at ``path``, building and writing it first if needed.

    With an ``identity`` (see :func:`run_identity`) only a table of that
    identity is read back.
    """
    done = committed_attempt(spark, path, identity)
    if done is None:
        done = write_table(build(), path, partition_by, identity)
    return spark.read.parquet(done)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes, at the end of the block, the tables that :func:`cut_lineage` wrote in it.

    Write a job's result inside the block, as a DataFrame that reads removed
    tables fails later.  The block removes only folders made in it, each of
    which has a fresh name, so neither another job nor a restart can need
    them; stage tables, which a restart reads back, stay.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for folder in made:
            fs, path = _hadoop_fs(spark, folder)
            fs.delete(path, True)


def cut_lineage(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to a fresh table in the shared checkpoint folder and reads it back.

    Unlike an eager ``checkpoint()``, which runs the plan once to count and
    again to save, the write computes the plan a single time; the table read
    back also carries file statistics that the planner can size joins by.
    """
    from coedit.session import work_dir

    spark = df.sparkSession
    folder = work_dir(spark, f"stage-{name}")
    made = _made.get()
    if made is not None:
        made.append(folder)
    return spark.read.parquet(write_table(df, folder))
