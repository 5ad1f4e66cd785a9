"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def build_session(app_name: str = "shelfwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution and UTC time; extra settings win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)

    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Catalog versions, quarantine tables and stream checkpoints live below it. The setting is read
    from the session, never invented here.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/shelfwise/{purpose}/{uuid.uuid4().hex}"


_scopes = threading.local()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and return it read back.

    The table survives the loss of any executor (unlike caching or local checkpoints), and
    later plans start from its files instead of repeating the work. Compared with
    ``checkpoint()``, whose files hold serialised rows, the Parquet copy is compressed and
    columnar, so a reader of a few columns of a wide parsed payload reads only those.
    Inside :func:`lineage_scope` the table is removed when the scope ends.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "lineage")
    df.write.parquet(path)
    stack = getattr(_scopes, "stack", None)
    if stack:
        stack[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def lineage_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the lineage tables written inside the block once it ends.

    For work whose results are written elsewhere before the block ends (a job's committed
    version), so the shared folder does not keep a parsed copy of every run. Only the folders
    that :func:`cut_lineage` created inside the block are removed.
    """
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    made: list[str] = []
    stack.append(made)
    try:
        yield
    finally:
        stack.pop()
        for path in made:
            _remove(spark, path)


def _file_system(spark: SparkSession, path: str):
    """``path`` and the file system that holds it, whichever that is."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _remove(spark: SparkSession, path: str) -> None:
    """Delete one folder that this library wrote in the same run."""
    folder, files = _file_system(spark, path)
    files.delete(folder, True)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, in order; none if it doesn't exist."""
    folder, files = _file_system(spark, path)
    return sorted(entry.getPath().getName() for entry in files.listStatus(folder)) if files.exists(folder) else []
