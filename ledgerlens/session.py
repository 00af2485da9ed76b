"""Session settings and lineage cutting.

The library never creates a session behind the caller's back; ``build_session``
is a convenience for scripts and tests.  ``materialize`` writes a reliable
checkpoint into the folder the cluster names in ``spark.checkpoint.dir`` so
that a lost executor never forces a long lineage to be recomputed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Recommended settings: UTC session clock (dates and months are UTC calendar
# units; the jobs do not depend on it, but displayed timestamps do), adaptive
# execution for shuffle sizing and skew, and removal of checkpoint files once
# the checkpointed data is no longer referenced.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Taken from the SparkContext, which picks up ``spark.checkpoint.dir``.
    When none is configured the folder lies beside the tables, below the
    warehouse, which driver and executors share.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    sc.setCheckpointDir(f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` as a reliable checkpoint and return the copy.

    Used where a derived table is read by several later stages (tile ranks,
    k-means iterations); the copy lives in shared storage and cuts lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Folders that this process made, and those that the innermost ``temporary_tables`` block deletes.
_made: set[str] = set()
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def new_folder(spark: SparkSession) -> str:
    """A fresh path for a table below the checkpoint folder."""
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    _made.add(path)
    return path


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a table at a path that ``new_folder`` gave out in this process; any other is refused."""
    if path not in _made:
        raise ValueError(f"not a folder of this run: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _made.remove(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``written`` makes inside the block when it ends.

    Frames read these tables when they run, so save or collect results inside the block.
    """
    folders: list[str] = []
    outer = _temporary.set(folders)
    try:
        yield
    finally:
        _temporary.reset(outer)
        for folder in folders:
            delete_folder(spark, folder)


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and read it back.

    For intermediates with several readers: the work above them runs once,
    readers prune columns, and a lost executor costs no recomputation.  The
    table stays until the surrounding ``temporary_tables`` block ends.
    """
    spark = df.sparkSession
    path = new_folder(spark)
    folders = _temporary.get()
    if folders is not None:
        folders.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
