"""Small file-system helpers over Hadoop's FileSystem API.

They let a job publish a set of tables atomically (write a new version
directory, then drop a commit marker into it) and find the shared folder the
cluster names for checkpoints.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; used as a commit marker."""
    fs, p, _ = _fs(spark, path)
    fs.create(p, True).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path``; empty when it does not exist."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def new_version_name() -> str:
    """A fresh, time-ordered directory name for one write attempt."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version directories under ``root``, oldest first."""
    return [
        d for d in list_dirs(spark, root)
        if d.startswith("v") and exists(spark, f"{root}/{d}/{COMMIT_MARKER}")
    ]


@contextmanager
def staging(spark: SparkSession, root: str) -> Iterator[Callable[[str, DataFrame], DataFrame]]:
    """A function that writes an intermediate result in a new folder under ``root`` and reads it back.

    This cuts its lineage and computes it once. The folder is made here, and
    goes when the block ends without an error; nothing read from it may be
    used afterwards.
    """
    folder = f"{root}/_staging-{new_version_name()}"

    def put(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
        return spark.read.parquet(f"{folder}/{name}.parquet")

    yield put
    fs, p, _ = _fs(spark, folder)
    fs.delete(p, True)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh local folder is made and set,
    since there every task sees the same disk. On a cluster the setting is
    required, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d
    d = sc.getCheckpointDir()
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    d = tempfile.mkdtemp(prefix="folio-")
    spark.sparkContext.setCheckpointDir(d)
    spark.conf.set("spark.checkpoint.dir", d)
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one job's output."""
    return os.path.join(shared_dir(spark), f"{name}-{new_version_name()}")
