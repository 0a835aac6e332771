"""Session settings and working folders.

Jobs write intermediate and result tables. On a cluster they must live in a
shared folder, so the working root is the session's checkpoint folder
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``). Only when none
is configured, as in local tests, is a fresh local folder created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC times, whole corrupt lines and adaptive execution.

    With partial JSON results, a line holding an array with one bad element
    would give a row per element instead of one corrupt record.

    Pickup times carry no offset, so they are read as UTC. Adaptive execution
    coalesces small shuffle partitions, turns joins with a small measured side
    into broadcasts and splits skewed join partitions at run time. Times are
    stored in a form for which Parquet keeps lowest and highest values. Runs name
    their files one by one, so a task lists many paths instead of one.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", "128")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.json.enablePartialResults", "false")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session, set to a new local one if unset.

    Executors on other machines cannot see a local folder, so on a cluster an
    unset checkpoint folder is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/meterline/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Plain filesystem path of a ``file:`` URI (other paths are returned unchanged)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop filesystem the session can reach."""
    fs, target = _on_filesystem(spark, path)
    return bool(fs.exists(target))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in a folder; none if it doesn't exist."""
    fs, target = _on_filesystem(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(target)] if fs.exists(target) else []


def _on_filesystem(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def unique_name(prefix: str) -> str:
    """A catalog-safe unique name."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
