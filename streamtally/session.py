"""Spark session defaults and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def cluster_conf(executors: int, cores_per_executor: int = 4) -> dict[str, str]:
    """Settings for large inputs on a cluster.

    Shuffles get about three partitions per core and adaptive execution
    coalesces them toward 256 MB; scan splits are 256 MB; streaming state
    (record de-duplication, event-time windows) lives in RocksDB, so it may
    outgrow executor memory.
    """
    cores = max(1, executors * cores_per_executor)
    return {
        "spark.sql.shuffle.partitions": str(3 * cores),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def build_session(master: str | None = None, app_name: str = "streamtally",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Times are handled in UTC and adaptive execution is on, so small shuffle
    outputs are coalesced and skewed join partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def side_by_side(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps at the same time and return their results.

    A step that writes a small table leaves most cores idle; Spark fills them
    with the tasks of the others. If a step fails, its error is raised once all have ended.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


def use_utc(spark: SparkSession) -> None:
    """Read and format times in UTC, as every job in this package does."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state and written tables.

    It is the checkpoint folder of the SparkContext (set with
    ``setCheckpointDir``, which overrides the cluster's ``spark.checkpoint.dir``
    setting), else that setting. Only when neither exists and Spark runs in
    local mode, a fresh local folder is made and registered; on a cluster, where
    every machine would write to a disk of its own, that is an error.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="streamtally-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of a job."""
    return join_path(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, in whatever store it lies."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(hadoop_path) and store.getFileStatus(hadoop_path).isDirectory()


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as hdfs:// intact."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def local_path(path: str) -> str:
    """Strip a file: scheme so local helpers can open the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
