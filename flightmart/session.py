"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that must cut lineage (surrogate-key staging, stream checkpoints, scratch
warehouses of the query catalog) write under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on storage every executor can
reach. Only a local-mode session without the setting gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this package benefits from: adaptive execution
# (runtime coalescing, skew-join splitting, broadcast conversion) and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "flightmart",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession with this package's defaults.

    ``master`` is left to the launcher (``spark-submit``) unless given.
    ``shuffle_partitions`` should be sized so one shuffle partition holds about
    128-256 MB at the target scale; adaptive execution coalesces smaller ones.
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


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` (as applied to the SparkContext). A local
    session without it gets a fresh private folder; a cluster session without it
    is an error, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flightmart-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at storage shared by all executors"
    )


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the shared folder (nothing is created yet)."""
    return "/".join([shared_dir(spark), "flightmart", uuid.uuid4().hex, *parts])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop-compatible) file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that a pattern with wildcards matches."""
    fs, hpath = _hadoop_path(spark, pattern)
    return [str(found.getPath()) for found in fs.globStatus(hpath) or []]


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, as tables written by several tasks are."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def newest_change(spark: SparkSession, folder: str) -> int:
    """When a table in ``folder`` last changed, in milliseconds."""
    fs, hpath = _hadoop_path(spark, folder)
    return max((int(s.getModificationTime()) for s in fs.listStatus(hpath)), default=0)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
