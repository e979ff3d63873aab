"""Spark session settings and the shared working folder.

Jobs that write intermediate tables, saved models or streaming state put
them under the folder named by ``spark.checkpoint.dir``.  On a cluster that
setting points at shared storage; it is read from the session and only
filled in (with a fresh local folder) when it is unset, as in a laptop or
test session.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the settings the jobs expect.

    UTC session time, adaptive execution with partition coalescing and
    skew-join splitting, and the UI switched off.  ``master`` is only set
    when given, so a cluster submission keeps its own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    shared_root(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, from ``spark.checkpoint.dir``.

    When the setting is unset a fresh local folder is created and set, but
    only for a local-mode session; on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage for jobs on a cluster")
        root = tempfile.mkdtemp(prefix="tessera-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused path below the shared folder for one run's output."""
    return f"{shared_root(spark)}/tessera/{kind}/{uuid.uuid4().hex}"


def stable_path(spark: SparkSession, kind: str, *parts: str) -> str:
    """A path below the shared folder that depends only on its parts.

    Used for outputs a later job must find again, such as a saved model.
    """
    safe = [p.strip("/").replace("/", "_").replace(":", "_") for p in parts]
    return "/".join([shared_root(spark), "tessera", kind, *safe])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, checked through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory())


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A short hash of a path and its files' number, total size and newest change time.

    Lets a saved artefact (such as a model) be found again for the same
    input and not for changed input.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .agg(F.count("*"), F.sum("length"), F.max(F.unix_micros("modificationTime"))).first())
    return hashlib.sha1(f"{path}|{files[0]}|{files[1]}|{files[2]}".encode()).hexdigest()[:16]


def reliable_checkpoint(df):
    """Materialise a DataFrame into the shared folder and cut its lineage.

    Makes sure the session has a checkpoint folder first, so the call works
    in sessions started without one.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
