"""Where jobs keep intermediate and output tables.

Shared storage comes from the session's ``spark.checkpoint.dir``, the folder
the cluster names for checkpoints; jobs never invent a machine-local path on
a cluster.  Only a local-mode session without the setting gets a fresh
temporary folder, as tests need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new temporary one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    root = tempfile.mkdtemp(prefix="starlane-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/starlane/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder, so a lost executor
    costs a re-read instead of re-running an iterative plan.

    The frame is cached for the duration of the checkpoint: a reliable
    checkpoint otherwise computes its input twice, once for the action and
    once more to write the files.
    """
    checkpoint_root(df.sparkSession)
    if df.storageLevel.useMemory or df.storageLevel.useDisk:
        # the caller's own cache stays as it is
        return df.checkpoint(eager=True)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    place, fs = _file_system(spark, path)
    return bool(fs.exists(place))


def table_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds a finished write (Spark's ``_SUCCESS``
    marker), as opposed to nothing or the remains of a failed write."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder (and parents) on whatever file system ``path``
    names, through the session's Hadoop configuration; an existing folder is
    left as it is."""
    hadoop_path, fs = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def list_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob ``pattern``, found by listing alone."""
    hadoop_path, fs = _file_system(spark, pattern)
    return sorted(str(status.getPath()) for status in fs.globStatus(hadoop_path) or [])


def publish_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all; one that is there already is an error.

    It is written beside its place under a name that Spark's readers ignore, then renamed.
    """
    target, fs = _file_system(spark, path)
    pending, _ = _file_system(spark, f"{path.rpartition('/')[0]}/_pending-{uuid.uuid4().hex}")
    out = fs.create(pending)
    out.write(text.encode())
    out.close()
    if fs.exists(target) or not fs.rename(pending, target):
        raise FileExistsError(path)
