"""Session helpers: the shared work folder and lineage cuts.

Jobs write their outputs under one shared folder. On a cluster that is the
folder named by ``spark.checkpoint.dir`` (or ``spark.vitrine.workDir`` when a
separate output location is wanted); it must be visible to every executor.
Only a local-mode session may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.vitrine.workDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set once from the session's settings.

    The cluster's ``spark.checkpoint.dir`` wins. A local session without one
    gets a fresh temporary folder; a cluster session without one is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="vitrine-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.vitrine.workDir``, else beside the checkpoints."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/vitrine-work"


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path for one run's output named ``name``."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` completely."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage.

    Used where a frame is read more than once and must give the same rows each
    time (for example after assigning ids from row positions).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make ``vitrine`` importable on executors for Python kernels (once per context).

    The package is zipped on the driver and distributed with ``addPyFile``,
    which Spark serves to every executor, local or remote.
    """
    import os
    import zipfile

    spark = spark or SparkSession.active()
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="vitrine-py-"), "vitrine.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("vitrine", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
