"""Session helpers: the shared work folder for written tables and checkpoints."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.sheetwise.workDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Folder shared by the cluster for written tables and checkpoints.

    Taken from ``spark.sheetwise.workDir`` or else ``spark.checkpoint.dir``. When
    neither is set, a local session (as in tests) gets a fresh folder, also used as the
    checkpoint folder; a cluster session is refused, since a machine-local folder would
    not be seen by other executors.
    """
    conf = spark.conf
    root = conf.get(WORK_DIR_CONF, None) or conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} (or {WORK_DIR_CONF}) to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="sheetwise-")
        conf.set(WORK_DIR_CONF, root)
        conf.set(CHECKPOINT_CONF, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the work root for one run of the job ``name``."""
    return os.path.join(work_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def table_home(spark: SparkSession, table_dir: str) -> str:
    """The folder below the work root for tables that are kept up to date from ``table_dir``."""
    return os.path.join(work_root(spark), "tables", hashlib.sha256(table_dir.rstrip("/").encode()).hexdigest()[:16])


def cut_lineage(df):
    """Materialise ``df`` in the reliable checkpoint folder and return it."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
