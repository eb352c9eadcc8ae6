"""Session helpers: where a job may write its intermediate and output tables.

Jobs never pick a machine-local folder.  They write under the shared folder
the cluster names in ``spark.checkpoint.dir``; the same folder serves
``DataFrame.checkpoint()``, which the hierarchy walk uses to cut lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint folder, then to a folder in
    the session's warehouse, when the setting is absent; makes sure the SparkContext checkpoints under the root, so
    reliable ``checkpoint()`` calls work in the same session.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
            )
        root = warehouse.rstrip("/") + "/_wharf"
    root = root.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/checkpoints")
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/wharf/{name}/{uuid.uuid4().hex}"


def checkpoint_once(df):
    """Checkpoint ``df`` to the shared folder, computing it once, and count its rows.

    A reliable ``checkpoint()`` of an uncached plan computes it twice (for
    the action and for the checkpoint files), so the frame is persisted
    first and the checkpoint reads it from there; the persisted copy is
    released as soon as the checkpoint is written.
    """
    from pyspark import StorageLevel

    shared_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The count is the only action: the checkpoint files are written
        # right after it, from the persisted copy.
        saved = df.checkpoint(eager=False)
        rows = saved.count()
    finally:
        df.unpersist()
    return saved, rows
