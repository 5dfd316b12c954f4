"""Where jobs put the tables and reports they write.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Only a local session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder of this session; sets a local one only when unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set: a cluster session needs a shared folder for "
                "checkpoints and written tables")
        root = tempfile.mkdtemp(prefix="payline-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable in this session."""
    shared_root(spark)


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The place of ``job`` for this input; each run finds and replaces what the one before wrote."""
    return f"{shared_root(spark)}/payline/{job}/{hashlib.sha1(source.encode()).hexdigest()[:10]}"


def run_folder(spark: SparkSession, job: str, source: str = "") -> str:
    """A new folder for one run of ``job``; nothing there is ever deleted."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:10] if source else "adhoc"
    return f"{shared_root(spark)}/payline/{job}/{tag}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored as a reliable checkpoint, lineage cut.

    Spark writes a reliable checkpoint by running the plan a second time
    unless the data is persisted, so the frame is persisted while the
    checkpoint is written and released afterwards; later reads come from the
    checkpoint files, which survive the loss of any executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
