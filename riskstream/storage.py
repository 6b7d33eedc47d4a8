"""Where jobs write their folders: under the cluster's shared checkpoint directory.

Streaming sinks, checkpoints and lineage-cutting tables all go below the folder
that the session names in `spark.checkpoint.dir`, which a cluster points at shared
storage. Every run takes a fresh, uniquely named subfolder, so reruns never
collide and nothing has to be deleted.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Where the session names none, one that runs on this machine alone gets a new temporary
    folder; on a cluster that would break, so there an error asks for the setting.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at shared storage before running jobs"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/riskstream/{job}/{uuid.uuid4().hex}"


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Point `DataFrame.checkpoint()` at the shared checkpoint root if it is not set yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/riskstream/rdd")
