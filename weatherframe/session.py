"""Where jobs keep intermediate tables, checkpoints and default outputs.

On a cluster that is the shared folder named by ``spark.checkpoint.dir``,
which every executor can reach. Only a local-mode session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises on a non-local master without ``spark.checkpoint.dir``: a
    machine-local folder would not be visible to the other executors.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="weatherframe-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError(
        f"{CHECKPOINT_DIR_CONF} is not set; set it to a folder every executor can reach"
    )


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one run's output."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared folder and read it back.

    Cuts the lineage like ``checkpoint()``, but computes the plan a single
    time (an eager checkpoint runs it once for the action and again to save
    it), and the saved table survives the loss of any executor.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
