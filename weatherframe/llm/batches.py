"""How much text a Python task holds at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python in batches of a few megabytes, or smaller ones if set so.

    Spark's own bound suits narrow rows; a task needs several times the batch for its arrays.
    """
    if int(spark.conf.get(BATCH_BYTES_CONF).rstrip("b")) > BATCH_BYTES:
        spark.conf.set(BATCH_BYTES_CONF, f"{BATCH_BYTES}b")
