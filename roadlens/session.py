"""Where jobs keep intermediate and output data when the caller gives no path.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``; the
library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder configured as ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` inside the shared folder."""
    return f"{shared_dir(spark)}/roadlens/{name}-{uuid.uuid4().hex[:12]}"
