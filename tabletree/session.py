"""Where jobs write: a folder under the cluster's shared checkpoint directory."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Jobs that write models, tables or streaming checkpoints put them below this
    folder so that every executor sees them and they outlive lost executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/tabletree/{name}-{uuid.uuid4().hex[:12]}"


def new_run_id() -> str:
    return str(uuid.uuid4())
