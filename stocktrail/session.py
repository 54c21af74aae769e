"""Where jobs keep the files they write for themselves.

Jobs that must cut lineage, keep streaming progress or stage intermediate tables write under
the shared folder that the cluster names in ``spark.checkpoint.dir``. A job never picks a
machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raise if the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor shares"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/stocktrail/{name}-{uuid.uuid4().hex[:12]}"

