"""Session helpers: scratch locations for materialized intermediates and job outputs.

Intermediates that must be read more than once with identical contents (for example the
range-partitioned input of gap-free numbering) are written as Parquet under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared storage on a cluster, so a lost
executor never loses a materialized table.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the directory set through ``setCheckpointDir``). Only when
    neither is set, as in a bare local session, a private folder is created and registered as the
    checkpoint directory of this SparkContext.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            return configured.rstrip("/")
        key = id(spark)
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="starmart-checkpoints-")
        return _LOCAL_FALLBACK[key]
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="starmart-checkpoints-")
        sc.setCheckpointDir(folder)
        _LOCAL_FALLBACK[key] = folder
    return _LOCAL_FALLBACK[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one materialized table."""
    return f"{checkpoint_root(spark)}/starmart/{label}-{uuid.uuid4().hex}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job (files, warehouse tables, stream state)."""
    path = scratch_path(spark, f"runs/{job}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialize(df, label: str):
    """Write ``df`` once as Parquet under the checkpoint folder and return it read back.

    Used where one intermediate feeds several jobs (sampling, numbering, several dimensions):
    it is computed once, survives executor loss, and the planner sees its real size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
