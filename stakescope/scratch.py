"""Helpers for persisting intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

_checkpoints: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="stakescope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/stakescope-{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` for reuse, or return it unchanged if it is already a checkpoint."""
    if df not in _checkpoints:
        get_scratch_dir(df.sparkSession)
        df = df.checkpoint()
        _checkpoints.add(df)
    return df


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    The optimizer then uses actual file sizes and broadcasts the result only if it is small.
    A checkpoint would propagate a size estimate, which grows with every join in a loop.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
