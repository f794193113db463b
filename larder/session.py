"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped to every task.
BROADCAST_ROW_LIMIT = 100_000


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for written tables and stream checkpoints.

    It lies under the cluster's shared ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting gets a new temporary folder,
    which then becomes its checkpoint folder too."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="larder-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    base = base.rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the shared work folder and read it back, so that
    several later steps don't each repeat what made it."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup_side(df: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a lookup table for broadcast only when it is proven small.

    Counts the rows first.  A table above ``limit_rows`` is stored, and the join
    shuffles: Spark then splits a key that very many rows look up over several
    tasks, which it can't while it still has to aggregate the other side."""
    return F.broadcast(df) if df.limit(limit_rows + 1).count() <= limit_rows else stored(df, "lookup")
