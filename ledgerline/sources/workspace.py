"""Where jobs that must write files put them.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(set on the session or through ``SparkContext.setCheckpointDir``), never under
a machine-local temporary folder.  Each run takes a fresh sub-folder, so runs
never touch each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder path for one run of a job; nothing is created until a job writes to it."""
    return f"{shared_root(spark)}/ledgerline/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into a new run folder and read it back.

    Later stages start from the written files, so a lost executor costs at
    most one stage, and the planner knows the table's true size.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
