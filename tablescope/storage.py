"""Where jobs keep checkpoints, stream state and intermediate tables.

One rule holds for every session: the folder named by ``spark.checkpoint.dir`` if it is set, else a
folder of its own inside the session's warehouse directory.  All executors must be able to reach it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data; also makes ``checkpoint()`` use it."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    chosen = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(chosen or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work")
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` as Parquet in a fresh folder and reads it back, so that later steps don't repeat its work."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
