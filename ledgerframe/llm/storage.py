"""Shared storage for intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names for checkpoints; on a single machine one under the warehouse where it names none."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not folder and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
    return folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"


def stored(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and keep its rows in the shared checkpoint folder.

    Later passes read those files, also after executors are lost. With
    `spark.cleaner.referenceTracking.cleanCheckpoints` Spark removes them once nothing refers to them.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def small_side(df: DataFrame, most: int = 10_000) -> DataFrame:
    """Store the small side of a join and have it broadcast, unless it has more than `most` rows."""
    kept = stored(df)
    return F.broadcast(kept) if kept.count() <= most else kept
