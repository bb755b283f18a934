"""A versioned table store on any Hadoop-compatible file system.

Each write creates a new version folder `<root>/v-<stamp>-<id>/<table>` and finishes with a
`_COMMITTED` marker table. Readers take the newest committed version, so a job stopped part-way
never exposes half-written tables, a rerun simply commits a newer version, and nothing that
exists is ever deleted or overwritten in place.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the cluster's checkpoint folder when set, else the
    session's warehouse folder on a single machine."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        try:
            d = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            d = None
    if not d and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir")
    return d.rstrip("/")


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_version(self) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        return f"v-{stamp}-{uuid.uuid4().hex[:8]}"

    def path(self, version: str, table: str) -> str:
        return f"{self.root}/{version}/{table}"

    def commit(self, version: str, tables: list[str]) -> None:
        marker = self.spark.createDataFrame([(t,) for t in tables], "table_name string")
        marker.coalesce(1).write.mode("errorifexists").parquet(self.path(version, COMMIT_MARKER))

    def committed_versions(self) -> list[str]:
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v-") and fs.exists(st.getPath().suffix(f"/{COMMIT_MARKER}/_SUCCESS")):
                out.append(name)
        return sorted(out)

    def latest(self) -> str | None:
        v = self.committed_versions()
        return v[-1] if v else None

    def read(self, table: str, version: str | None = None) -> DataFrame:
        v = version or self.latest()
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.path(v, table))


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return os.path.join(work_root(spark), "ledgerframe", name)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once for several downstream passes.

    With a shared checkpoint folder configured, the rows are written there and the lineage is
    cut, so a lost executor does not force recomputing the upstream shuffles; otherwise the
    rows are persisted to memory and local disk and recomputed from lineage if lost.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
