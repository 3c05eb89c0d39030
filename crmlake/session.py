"""Where jobs keep their outputs and intermediate tables.

Tables that a job writes go below one root folder.  On a cluster that root must be
shared storage, so it is taken from the session: ``spark.crmlake.warehouse.dir`` when
set, else a ``crmlake`` folder inside ``spark.checkpoint.dir``.  Only a local session
with neither setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.crmlake.warehouse.dir"
# Stored tables are written once and read often, so their size counts more than the time to pack them.
COMPRESSION = "zstd"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, set only when missing.

    A missing setting is filled in only for local sessions (tests, laptops); a cluster
    session without it is a configuration error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="crmlake-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/crmlake"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or overwrite output."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{warehouse_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the stored table read back.

    Reading back cuts the lineage, so later stages start from the written files and a
    lost executor never forces the whole upstream plan to be recomputed.
    """
    df.write.mode(mode).parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
