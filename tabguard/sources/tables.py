"""Reading the service's tables and locating shared output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

GROWING_TABLES = ("samples", "requests", "request_log", "outcomes")
SERVICE_TABLES = GROWING_TABLES + ("models", "model_weights", "schema_rules")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that persist state write below it, because it is the one place every
    executor and the driver can reach. On a cluster a session without it is
    a configuration error; a local session gets a private folder.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
            )
        # A single-machine session has one file system, so a private folder
        # is shared by definition.
        found = tempfile.mkdtemp(prefix="tabguard-ckpt-")
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/tabguard/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of ``job`` and read it back.

    Later steps then read the table instead of working it out again, and do not
    depend on the executors that did.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
