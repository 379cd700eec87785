"""Where jobs keep the folders they write for their own use.

Jobs that must materialize intermediate tables, exports or streaming
checkpoints use a fresh folder under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, so that every executor can reach it and it survives
the loss of any one machine. Only a local session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder,
    registered as its checkpoint folder; a cluster session without it is an
    error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="fitlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/fitlake/{purpose}-{uuid.uuid4().hex}"


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the shared checkpoint folder, lineage cut.

    Needed where a plan reads one result through several branches and the
    result depends on how rows were sliced (range partition bounds are
    sampled per execution): every branch then reads the same saved rows.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, written under the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs one reread and not a rerun of
    everything before.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
