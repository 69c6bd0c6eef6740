"""Where jobs keep what they write: a folder on storage every executor shares.

Jobs that write tables (landings, promotions, checkpoints, streaming state)
need a location visible to the whole cluster. The session names it in
``spark.checkpoint.dir``; this module only reads that setting. When it is
unset and Spark runs in local mode (tests, a laptop), a fresh temporary
folder is taken and registered; on a cluster an unset setting is an error,
because a machine-local folder would not be seen by other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent, a checkpoint folder already registered on the
    SparkContext is used; failing that, local mode registers a new temporary
    folder, and a cluster raises.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    registered = sc.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage that all "
            "executors share (for example an object-store or HDFS folder)"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder path under the shared root (not created)."""
    return f"{shared_root(spark)}/starforge/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a local checkpoint, so later stages never recompute it from source.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_read(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it again.

    Takes less room than a checkpoint, and Spark then knows the table's size.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
