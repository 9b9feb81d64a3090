"""Session helpers: a local session for command-line use and a work folder.

Jobs that store tables, checkpoints or models need a folder every executor can
reach. On a cluster they take it from the session's ``spark.checkpoint.dir``
(the shared folder the cluster names for checkpoints) and fail without it;
only a local session, whose tasks all share one disk, falls back to a fresh
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", app: str = "tesela") -> SparkSession:
    """Session for running jobs on one machine, with settings sized for it."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    A local session (one machine, so every task sees its disk) without the
    setting gets a fresh folder of its own; on a cluster the setting is
    required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tesela-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/tesela/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the cluster has cores, by ``keys`` if given.

    Large inputs already arrive in many splits, so this is a no-op for them;
    it only matters for small files with a single row group.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder to cut its lineage."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        root = checkpoint_root(df.sparkSession)
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(f"{root}/tesela-rdd")
    return df.checkpoint(eager=True)
