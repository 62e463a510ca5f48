"""Session helpers: building a local session and finding shared folders.

Jobs never choose machine-local folders on a cluster.  Iterative operators cut
their lineage with ``DataFrame.checkpoint`` into the folder the cluster names
in ``spark.checkpoint.dir``; sync jobs write new table copies and audit
records under a workspace folder, ``spark.duosync.workspace``, which defaults
to a sub-folder of the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.duosync.workspace"


def local_session(app: str = "duosync", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The folder named by ``spark.checkpoint.dir`` (or set on the context) is
    used as is.  Only a local-mode session without one gets a fresh private
    folder, so that tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = sc.getConf().get("spark.checkpoint.dir", None)
    if not named and sc.master.startswith("local"):
        named = tempfile.mkdtemp(prefix="duosync-ckpt-")
    if not named:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: iterative jobs checkpoint there")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def workspace_dir(spark: SparkSession) -> str:
    """Folder for new table copies and audit records of jobs given no output folder."""
    named = spark.conf.get(WORKSPACE_CONF, None)
    if named:
        return named
    base = checkpoint_dir(spark)
    path = os.path.join(base, "duosync-workspace") if "://" not in base else base.rstrip("/") + "/duosync-workspace"
    spark.conf.set(WORKSPACE_CONF, path)
    return path


def cut_small(df):
    """Checkpoint a frame as large as a catalog, in as few partitions as it fills.

    Persisted frames keep every shuffle partition, mostly empty here, and each costs a task and a file.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_lineage(df):
    """Checkpoint ``df`` into the shared checkpoint folder and return the result.

    The data is persisted first so that writing the checkpoint reads the
    computed partitions instead of recomputing the plan, then released.
    """
    from pyspark import StorageLevel
    checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out
