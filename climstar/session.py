"""Session helpers: the shared work folder and a ready-made local session."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORK_DIR_CONF = "spark.climstar.workDir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder where jobs write their tables.

    Order of precedence: ``spark.climstar.workDir``, then the cluster's
    ``spark.checkpoint.dir``.  On a cluster one of them must be set to a
    folder every executor can reach.  Only a local-mode session without
    either gets a fresh private folder, which is then also used as the
    checkpoint folder.
    """
    conf = spark.conf
    root = conf.get(WORK_DIR_CONF, None) or conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or {WORK_DIR_CONF}) to a shared folder")
    root = tempfile.mkdtemp(prefix="climstar-")
    conf.set(WORK_DIR_CONF, root)
    ensure_checkpoint_dir(spark)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base = spark.conf.get(CHECKPOINT_CONF, None) or os.path.join(
            work_root(spark), "checkpoints")
        sc.setCheckpointDir(base)


def source_key(source_dir: str) -> str:
    """Short stable name for a source folder, used to separate warehouses."""
    return hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  app_name: str = "climstar") -> SparkSession:
    """A local session with the settings the jobs are written for.

    UTC session time, ANSI mode, adaptive execution with partition
    coalescing and skew handling, and no web UI.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
