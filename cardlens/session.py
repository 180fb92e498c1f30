"""Spark session settings used by the jobs.

Jobs never create a session themselves; callers pass one in. ``build_session``
is a convenience for local runs and tests: AQE with skew-join and partition
coalescing on, the web UI off, and a checkpoint folder only when the cluster
has not named one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "cardlens") -> SparkSession:
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a local one only when none is set in a local run or test.

    On a cluster the executors would not see a local folder, so there the setting is required.
    """
    current = checkpoint_dir(spark)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="cardlens-ckpt-")
    spark.conf.set(CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (pandas functions refer to it).

    Zips the installed package once per application and adds it with ``addPyFile``; a
    cluster that already installs the package on every node is unaffected.
    """
    import os
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="cardlens-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "cardlens"), "zip", os.path.dirname(pkg_dir), os.path.basename(pkg_dir))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """The name of a new folder for one run's results below the shared checkpoint folder; nothing is created yet."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
