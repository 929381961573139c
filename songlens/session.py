"""Spark session helpers and the shared storage folder for materialized tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def make_session(master: str = "local[*]", shuffle_partitions: int = 8,
                 app_name: str = "songlens", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    AQE stays on so shuffle partitions are coalesced and skewed join partitions
    are split at run time; the session time zone is UTC because feedback days
    are UTC calendar days.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialized tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session with
    no such setting gets a fresh private folder, so that tests and single-machine
    runs work; a cluster session without the setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="songlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Grouped-map and Arrow UDFs run functions of this package on the executors;
    the package is zipped once per application and added with ``addPyFile``
    (which also reaches executors of a cluster), unless it is already there.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="songlens-pkg-")
    archive = os.path.join(out_dir, "songlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
