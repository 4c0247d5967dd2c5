"""Spark session helpers and the shared work folder.

Jobs that save models or cut lineage write under the folder the cluster
names in ``spark.checkpoint.dir``; this module reads that setting from the
running session instead of inventing a machine-local path.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def build_session(app_name: str = "leadlens", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings the operators are tuned for.

    Adaptive query execution coalesces small shuffle partitions and splits
    skewed join partitions at run time; the session time zone is UTC so that
    zone-free timestamps never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The configured folder is used as it is, so stored models are found again
    by later applications; a folder set only at run time (with
    ``setCheckpointDir``) is used otherwise.  Raises when the session has
    neither: a model store or a lineage cut on a machine-local folder would
    not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, ``<checkpoint dir>/leadlens/<parts>``."""
    return "/".join([checkpoint_root(spark), "leadlens", *parts])


def data_key(*values: object) -> str:
    """A short stable key for naming stored artefacts after their inputs."""
    text = "\x1f".join(str(v) for v in values)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def table_path(data_dir: str, name: str) -> str:
    """The parquet path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
