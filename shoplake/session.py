"""Session setup shared by every job.

All event times in the lake are UTC.  Calendar functions (``date_trunc``,
``hour``, ``dayofweek``) and the cast that parses event-time text follow the
session time zone, so every job pins the session to UTC before it builds a
plan.

Jobs that write tables or keep stream checkpoints need a folder that every
executor can reach.  They take it from ``spark.checkpoint.dir``, the shared
folder a cluster names for lineage cuts.  Only a local session without one
gets a private temporary folder, which is how the tests run.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "shoplake.store.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, or a private one for a local session."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder "
            "for its tables and checkpoints"
        )
    local = tempfile.mkdtemp(prefix="shoplake-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def store_dir(spark: SparkSession, source_dir: str | None = None) -> str:
    """Root folder for the tables a job writes.

    ``shoplake.store.dir`` wins when set.  Otherwise the root sits in the shared
    checkpoint folder, one per source folder so that lakes built from different
    inputs never mix.
    """
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    tag = hashlib.sha1((source_dir or "default").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/shoplake/{tag}"
