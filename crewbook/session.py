"""Spark session helpers.

``get_session`` builds a session with the settings the jobs are tuned for.
``work_dir`` names the shared folder where jobs write tables and cut lineage;
it is always derived from the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(master: str | None = None, app_name: str = "crewbook",
                shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a session configured for the crewbook jobs.

    ``master`` is only set when given, so ``spark-submit`` keeps control on a
    cluster. Extra ``conf`` entries override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder (HDFS, S3,
    ...). Only a local-mode session without the setting gets a fresh local
    folder, so tests and single-machine runs work out of the box.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running crewbook jobs")
    folder = tempfile.mkdtemp(prefix="crewbook-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the checkpoint dir."""
    return os.path.join(checkpoint_dir(spark), "crewbook", job, uuid.uuid4().hex)
