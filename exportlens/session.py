"""Session settings the jobs are designed for, and the shared work folder.

The jobs never change settings of a session they are given. ``build_session``
is for command-line use and tests; on a cluster the submitter passes the same
keys with ``--conf``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and coalesces shuffle partitions from
# runtime sizes; skew-join splits a hot key's partition across tasks.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8,
                  checkpoint_dir: str | None = None, app_name: str = "exportlens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Start (or reuse) a session with the recommended settings.

    ``master=None`` and ``shuffle_partitions=None`` leave those to
    ``spark-submit`` / the cluster's defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A job that needs durable intermediate files fails when neither is set,
    rather than falling back to a folder only one machine can see.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = jdir.get() if jdir.isDefined() else None
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return configured.rstrip("/")

def table_root(spark: SparkSession) -> str:
    """Where jobs keep the tables they publish: the shared folder when one is
    configured, else the session's warehouse folder."""
    try:
        return shared_dir(spark)
    except RuntimeError:
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
