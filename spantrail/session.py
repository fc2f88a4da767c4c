"""Spark session helpers."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "spantrail",
                  extra: dict | None = None) -> SparkSession:
    """Build (or fetch) a session with the settings the jobs assume.

    AQE is on so shuffle partition counts and skewed joins are re-planned at run time;
    the session time zone is UTC because ``arrived_at`` and ``recorded_at`` carry no zone.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which needs a folder that
    every executor can reach. The folder is read from the session; on a cluster it must be set,
    while a local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; iterative jobs need a shared checkpoint folder")
        # In local mode the Spark driver's disk is the only disk, so a fresh folder there is shared.
        import tempfile
        configured = tempfile.mkdtemp(prefix="spantrail-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and return a DataFrame reading it.

    Used where one intermediate result feeds several branches of a plan (trace bounds, the
    input of chunked running sums), so the work above it runs once instead of once per branch.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
