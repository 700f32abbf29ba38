"""Session helpers shared by the command line, the loads and the tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = "local[*]", app: str = "brickyard", shuffle_partitions: int | None = 8
) -> SparkSession:
    """A session with the settings the warehouse jobs rely on.

    Adaptive execution re-plans joins and partition counts at run time and
    splits skewed join partitions; the time zone is pinned so that no result
    depends on the machine's clock settings.  With ``master=None`` the master
    and the shuffle partition count come from the launcher (``spark-submit``),
    as on a cluster, where the count should be sized to the data (adaptive
    execution then coalesces small partitions).
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by ``spark.checkpoint.dir``.

    When a local session (a laptop or a test run) has none, a fresh private
    folder is made and registered as the checkpoint folder, so that later
    calls and ``DataFrame.checkpoint()`` agree on it.  A cluster session must
    name a shared folder: a machine-local one would not survive the loss of
    the machine that wrote it.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage (for example HDFS or S3)")
    local = tempfile.mkdtemp(prefix="brickyard-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one run's output."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
