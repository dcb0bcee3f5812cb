"""Session settings and the shared working folder.

Jobs never pick a machine-local folder on their own: intermediate tables,
staged loads and streaming checkpoints live under the folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is absent (a
laptop or a test) does :func:`shared_dir` fall back to a fresh temporary
folder, and it records that choice in the session so later calls agree.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the analyses are tuned for. Adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions; the
# broadcast threshold is the size check behind every broadcast join the
# planner picks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "starlens") -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`, for scripts and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate data: ``spark.checkpoint.dir``.

    Unset only on a single machine; then a fresh temporary folder is made and
    set as the context's checkpoint directory, so later calls agree. On a
    cluster, where tasks don't share such a folder, a missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    folder = tempfile.mkdtemp(prefix="starlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under :func:`shared_dir` for one job run."""
    return f"{shared_dir(spark)}/starlens/{purpose}/{uuid.uuid4().hex}"
