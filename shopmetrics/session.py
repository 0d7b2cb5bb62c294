"""Session helpers: a tuned local session for the command line and tests, and
the shared folder where jobs write their tables and checkpoints.

On a cluster, jobs write under ``spark.checkpoint.dir``, which must name
storage every executor can reach.  Only a local-mode session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

TUNED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "shopmetrics") -> SparkSession:
    """A local session configured like the cluster jobs expect."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in TUNED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    return builder.getOrCreate()


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for tables and checkpoints this package writes.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, a
    local-mode session gets a fresh temporary folder, registered as the
    context's checkpoint folder; any other session must configure it.
    """
    found = _configured_dir(spark)
    if found:
        return found.rstrip("/")
    try:
        master = spark.sparkContext.master
    except Exception:
        master = ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="shopmetrics-")
    spark.sparkContext.setCheckpointDir(folder)
    return _configured_dir(spark).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/shopmetrics/{job}/{uuid.uuid4().hex}"


def run_scope(spark: SparkSession) -> str:
    """An id for the running application, for caching work within one run."""
    try:
        return spark.sparkContext.applicationId
    except Exception:
        return str(id(spark))
