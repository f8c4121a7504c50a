"""Session factory and shared-folder helpers.

Operators work on any session and change no session settings. Jobs that must
write (stream checkpoints, CSV copies, scored tables) put their files in a fresh
folder under the session's checkpoint directory, which on a cluster must be a
shared file system named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "cadence",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session tuned for small local runs and tests.

    On a cluster, use the session ``spark-submit`` provides instead; this helper
    is for local work. AQE is on so shuffle partitions coalesce and skewed join
    partitions split at run time.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local session without one gets a fresh private folder, which is then
    also set as the context's checkpoint directory; a cluster session without
    one is an error, because executors cannot share a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="cadence-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under :func:`checkpoint_root` for one run.

    Nothing is created here: Spark's writers create the folder on the shared
    file system when they write into it.
    """
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
