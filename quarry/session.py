"""Session helpers: building a session and finding shared scratch space.

Jobs that write intermediate tables or outputs without an explicit location
put them under the folder named by ``spark.checkpoint.dir``, which on a
cluster must be shared storage that every executor and the driver can read.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "quarry",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    ``master`` and ``shuffle_partitions`` are left to the cluster's defaults
    when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables.

    This is ``spark.checkpoint.dir`` of the session, or the folder given to
    ``SparkContext.setCheckpointDir``. If neither is set, a local session gets
    a new temporary folder; a cluster needs one that all executors share.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder when building the session")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-checkpoints-"))
        root = context.getCheckpointDir()
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/quarry/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_scratch(spark: SparkSession, folder: str) -> None:
    """Remove a folder named by ``scratch_dir`` in this run, once nothing reads it any more."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
