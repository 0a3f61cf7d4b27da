"""Session settings and shared scratch locations.

Jobs read ``spark.checkpoint.dir`` from the session.  On a cluster it must
name shared storage; a private folder is created only when the session runs
in local mode and the setting is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
ESTIMATED_BROADCAST_CONF = "spark.sql.autoBroadcastJoinThreshold"
MEASURED_BROADCAST_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "floodline", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session configured for these jobs.

    Adaptive execution stays on: it coalesces small shuffle partitions,
    converts joins to broadcast joins when a side measures small at runtime,
    and splits skewed join partitions (hot grid cells, busy towns).
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.constraintPropagation.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context.

    The value of ``spark.checkpoint.dir`` wins.  When it is unset and the
    master is local, a fresh private folder is created and recorded in the
    session so later calls agree; on a cluster an unset value is an error,
    because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage for this cluster")
        configured = tempfile.mkdtemp(prefix="floodline-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder name under the checkpoint folder for one run of a job."""
    base = checkpoint_dir(spark)
    sep = "" if base.endswith("/") else "/"
    if "://" not in base:
        os.makedirs(base, exist_ok=True)
    return f"{base}{sep}floodline/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Prepare a session for these jobs (once per context).

    Arrow-batched steps (geometry decoding, text folding) run this package's
    code in executors; the package is zipped on the driver and registered
    with ``addPyFile``, which distributes it to every executor.

    Constraint propagation is switched off: the projection series defines
    chains of aliases, from which the optimizer would otherwise infer
    ``isnotnull`` filters that repeat every intermediate and overflow the
    64 KB method limit of generated code.  It infers no filter these jobs
    rely on.

    Joins are broadcast only by measured sizes.  Estimates start from the size of
    the compressed files, and decoded shapes in their grid cells are many times larger.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    if spark.conf.get(MEASURED_BROADCAST_CONF, None) is None:
        spark.conf.set(MEASURED_BROADCAST_CONF, spark.conf.get(ESTIMATED_BROADCAST_CONF))
    spark.conf.set(ESTIMATED_BROADCAST_CONF, "-1")
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import zipfile
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="floodline-py-")
    archive = os.path.join(folder, "floodline.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for dirpath, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.join("floodline", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
