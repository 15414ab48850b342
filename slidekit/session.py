"""Session helpers: a local session for tests and scripts, and the shared scratch location.

Jobs that need to write intermediate tables (model stores, stream checkpoints, staged merges) write
below the folder named by ``spark.checkpoint.dir``, which a cluster points at shared storage.  The
library never invents a machine-local folder on its own: callers that run without that setting
(tests, local scripts) call :func:`ensure_checkpoint_dir` with a folder they created.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "slidekit",
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """Builds (or returns) a local session tuned for small inputs: few shuffle partitions, AQE on,
    UTC session time zone, Arrow transfer on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.python.worker.reuse", "true")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir`` of the session, or the
    SparkContext checkpoint folder.  Raises when neither is set."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder before running jobs "
            "that write intermediate tables")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Uses ``spark.checkpoint.dir`` when the session has one; otherwise sets ``fallback`` (a folder
    the caller created) as the checkpoint folder.  Returns the folder in use."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        try:
            spark.conf.set(CHECKPOINT_CONF, fallback)
        except Exception:
            pass
        return checkpoint_root(spark)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the shared checkpoint folder for one run of a job."""
    return os.path.join(checkpoint_root(spark), "slidekit", f"{purpose}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Makes ``slidekit`` importable by Python workers (pandas UDFs and Arrow maps) by adding a
    zip of the package to the SparkContext once.  Installations that already provide the
    package on every executor can skip this by setting ``slidekit.ship=false``."""
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or spark.conf.get("slidekit.ship", "true") == "false":
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="slidekit-pkg-"), "slidekit.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(out)
    _SHIPPED.add(key)
