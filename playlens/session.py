"""Session helpers: shared storage for checkpoints and job outputs, size limits.

Jobs that must cut lineage (dense numbering, model stores, round trips) write to the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be shared
storage on a cluster; only a local session may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import gc
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

#: Largest estimated size, in bytes, of a table that jobs broadcast to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_BROADCAST_CONF = "playlens.broadcastBytes"


def broadcast_limit(spark: SparkSession) -> int:
    """Broadcast budget in bytes; ``playlens.broadcastBytes`` overrides the default."""
    value = spark.conf.get(_BROADCAST_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_BYTES


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the context).
    A local session without one gets a fresh temporary folder; any other session
    without one is a configuration error, since executors need shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, ...) "
            "so that checkpoints and job outputs survive the loss of an executor"
        )
    folder = tempfile.mkdtemp(prefix="playlens-checkpoints-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


_RUN_FOLDERS: dict[tuple[str, str], str] = {}


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint folder for a job's written tables.

    All of an application's scratch tables share a folder of its own, which is removed when
    the application's JVM ends; until then results may still read them.
    """
    key = spark.sparkContext.applicationId, checkpoint_dir(spark)
    if key not in _RUN_FOLDERS:
        folder = f"{key[1]}/playlens/run-{uuid.uuid4().hex[:12]}"
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        store.mkdirs(path)
        store.deleteOnExit(path)
        _RUN_FOLDERS[key] = folder
    return f"{_RUN_FOLDERS[key]}/{name}-{uuid.uuid4().hex[:12]}"


#: Python tells the JVM in the background, about once a second, which objects it no longer needs.
RELEASE_SECONDS = 2


def release_unused(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files and cached rows of results nobody refers to any more.

    Spark does so after a garbage collection in the driver's JVM. Left alone, that may come
    after a sweep has filled the disks with the files of models it has long saved.
    """
    gc.collect()  # lets go of the JVM objects that Python objects stood for
    time.sleep(RELEASE_SECONDS)
    spark.sparkContext._jvm.System.gc()


def build_session(master: str | None = None, app_name: str = "playlens", **conf: str) -> SparkSession:
    """Create a session with the settings the jobs are tuned for.

    Adaptive execution is on so that shuffle partitions are coalesced and skewed
    sort-merge joins are split at run time; the UI is off for batch use.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.scheduler.mode": "FAIR",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Vectorised steps (Arrow batches scored with NumPy) run in executor Python processes
    that need the package; this zips it and hands it to ``addPyFile``, as ``--py-files``
    would. Installing the package on the executors makes this a no-op in effect.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="playlens-pyfiles-"), "playlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
