"""Session helpers: building a local session, shipping this package to Python
workers, registering the Arrow-stream data source, and finding the shared
work folder that jobs write their intermediate tables and datasets into."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[str] = set()
_registered: set[str] = set()

#: Whether Spark offers filters to Python data sources.
FILTER_PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "batchferry", max_failures: int = 1) -> SparkSession:
    """A local session sized for tests and benchmarks (UI off, AQE on, UTC).
    max_failures > 1 lets failed tasks be retried, as on a cluster."""
    master = f"local[{cores}]" if max_failures <= 1 else f"local[{cores},{max_failures}]"
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _zip_package(target_dir: str) -> str:
    path = os.path.join(target_dir, "batchferry.zip")
    root = os.path.dirname(PACKAGE_DIR)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(PACKAGE_DIR):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    return path


def prepare(spark: SparkSession) -> SparkSession:
    """Make the package importable on executors and register the data source.

    The package is shipped once per application; the data source belongs to the
    session, so every session registers it.  Workers started outside the repository do not
    have the package on their path, so it is shipped as a zip with addPyFile.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _shipped:
            shipped = sc.getConf().get("spark.submit.pyFiles", "") or ""
            if "batchferry" not in shipped:
                sc.addPyFile(_zip_package(tempfile.mkdtemp(prefix="batchferry-zip-")))
            _shipped.add(sc.applicationId)
        session = spark._jsparkSession.sessionUUID()
        if session not in _registered:
            from batchferry.sources.arrowstream import ArrowStreamSource

            # Spark looks for a source of that name in the active session, so
            # this one is active meanwhile.
            sessions = sc._jvm.org.apache.spark.sql.classic.SparkSession
            active = sessions.getActiveSession()
            sessions.setActiveSession(spark._jsparkSession)
            try:
                spark.dataSource.register(ArrowStreamSource)
            finally:
                if active.isDefined():
                    sessions.setActiveSession(active.get())
            # Lets reads of a time range skip the streams outside it.
            spark.conf.set(FILTER_PUSHDOWN, "true")
            _registered.add(session)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    It is read from the session.  Only a local session may do without: a fresh
    scratch folder is then created and set.  On a cluster the executors would
    each see a folder of their own, so there it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        if not configured:
            configured = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return current


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/batchferry/{name}-{uuid.uuid4().hex[:12]}"
