"""Session helpers: building a session, locating shared storage, materialising.

Jobs that write tables or cut lineage use the folder the cluster names in
``spark.checkpoint.dir``.  A session without that setting gets a private
folder only when it runs in local mode; on a cluster the setting is required,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "statspark", extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect.

    Adaptive execution (with skew-join splitting) is on, the UI is off,
    times are read in UTC and streaming state lives in RocksDB.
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
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.driver.memory", "8g")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the session is local, a private folder is created and
    registered; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running statspark jobs")
        root = tempfile.mkdtemp(prefix="statspark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the shared root."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "statspark", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to reliable checkpoint storage.

    Used where several jobs share one intermediate (a split, a clean table) so
    that they see identical rows and a lost executor does not force a replay
    of the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make ``statspark`` importable on executors of an already running session.

    The package is zipped once per application and registered with
    ``addPyFile``, which Spark distributes to every executor, so tasks that
    run the library's Arrow batch functions can import it.
    """
    import shutil
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="statspark-pyfiles-")
        archive = shutil.make_archive(os.path.join(staging, "statspark"), "zip",
                                      root_dir=os.path.dirname(pkg_dir), base_dir="statspark")
        sc.addPyFile(archive)
        _SHIPPED.add(sc.applicationId)
