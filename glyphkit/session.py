"""Session helpers: building a session, and the shared folder that jobs write into."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
SHIPPED_KEY = "spark.glyphkit.shipped"


def build_session(app: str = "glyphkit", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC, Arrow batches sized for images.

    What ``spark-submit --conf`` or the cluster's defaults set stays as it is, ``extra`` excepted.
    ``shuffle_partitions`` is left to them unless given; local sessions start with 8."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
        # Image shards have thousands of columns; smaller columnar batches keep the reader's
        # per-column buffers small when a job reads them with Spark's own Parquet reader.
        "spark.sql.parquet.columnarReaderBatchSize": "1024",
        # Streaming deduplication keeps one key per distinct row; RocksDB keeps that state on disk
        # instead of in executor memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    at_start = {key: conf.pop(key) for key in ("spark.ui.enabled", "spark.ui.showConsoleProgress")}
    if shuffle_partitions is not None:
        at_start["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in {**at_start, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    given = spark.sparkContext.getConf()
    if spark.sparkContext.master.startswith("local"):
        conf["spark.sql.shuffle.partitions"] = "8"
    for key, value in conf.items():
        if not given.contains(key) and key not in (extra or {}) and key not in at_start:
            spark.conf.set(key, value)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage that every executor sees.  Only in local mode, where
    it is commonly unset, a fresh temporary folder is created and registered.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="glyphkit-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder, reusing the shared one."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder below the shared folder, for one run of a writing job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``glyphkit`` importable in every Python worker: the package is zipped once into the
    shared folder and added with ``addPyFile``, so executors started anywhere can run its kernels."""
    if spark.conf.get(SHIPPED_KEY, "false") == "true":
        return
    import glyphkit
    from pyarrow import fs
    package_dir = os.path.dirname(os.path.abspath(glyphkit.__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{shared_dir(spark)}/glyphkit-{uuid.uuid4().hex[:12]}.zip"
    if "://" in target and not target.startswith("file:"):
        filesystem, path = fs.FileSystem.from_uri(target)
    else:
        filesystem, path = fs.LocalFileSystem(), target.replace("file:", "", 1)
    with filesystem.open_output_stream(path) as out:
        out.write(buffer.getvalue())
    spark.sparkContext.addPyFile(target)
    spark.conf.set(SHIPPED_KEY, "true")


def table_path(root: str, name: str) -> str:
    """Path of a Parquet table stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"
