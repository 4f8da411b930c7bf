"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "meterflow") -> SparkSession:
    """A local session with adaptive execution, UTC time and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, stream checkpoints and model snapshots below it so
    every executor can reach them. A session without one gets a fresh folder on
    this machine, but only where all tasks run on this machine too; elsewhere
    the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="meterflow-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def _package_zip(path: str) -> str:
    """Zip this package's source into the file ``path`` and return it."""
    root = os.path.dirname(os.path.abspath(__file__))
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("meterflow", os.path.relpath(full, root)))
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session's application.

    Grouped and mapped functions defined here are pickled by reference, so
    executors must import ``meterflow``. The package is zipped on the driver
    and added once per application with ``addPyFile``, from where Spark itself
    serves it to the executors.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    with _SHIP_LOCK:
        if app not in _SHIPPED:
            sc.addPyFile(_package_zip(os.path.join(tempfile.mkdtemp(prefix="meterflow-py-"), "meterflow-package.zip")))
            _SHIPPED.add(app)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder, cutting its lineage.

    Iterative fits and inputs reused by several jobs read the written copy, so
    a lost executor costs a re-read, not a recomputation from the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a Parquet table of its own in the shared folder and read it back.

    Like ``materialize`` it cuts the lineage, but the copy is compressed and
    later reads take only the columns they need.
    """
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of a job: ``<checkpoint root>/meterflow/<job>/<run id>``.

    Every run gets its own folder, so nothing written earlier is ever removed.
    """
    run_id = run_id or new_run_id()
    return f"{checkpoint_root(spark)}/meterflow/{job}/{run_id}"


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def _file_system(spark: SparkSession, path: str):
    """The cluster's file system client for a path, and the path as it names it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the cluster's file system client."""
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def make_dir(spark: SparkSession, path: str) -> None:
    """Create the folder ``path``, through the cluster's file system client."""
    fs, p = _file_system(spark, path)
    fs.mkdirs(p)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of its file system, for clients other than Spark."""
    fs, p = _file_system(spark, path)
    uri = fs.makeQualified(p).toString()
    return "file://" + uri[len("file:"):] if uri.startswith("file:/") and not uri.startswith("file://") else uri


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
