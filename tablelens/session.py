"""Session helpers: where intermediate tables live and how they are written once per session.

Intermediate tables are written under the folder that the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage; the library
never falls back to a machine-local temporary folder there.  Only a local-mode session
without a configured folder gets a fresh temporary one (as in tests).
"""

from __future__ import annotations

import hashlib
import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.Lock()
_MEMO: dict[tuple[str, str, str], str] = {}
_BUILDING: dict[tuple[str, str, str], threading.RLock] = {}


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablelens-"))
    return sc.getCheckpointDir().rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path for a table called ``name`` under the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str, source: str) -> str:
    """The same path under the folder in ``spark.checkpoint.dir`` for every session, for what
    ``name`` keeps about ``source``; without that setting it lasts as long as the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or work_dir(spark)
    return f"{root.rstrip('/')}/{name}-{hashlib.md5(source.encode()).hexdigest()[:12]}"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's path and file system for ``path``, which know every store that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of part files rather than one file."""
    target, files = _file_system(spark, path)
    return files.getFileStatus(target).isDirectory()


def _write(df: DataFrame, name: str) -> str:
    path = new_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and return the table read back.

    Reading the written table back cuts the lineage, so later jobs start from stored
    files instead of recomputing (and a lost executor only costs a re-read).
    """
    return df.sparkSession.read.parquet(_write(df, name))


@contextmanager
def brief_shuffles(spark: SparkSession):
    """While this lasts, remove a job's shuffle files when the job ends, for work in several stored
    steps whose shuffles would together take much more disk than any one of them."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def source_state(spark: SparkSession, folder: str) -> str:
    """What tells a folder's present contents from earlier ones: the number and size of all
    files in it and the newest change of a table."""
    path, files = _file_system(spark, folder)
    whole = files.getContentSummary(path)
    newest = max((table.getModificationTime() for table in files.listStatus(path)), default=0)
    return f"{whole.getFileCount()}-{whole.getLength()}-{newest}"


def _once(held: dict, spark: SparkSession, name: str, source: str, make):
    """The value of ``make()`` for this session and the present contents of ``source``.  Callers
    that ask at the same time wait for the first."""
    key = (spark.sparkContext.applicationId, name, f"{source}@{source_state(spark, source)}")
    with _LOCK:
        own = _BUILDING.setdefault(key, threading.RLock())
    with own:
        if key not in held:
            held[key] = make()
        return held[key]


def written_once(spark: SparkSession, name: str, source: str, build) -> DataFrame:
    """Write the table ``build()`` once per session and source, then reuse the stored copy.

    ``source`` is the folder of the raw tables.  A job that asks for the same prepared table
    twice reads it instead of preparing it again; when files were added or changed since, the
    table is prepared anew.
    """
    return spark.read.parquet(_once(_MEMO, spark, name, source, lambda: _write(build(), name)))


_OBJECTS: dict[tuple[str, str, str], object] = {}


def remembered(spark: SparkSession, name: str, source: str, build):
    """Compute a small Python result (a fitted model's figures, a level list) once per
    session and source, and reuse it."""
    return _once(_OBJECTS, spark, name, source, build)
