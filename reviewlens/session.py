"""Where jobs keep durable working files.

Jobs that write tables, streaming checkpoints or exports need a folder that
every executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``.  Only a local session may fall back to a private
folder, because on a cluster a machine-local path would not be shared.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Return the shared working folder of this session.

    Reads ``spark.checkpoint.dir``.  When it is unset and the master is local
    (tests, a laptop), creates one private folder per application and makes it
    the checkpoint folder too.  On a cluster an unset setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    app = sc.applicationId
    if app not in _LOCAL_FALLBACK:
        path = tempfile.mkdtemp(prefix="reviewlens-")
        sc.setCheckpointDir(path)
        _LOCAL_FALLBACK[app] = sc.getCheckpointDir() or path
    return _LOCAL_FALLBACK[app].rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the working folder for one run of ``job``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared working folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its running tasks, and Spark knows the table's real
    size when it chooses a join.  The files stay until the folder's owner
    clears it, because the returned DataFrame reads them lazily.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop ``FileSystem`` serving ``path`` (HDFS, object store or local) and the path object.

    Going through Hadoop rather than Python file APIs means the same code
    works for every storage Spark itself can read.
    """
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(sc._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the Hadoop file system that serves it."""
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
