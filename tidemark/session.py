"""Session-level helpers: table paths and the shared working folder.

Jobs that must write intermediate state (stream checkpoints, staged sinks,
lineage cuts) put it under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  Only a local-mode
session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder of this session.

    Raises on a cluster session that has none: a machine-local folder would not
    be visible to executors and would not survive the loss of one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            root = tempfile.mkdtemp(prefix="tidemark-")
            sc.setCheckpointDir(root)
            spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tidemark/{name}-{uuid.uuid4().hex}"


def stream_path(spark: SparkSession, path: str) -> str:
    """The path under which a file stream takes a table stored as one file or as a folder of files.

    A stream accepts a folder or a pattern but no plain file, so a file is named by a
    pattern that matches only it.
    """
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not (files.exists(place) and files.getFileStatus(place).isFile()):
        return path
    return f"{path[:-1]}[{path[-1]}]"
