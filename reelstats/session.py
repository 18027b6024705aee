"""Session helpers: the shared scratch folder, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Run token: every table this process writes lives under one folder named for the run.
_RUN = uuid.uuid4().hex[:12]

# Broadcast a side only when its estimated size is below this many bytes.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Tables that ratings are looked up in, such as the catalogue and fitted effects, may be larger: the alternative is to move
# every rating once per table, which also tears the ratings of a user apart.
LOOKUP_BYTES = 4 * DEFAULT_BROADCAST_BYTES

# How many files a task may write at a time.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, from ``spark.checkpoint.dir``.

    A local session without one gets a fresh temporary folder (as in tests); a cluster
    session without one is an error, because a machine-local folder does not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="reelstats-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for a table of this run."""
    return f"{shared_folder(spark).rstrip('/')}/reelstats-{_RUN}/{name}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None, path: str | None = None) -> DataFrame:
    """Write ``df`` as parquet and read it back.

    The table goes to ``path`` when given (which must not exist yet), else to a new folder in
    the shared folder. This cuts the lineage (later stages scan the written files instead of
    re-running the plan), and the files survive the loss of any executor.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        # With a file open per value, Spark needn't sort all rows of a task by value first.
        before = spark.conf.get(OPEN_FILES, None)
        spark.conf.set(OPEN_FILES, "8")
        try:
            writer.partitionBy(*partition_by).parquet(path)
        finally:
            spark.conf.unset(OPEN_FILES) if before is None else spark.conf.set(OPEN_FILES, before)
    else:
        writer.parquet(path)
    read = spark.read.parquet(path)
    return read.select(*df.columns) if partition_by else read


def append_rows(df: DataFrame, path: str) -> None:
    """Add ``df``'s rows to the parquet table at ``path`` as new files; existing files are kept."""
    df.write.mode("append").parquet(path)


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Rough in-memory size of ``rows`` rows of ``df``'s schema."""
    width = sum(_field_bytes(f.dataType) for f in df.schema.fields) + 16
    return rows * width


def _field_bytes(t: T.DataType) -> int:
    if isinstance(t, (T.StringType, T.BinaryType)):
        return 48
    if isinstance(t, T.ArrayType):
        return 8 * _field_bytes(t.elementType)
    if isinstance(t, T.StructType):
        return sum(_field_bytes(f.dataType) for f in t.fields)
    return 8


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its size; otherwise leave it to a shuffle join.

    Meant for materialized lookup tables (effects, catalogue), where ``count`` reads metadata.
    """
    rows = df.count()
    return F.broadcast(df) if estimated_bytes(df, rows) <= max_bytes else df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, as ``--py-files`` would.

    Pandas UDFs refer to helpers of this package by module name, so every worker must be able
    to import it. The package's sources are zipped once per Spark context and added with
    ``addPyFile``; Spark distributes the file to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package)
    path = os.path.join(tempfile.mkdtemp(prefix="reelstats-package-"), "reelstats.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def folder_state(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and times of all files under ``path``; it differs once any of them changes."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return ()
    files, state = fs.listFiles(p, True), []
    while files.hasNext():
        status = files.next()
        state.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(state))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (none when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]
