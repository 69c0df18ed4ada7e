"""Session helpers: table loading and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The folder shared by all executors, as named by ``spark.checkpoint.dir``.

    A cluster must name it; jobs write intermediate tables and checkpoints
    there so that a lost executor never loses state.  In local mode, when
    the setting is absent, a private folder is created and registered.
    """
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None and current.isDefined():
        root = os.path.dirname(current.get().rstrip("/"))
    if root is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="tabselect-")
    if not current.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.removeprefix("file:")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the folder that all executors share, and read again.

    What follows starts from the files: a lost executor repeats none of the
    work before them, and several readers share one result.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compile_in_parts(spark: SparkSession) -> None:
    """Have Spark split the code of wide expressions into methods of up to 8,000 bytes.

    The JVM never compiles longer ones, and rows with dozens of derived columns
    then take several times as long.  A lower limit of the session stays.
    """
    key, most = "spark.sql.codegen.hugeMethodLimit", 8000
    if int(spark.conf.get(key)) > most:
        spark.conf.set(key, most)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system that Spark reads."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def named_dir(spark: SparkSession, kind: str, *identity: object) -> str:
    """The folder under the shared root that belongs to this identity, whether it exists or not."""
    digest = hashlib.sha256(repr(identity).encode()).hexdigest()[:24]
    return os.path.join(shared_root(spark), f"{kind}-{digest}")


def stored_result(spark: SparkSession, kind: str, identity: tuple, build: Callable[[str], None]) -> str:
    """The folder of the result with this identity; ``build`` fills a new one if none is complete.

    A note names the folder once it is complete, so what a stopped job left
    behind is never taken for a result and never touched again.
    """
    note = named_dir(spark, f"{kind}-note", *identity)
    if path_exists(spark, os.path.join(note, "_SUCCESS")):
        return spark.read.text(note).first()[0]
    folder = shared_dir(spark, kind)
    build(folder)
    spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("ignore").text(note)
    return folder


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """A digest of the table's files: their paths, lengths and modification times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(os.path.join(data_dir, f"{name}.parquet"))
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38)")
    return str(files.agg(F.count("*"), F.sum(one)).first())


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per context.

    Jobs that run Python in tasks (network training, workbook decoding)
    call it first; the package is zipped and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tabselect_shipped", False):
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    fd, path = tempfile.mkstemp(prefix="tabselect-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)
    sc._tabselect_shipped = True
