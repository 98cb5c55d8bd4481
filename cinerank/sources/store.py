"""A small versioned table store on any Hadoop-compatible file system.

Jobs that "replace" a table never delete anything: each write goes to a new
version folder ``<root>/<table>/v<NNNNNN>`` and readers pick the newest
version that Spark finished (it leaves ``_SUCCESS`` behind). A crashed
write leaves an unfinished folder that no reader sees, and the next attempt
takes a fresh version number. Old versions stay for audit or rollback.

The store's root is a folder shared by the cluster. ``work_root`` derives a
default one from the session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names, set as its checkpoint dir.

    Raises when neither ``spark.checkpoint.dir`` nor a SparkContext
    checkpoint folder is configured: a machine-local fallback would break on
    a cluster, so the caller (or test setup) must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster"
        )
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cinerank/{job}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file; fails if it exists, so markers are write-once.

    The text is written under another name first and the file then renamed, so
    a marker never exists without its text.
    """
    fs, hpath, jvm = _fs(spark, path)
    if fs.exists(hpath):
        raise FileExistsError(path)
    unfinished = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f"_{hpath.getName()}.{uuid.uuid4().hex}")
    out = fs.create(unfinished, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(unfinished, hpath):
        raise FileExistsError(path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """``(number, path)`` for every version folder of a table, finished or not."""
    fs, hpath, _ = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX) and name[1:].isdigit():
            found.append((int(name[1:]), status.getPath().toString()))
    return sorted(found)


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def current_path(self, table: str) -> str | None:
        versions = reversed(list_versions(self.spark, self.table_dir(table)))
        return next((path for _, path in versions if path_exists(self.spark, f"{path}/_SUCCESS")), None)

    def has(self, table: str) -> bool:
        return self.current_path(table) is not None

    def write(
        self,
        df: DataFrame,
        table: str,
        fmt: str = "parquet",
        partition_by: list[str] | None = None,
        options: dict | None = None,
    ) -> str:
        """Write ``df`` as the next version of ``table`` and return its path."""
        versions = list_versions(self.spark, self.table_dir(table))
        number = versions[-1][0] + 1 if versions else 1
        path = f"{self.table_dir(table)}/{_VERSION_PREFIX}{number:06d}"
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save(path)
        return path

    def read(self, table: str, schema=None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"table {table!r} has no finished version under {self.root}")
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load(path)


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Compute ``df`` once into a fresh folder under the shared checkpoint folder.

    Used for small derived tables (candidate ids, carry rows, offsets) that a
    plan needs twice, for example to check their size before a broadcast and
    then to join them: the rows are computed by one job, the lineage is cut,
    and a lost executor re-reads files instead of recomputing the input.
    """
    spark = df.sparkSession
    path = f"{work_root(spark, 'materialized')}/{label}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
