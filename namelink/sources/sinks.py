"""Deliver results as tables that are replaced whole or not at all.

A table lives in a folder.  Each write goes to a new version sub-folder; only
when Spark's job has committed it does a commit marker for that version appear
(a write, then a rename), and readers take the latest committed version.  A
reader therefore sees the earlier content or the new, never a mix, and a rerun
after a stop simply writes another version.  Nothing is overwritten or deleted;
retention of older versions is left to the folder's owner.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def _commit(spark: SparkSession, table: str, version: str) -> None:
    """Publish ``version``: create its marker under a temporary name, then rename it
    into place.  Nothing is ever overwritten or deleted."""
    fs, marker, jvm = _fs(spark, f"{table}/{COMMITS}/{version}")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{table}/{COMMITS}/.{version}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(tmp, False)
    stream.write(bytearray(version.encode("utf-8")))
    stream.close()
    if not fs.rename(tmp, marker):
        raise OSError(f"could not commit {table}/{version}")


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """Folder names of a table's committed versions, the latest last."""
    fs, commits, _ = _fs(spark, f"{table.rstrip('/')}/{COMMITS}")
    if not fs.exists(commits):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(commits)]
    return sorted(n for n in names if n.startswith("v"))


def current_version(spark: SparkSession, table: str) -> str | None:
    """The latest committed version folder name of a table, or None."""
    return max(committed_versions(spark, table), default=None)


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table: str, version: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None, **options) -> str:
    """Write ``df`` into a fresh folder for ``version`` of ``table`` and commit it."""
    table = table.rstrip("/")
    folder = f"{version}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if fmt == "csv":
        writer = writer.option("header", options.get("header", "true"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{table}/{folder}")
    _commit(df.sparkSession, table, folder)
    return f"{table}/{folder}"


def write_table(df: DataFrame, table: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, **options) -> str:
    """Replace the table in folder ``table`` with ``df``; returns the new version path."""
    return write_version(df, table, new_version(), fmt, partition_by, **options)


def read_table(spark: SparkSession, table: str, fmt: str = "parquet", schema=None,
               **options) -> DataFrame:
    """Read the current version of a table written by :func:`write_table`."""
    version = current_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"{table} has no committed version")
    reader = spark.read.format(fmt).options(**options)
    if fmt == "csv":
        reader = reader.option("header", options.get("header", "true"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{table.rstrip('/')}/{version}")


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the sub-folders of ``folder`` (empty when it does not exist)."""
    fs, root, _ = _fs(spark, folder)
    if not fs.exists(root):
        return []
    return [f"{folder.rstrip('/')}/{st.getPath().getName()}" for st in fs.listStatus(root)
            if st.isDirectory()]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder rather than a single file; fails when there is neither."""
    fs, root, _ = _fs(spark, path)
    if not fs.exists(root):
        raise FileNotFoundError(path)
    return fs.getFileStatus(root).isDirectory()


def table_exists(spark: SparkSession, table: str) -> bool:
    return current_version(spark, table) is not None


def write_matches(matches: DataFrame, table: str, fmt: str = "parquet", **options) -> DataFrame:
    """Deliver a layer's matches as a table and return them as read back."""
    write_table(matches, table, fmt, **options)
    return read_table(matches.sparkSession, table, fmt, schema=matches.schema, **options)


def save_model(model, folder: str) -> str:
    """Save a Spark ML model as a new committed version of ``folder``."""
    spark = SparkSession.getActiveSession()
    folder = folder.rstrip("/")
    version = f"{new_version()}-{uuid.uuid4().hex[:8]}"
    model.save(f"{folder}/{version}")
    _commit(spark, folder, version)
    return f"{folder}/{version}"


def latest_model_path(spark: SparkSession, folder: str) -> str | None:
    """Path of the latest committed model version in ``folder``, or None."""
    version = current_version(spark, folder)
    return None if version is None else f"{folder.rstrip('/')}/{version}"
