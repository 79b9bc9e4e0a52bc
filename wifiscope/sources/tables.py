"""Stored tables that change in one atomic step.

A table's folder holds the rows in ``data-<id>`` folders, one sub-folder for
each part, and one small file per version below ``_versions`` that lists the
folder of every part.  New content is written next to the old; renaming the
finished version file into place publishes it.  A job that dies before leaves
the old version as it was, and a reader never sees a half-replaced table.

Parts are the values of a partition column, so a merge replaces only what it
touches, and a reader of some parts lists only their folders.  One job at a time
writes a table.  Folders of versions that this process replaced are removed
one version later; those of earlier processes stay, out of sight of readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wifiscope.session import fresh_run_dir


def rebalance_for_partitions(df: DataFrame, *columns: str) -> DataFrame:
    """Cluster rows by the output partition columns before a partitioned write.

    Without it every task writes one file per partition value it happens
    to hold (tasks x values small files).  The rebalance hint shuffles by
    the partition columns, and adaptive execution splits a partition that
    is too large (a busy half hour or day) and merges small ones, so each
    partition gets a few files of reasonable size.
    """
    return df.hint("rebalance", *columns)


VERSIONS = "_versions"
PART = "_part"
WHOLE = "all"
NO_VALUE = "null"

_replaced_here: dict[str, list[str]] = {}
_written_here: set[str] = set()


def _file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; none if it doesn't exist."""
    fs, path = _file_system(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern."""
    fs, path = _file_system(spark, pattern)
    return [s.getPath().toString() for s in fs.globStatus(path) or []]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, making the folders above the new place."""
    fs, path = _file_system(spark, target)
    fs.mkdirs(path.getParent())
    if not fs.rename(_file_system(spark, source)[1], path):
        raise OSError(f"could not move {source} to {target}")


def current_parts(spark: SparkSession, table: str) -> dict[str, str] | None:
    """Folder of every part in the latest version; None for a table never published."""
    versions = [n for n in list_names(spark, f"{table}/{VERSIONS}") if n.isdigit()]
    if not versions:
        return None
    fs, path = _file_system(spark, f"{table}/{VERSIONS}/{versions[-1]}")
    stream = fs.open(path)
    try:
        lines = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
    finally:
        stream.close()
    return {part: f"{table}/{folder}" for part, _, folder in (line.partition("\t") for line in lines)}


def write_parts(df: DataFrame, table: str, partition: str | None = None, sort_by: list[str] | None = None, clustered: bool = False) -> dict[str, str]:
    """Write rows to a new data folder without publishing them; return the folder of each part.

    ``sort_by`` orders the rows inside each file, which keeps the Parquet
    statistics of those columns narrow, so later range filters skip most of it.
    ``clustered`` tells that each task already holds rows of few parts, so they
    needn't be shuffled by part.
    """
    folder = f"{table}/data-{uuid.uuid4().hex}"
    if partition is None:
        df.write.parquet(folder)
        parts = {WHOLE: folder}
    else:
        df = df.withColumn(PART, F.coalesce(F.col(partition).cast("string"), F.lit(NO_VALUE)))
        if not clustered:
            df = rebalance_for_partitions(df, PART)
        if sort_by:
            df = df.sortWithinPartitions(PART, *sort_by)
        df.write.partitionBy(PART).parquet(folder)
        names = [n for n in list_names(df.sparkSession, folder) if n.startswith(f"{PART}=")]
        parts = {unquote(n.partition("=")[2]): f"{folder}/{n}" for n in names}
    _written_here.update(parts.values())
    return parts


def publish(spark: SparkSession, table: str, parts: dict[str, str], replaced: Iterable[str] | None = None) -> None:
    """Make ``parts`` the current ones: instead of all parts, or only of those named in ``replaced``."""
    before = current_parts(spark, table) or {}
    gone = set(before if replaced is None else replaced)
    now = {k: v for k, v in before.items() if k not in gone} | parts
    number = max((int(n) for n in list_names(spark, f"{table}/{VERSIONS}") if n.isdigit()), default=0) + 1
    fs, draft = _file_system(spark, f"{table}/{VERSIONS}/_draft-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write("".join(f"{part}\t{folder[len(table) + 1:]}\n" for part, folder in sorted(now.items())).encode())
    stream.close()
    if not fs.rename(draft, _file_system(spark, f"{table}/{VERSIONS}/{number:020d}")[1]):
        raise OSError(f"could not publish version {number} of {table}")
    for folder in _replaced_here.pop(table, []):
        remove_own_folder(spark, folder)
    _replaced_here[table] = [f for f in before.values() if f not in now.values() and f in _written_here]


def replace_table(df: DataFrame, path: str) -> str:
    """Replace the table at ``path`` with the rows of ``df``; return the path."""
    publish(df.sparkSession, path, write_parts(df, path))
    return path


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None, parts: Iterable[str] | None = None) -> DataFrame:
    """Rows of the latest version, of all parts or of those named; none if there are no such parts."""
    current = current_parts(spark, path) or {}
    folders = [current[p] for p in (current if parts is None else sorted(set(parts))) if p in current]
    if not folders:
        return spark.createDataFrame([], schema or T.StructType())
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*folders)


def replace_table_counted(df: DataFrame, path: str) -> int:
    """Replace the table at ``path``; return the rows written, observed while writing."""
    observed = Observation(f"rows_{uuid.uuid4().hex}")
    replace_table(df.observe(observed, F.count(F.lit(1)).alias("rows")), path)
    return int(observed.get.get("rows", 0))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (any Hadoop file system)."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this job created earlier in the same run."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)


def stage_table(spark: SparkSession, df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh folder below the shared folder and read it back.

    Used before replacing files that ``df`` was computed from: the staged
    copy cuts the lineage, so the overwrite never reads what it deletes,
    and it survives the loss of any executor.  Returns the staged
    DataFrame and its folder, which the caller removes when done.
    """
    path = fresh_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path
