"""Run-scoped outputs: written tables, metrics and models under one run id.

Each job writes below ``<work>/<kind>/<name>/<run_id>/`` and finishes by writing a
``_COMPLETE`` marker.  Every write overwrites its own target folder, and a run whose marker
exists is not written again, so a run restarted after a stop leaves exactly one complete
output set for its run id.  Files are touched only through Hadoop's FileSystem API, so the
same code works on HDFS, object stores and local disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featsieve.session import work_dir

COMPLETE_MARKER = "_COMPLETE"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs_path(spark, src)
    _, q = _fs_path(spark, dst)
    fs.mkdirs(q.getParent())
    return bool(fs.rename(p, q))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        if text:
            out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def run_dir(spark: SparkSession, kind: str, name: str, run_id: str) -> str:
    return work_dir(spark, kind, name, str(run_id))


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{COMPLETE_MARKER}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    write_marker(spark, f"{folder}/{COMPLETE_MARKER}")


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Overwrite ``path`` with a CSV folder (a retried write replaces a partial one)."""
    df.write.mode("overwrite").option("header", header).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_metrics(metrics: DataFrame, path: str) -> None:
    """A ``metric,value`` table with header; it has a handful of rows, so one file."""
    write_csv(metrics.select("metric", "value").coalesce(1), path)
