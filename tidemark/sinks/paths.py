"""Path checks and removal through the session's Hadoop file system (local, HDFS or an
object store alike)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hadoop_path))


def remove_unused(spark: SparkSession, folder: str, used: set[str]) -> None:
    """Remove ``folder`` but for the folders in ``used`` that lie in it."""
    if folder in used:
        return
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    files = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not any(path.startswith(f"{folder}/") for path in used):
        files.delete(hadoop_path, True)
        return
    for child in files.listStatus(hadoop_path):
        if child.isDirectory():
            remove_unused(spark, f"{folder}/{child.getPath().getName()}", used)
