"""Small marker files in any file system that Spark reaches.

A marker counts once its text ends in a newline, so one that was cut off by a
stop is as good as none.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, name: str):
    """A path and the file system that holds it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, name: str) -> str:
    """A folder's full address, the same from every working folder."""
    path, fs = file_system(spark, name)
    return fs.makeQualified(path).toString().rstrip("/")


def read_marker(spark: SparkSession, name: str) -> str | None:
    """The text of a finished marker, or None."""
    path, fs = file_system(spark, name)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text[:-1] if text.endswith("\n") else None


def write_marker(spark: SparkSession, name: str, text: str) -> bool:
    """Write a marker unless a finished one exists; False if one does."""
    path, fs = file_system(spark, name)
    if read_marker(spark, name) is not None:
        return False
    if fs.exists(path):  # cut off by a stop
        stream = fs.create(path, True)
    else:
        try:
            stream = fs.create(path, False)
        except Exception:
            if fs.exists(path):  # another writer was faster
                return False
            raise
    stream.write(bytearray(f"{text}\n".encode()))
    stream.close()
    return True


def finished_markers(spark: SparkSession, folder: str) -> dict[int, str]:
    """The texts of a folder's finished markers by their number."""
    path, fs = file_system(spark, folder)
    if not fs.exists(path):
        return {}
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    found = {int(name): read_marker(spark, f"{folder}/{name}") for name in names if name.isdigit()}
    return {number: text for number, text in sorted(found.items()) if text is not None}
