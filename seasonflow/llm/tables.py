"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonflow.sources.files import file_system
from seasonflow.sources.scratch import materialise, scratch_folder

__all__ = ["materialise", "read_table", "replace_table", "scratch_folder", "shuffle_partitions"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def replace_table(df: DataFrame, purpose: str, former: str | None) -> tuple[DataFrame, str]:
    """Write a table made from a ``former`` one and remove that; returns the new table and its folder.

    ``former`` is a folder that this function has returned before, or None.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, purpose)
    df.write.parquet(folder)
    if former:
        path, fs = file_system(spark, former)
        fs.delete(path, True)
    return spark.read.schema(df.schema).parquet(folder), folder
