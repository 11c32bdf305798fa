"""Intermediate tables in the cluster's shared checkpoint folder.

They are Parquet, so later steps read only the columns they need and a lost
executor costs a re-read, not a recomputation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from seasonflow.session import ensure_checkpoint_dir


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once and read it back, which also cuts its lineage."""
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


#: Rows that one task gets, whatever the size of the table.
ROWS_PER_TASK = 250_000


def deal(rows: DataFrame, *keys: str, copies: int = 1, count: int | None = None) -> DataFrame:
    """Deal rows out by ``keys`` into as many partitions as their number asks for.

    A task's memory then stays the same as a table grows. Partitions that are made
    by the size of their files can hold many more rows, since repeated text packs well.
    ``copies`` says how many rows each one becomes in its task, ``count`` how many there are, where that is known.
    """
    count = rows.count() if count is None else count
    return rows.repartition(count * copies // ROWS_PER_TASK + 1, *keys)
