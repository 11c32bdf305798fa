"""Lands new rows of a fact table as files for the streaming jobs.

Every run lands the rows that earlier ones have not, in the order of their loading.
Each week has a folder, with as many files as its rows ask for, so a stream takes
more steps only where there is more to read. All is written under a hidden name
and shown when it is whole, so a stream never reads part of it, and a landing that
was stopped is simply made again.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from seasonflow.sources.files import file_system
from seasonflow.sources.storage import storage_root
from seasonflow.sources.tables import FACT_NAMES, FACT_SCHEMA, read_viewing_facts

#: Rows that a file holds at most, about.
ROWS_PER_FILE = 1_000_000


def land_facts(spark: SparkSession, data_dir: str) -> str:
    """Land what is new in ``viewing_facts`` and return the folder that streams read.

    Rows are told apart by their whole content and counted, so a row that was
    delivered twice lands twice.
    """
    root = storage_root(spark, data_dir, "landed_facts")
    base, fs = file_system(spark, root)
    facts = read_viewing_facts(spark, data_dir)
    new_rows = facts.count()
    if fs.exists(base):
        landed = spark.read.schema(FACT_SCHEMA).option("recursiveFileLookup", "true").parquet(root)
        new_rows = max(0, new_rows - landed.count())
        facts = facts.exceptAll(landed.select(*FACT_NAMES))
    name = uuid.uuid4().hex
    hidden, _ = file_system(spark, f"{root}/_{name}")
    (
        facts.withColumn("load_week", F.trunc(F.to_date("loaded_at"), "week"))
        .repartitionByRange(new_rows // ROWS_PER_FILE + 1, "loaded_at", "user_id")
        .write.partitionBy("load_week")
        .parquet(f"{root}/_{name}")
    )
    weeks = sorted(s.getPath().toString() for s in fs.listStatus(hidden) if s.getPath().getName().startswith("load_week="))
    # Streams read the oldest files first: in the order of loading, after all that landed before.
    files = [path for week in weeks for path in sorted(s.getPath().toString() for s in fs.listStatus(file_system(spark, week)[0]))]
    now = int(time.time() * 1000)
    for i, file in enumerate(files):
        fs.setTimes(file_system(spark, file)[0], now + i, -1)
    if files:
        fs.rename(hidden, file_system(spark, f"{root}/{name}")[0])
    return root
