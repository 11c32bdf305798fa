"""Where jobs keep the tables they publish.

A caller may name the folder of a published table. Otherwise it lies in the
folder that ``spark.checkpoint.dir`` names, keyed by the full address of the
source data (a folder or a catalog's database), so the next session finds it from any working folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from seasonflow.sources.files import qualified
from seasonflow.sources.tables import CATALOG


def storage_root(spark: SparkSession, data_dir: str, table: str) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder to publish tables")
    address = data_dir if data_dir.startswith(CATALOG) else qualified(spark, data_dir)
    tag = hashlib.sha1(address.encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/seasonflow/{tag}/{table}"
