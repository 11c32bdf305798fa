"""Versioned Parquet tables: range replacement without deleting files.

Parquet has no row-level DELETE, and a refresh must replace every published
row with ``premiere_date >= cutoff`` (including premieres that vanished from
the facts) while keeping older rows. The table is therefore a set of
immutable Parquet partition folders plus a small versioned manifest:

    <root>/parts/<token>/premiere_part=<date>/part-*.parquet   data, never rewritten
    <root>/manifests/<token>/part-*.parquet                    (premiere_date, path) rows
    <root>/versions/<n>                                        names the manifest of version n

The same layout without a range column publishes whole snapshots (clean fact
loads, quarantine, deduplicated facts): a load writes a new folder and
commits a version listing only that folder.

Version n lists the partition folders that make up the table. A refresh
writes its fresh rollup under a new token, then commits version n+1 = the
folders of version n with premiere before the cutoff plus the new folders.
Until the small version file is written, readers keep seeing version n, so a
refresh stopped at any point is simply rerun. If another refresh took number
n+1 meanwhile, the manifest is made again from that version, so concurrent
refreshes lose nothing. Nothing is ever deleted; folders no longer listed by
the newest version can be removed by an operator later.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonflow.sources.files import finished_markers, read_marker, write_marker
from seasonflow.sources.tables import ROLLUP_SCHEMA

_PART_COL = "premiere_part"
# Rows of one premiere are spread over up to this many writer tasks, so a
# premiere holding a third of the table does not land in a single task.
_FILES_PER_PREMIERE = 16
_MANIFEST_SCHEMA = T.StructType(
    [T.StructField("premiere_date", T.DateType(), True), T.StructField("path", T.StringType(), False)]
)


class VersionedTable:
    """A Parquet table whose versions are committed through a small manifest.

    ``range_col`` (a date column) enables range replacement; without it each
    commit replaces the whole table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, range_col: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.names = [f.name for f in schema.fields]
        self.range_col = range_col

    # ------------------------------------------------------------ manifest

    def current_version(self) -> int | None:
        """The newest version whose commit finished."""
        return max(finished_markers(self.spark, f"{self.root}/versions"), default=None)

    def _entries(self, version: int) -> DataFrame:
        manifest = read_marker(self.spark, f"{self.root}/versions/{version}")
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest)

    def read(self) -> DataFrame:
        """The table as of the newest committed version (empty if none)."""
        version = self.current_version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        paths = [r["path"] for r in self._entries(version).select("path").distinct().collect()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self.names)

    def _write_parts(self, rows: DataFrame) -> DataFrame:
        """Write rows under a new token; return the manifest entries of the new folders."""
        token = f"{uuid.uuid4().hex}"
        base = f"{self.root}/parts/{token}"
        if self.range_col is None:
            rows.select(*self.names).write.mode("errorifexists").parquet(base)
            return self.spark.createDataFrame([(None, base)], _MANIFEST_SCHEMA)
        (
            rows.select(*self.names)
            .withColumn(_PART_COL, F.col(self.range_col))
            .repartition(_PART_COL, F.pmod(F.hash(*self.names), F.lit(_FILES_PER_PREMIERE)))
            .write.mode("errorifexists")
            .partitionBy(_PART_COL)
            .parquet(base)
        )
        written = (
            self.spark.read.schema(T.StructType([T.StructField(_PART_COL, T.DateType())]))
            .parquet(base)
            .select(F.col(_PART_COL).alias("premiere_date"))
            .distinct()
        )
        part_dir = F.concat(
            F.lit(f"{base}/{_PART_COL}="),
            F.coalesce(F.date_format("premiere_date", "yyyy-MM-dd"), F.lit("__HIVE_DEFAULT_PARTITION__")),
        )
        return written.select("premiere_date", part_dir.alias("path"))

    def _commit(self, change: Callable[[int | None], DataFrame]) -> int:
        """Commit the entries that ``change`` makes of the current version, anew if another writer comes first."""
        while True:
            current = self.current_version()
            manifest = f"{self.root}/manifests/{uuid.uuid4().hex}"
            change(current).select("premiere_date", "path").coalesce(1).write.parquet(manifest)
            version = 0 if current is None else current + 1
            if write_marker(self.spark, f"{self.root}/versions/{version}", manifest):
                return version

    # ------------------------------------------------------------ operations

    def seed(self, published: DataFrame) -> None:
        """Create the first version from already-published rows, if none is committed yet."""
        if self.current_version() is None:
            entries = self._write_parts(published)
            self._commit(lambda current: entries if current is None else self._entries(current))

    def replace_all(self, rows: DataFrame) -> int:
        """Commit ``rows`` as the whole table; return the new version."""
        entries = self._write_parts(rows)
        return self._commit(lambda current: entries)

    def replace_from(self, cutoff: dt.date, fresh: DataFrame) -> int:
        """Replace rows with range_col >= cutoff by ``fresh``; return the new version.

        Rows without a date in range_col stay.
        """
        entries = self._write_parts(fresh.filter(F.col(self.range_col) >= F.lit(cutoff)))
        earlier = F.col("premiere_date").isNull() | (F.col("premiere_date") < F.lit(cutoff))
        return self._commit(
            lambda current: entries if current is None else self._entries(current).filter(earlier).unionByName(entries)
        )


class PublishedRollup(VersionedTable):
    """The published completion rollup, range-replaced by premiere date."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, ROLLUP_SCHEMA, range_col="premiere_date")


class TracedRollup(VersionedTable):
    """A published rollup that also names the refresh run of each row.

    ``PublishedRollup`` reads and refreshes the same table; rows that it adds name no run.
    """

    def __init__(self, spark: SparkSession, root: str):
        run = T.StructField("refreshed_by_run_id", T.LongType(), True)
        super().__init__(spark, root, T.StructType([*ROLLUP_SCHEMA.fields, run]), range_col="premiere_date")
