"""Parameters of one completion-rollup refresh.

A refresh is fully described by a handful of scalars and two hand-kept title
lists. They enter Spark plans as literals, so Catalyst can fold them and push
the lookback cutoff down to the Parquet scan.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

# Default parameter values of a refresh run.
DEFAULT_LOOKBACK_DAYS = 105
DEFAULT_MIN_THRESHOLD_MINS = 2
DEFAULT_FINISH_PCT_THRESHOLD = 75
DEFAULT_PLATFORM_FILTER = "PRIMARY_PLATFORM_GROUP"
# The stored finish flag in the facts was computed at this percentage; it is a
# valid fallback only when the run asks for the same percentage.
STORED_FLAG_PCT = 75


@dataclasses.dataclass(frozen=True)
class RunParams:
    """Everything a completion-rollup run depends on.

    run_date / lookback_days: premieres on or after ``run_date - lookback_days``
        (the cutoff) are recomputed; there is no upper bound. A run is as of
        today (UTC) unless it says otherwise.
    min_threshold_mins: minutes that make a view "engaged".
    finish_pct_threshold: percent of runtime that makes a view "finished".
    platform_filter: platform whose viewing fixes episode titles and positions.
    binge_cap_exempt_titles: season titles whose binge release is not capped
        at the initial drop.
    air_date_titles: season titles whose availability follows the air date.
    """

    run_date: dt.date = dataclasses.field(default_factory=lambda: dt.datetime.now(dt.UTC).date())
    lookback_days: int = DEFAULT_LOOKBACK_DAYS
    min_threshold_mins: int = DEFAULT_MIN_THRESHOLD_MINS
    finish_pct_threshold: int = DEFAULT_FINISH_PCT_THRESHOLD
    platform_filter: str = DEFAULT_PLATFORM_FILTER
    binge_cap_exempt_titles: tuple[str, ...] = ()
    air_date_titles: tuple[str, ...] = ()

    @property
    def cutoff(self) -> dt.date:
        return self.run_date - dt.timedelta(days=int(self.lookback_days))

    @property
    def run_keys(self) -> list[str]:
        """Extra grouping keys; none for a single run."""
        return []

    def replace(self, **changes) -> "RunParams":
        return dataclasses.replace(self, **changes)


@dataclasses.dataclass(frozen=True)
class RunColumns:
    """Parameters carried on each row, so that many runs share one plan.

    Used after ``seasonflow.operators.runs.assign_runs`` has tagged every fact
    row with each run that covers it; ``run_id`` then joins every grouping key.
    The title lists are shared by all runs.
    """

    binge_cap_exempt_titles: tuple[str, ...] = ()
    air_date_titles: tuple[str, ...] = ()
    keys: tuple[str, ...] = ("run_id",)

    @property
    def run_keys(self) -> list[str]:
        return list(self.keys)

    @property
    def cutoff(self):
        from pyspark.sql import functions as F

        return F.col("run_cutoff")

    @property
    def min_threshold_mins(self):
        from pyspark.sql import functions as F

        return F.col("run_min_threshold_mins")

    @property
    def finish_pct_threshold(self):
        from pyspark.sql import functions as F

        return F.col("run_finish_pct_threshold")

    @property
    def platform_filter(self):
        from pyspark.sql import functions as F

        return F.col("run_platform_filter")
