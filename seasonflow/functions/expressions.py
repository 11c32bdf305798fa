"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonflow.params import STORED_FLAG_PCT

# An integer written in plain decimal, optionally signed.
_INT_PATTERN = r"^[+-]?[0-9]+\z"
# Text that is empty or white space only.
_BLANK_PATTERN = r"^\s*$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c) -> Column:
    """Text read as a 64-bit integer after trimming spaces; NULL when it is not one."""
    t = F.trim(col(c))
    return F.when(t.rlike(_INT_PATTERN), t.try_cast("bigint"))


def plus(a, b) -> Column:
    """a + b as 64-bit integers; NULL instead of an error when the sum does not fit."""
    return F.try_add(a, b)


def is_blank(c) -> Column:
    """True when the text is empty or white space only (NULL stays NULL)."""
    return col(c).rlike(_BLANK_PATTERN)


def is_finite(c) -> Column:
    """True for a non-NULL, non-NaN, non-infinite double."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def engaged(min_mins, minutes="episode_watch_minutes") -> Column:
    """Boolean: watch minutes reach the engagement threshold; NULL and NaN never do.

    ``min_mins`` is a number or a column (one threshold per row).
    """
    m = col(minutes)
    return F.coalesce(m.isNotNull() & ~F.isnan(m) & (m >= F.lit(min_mins).cast("double")), F.lit(False))


def finished(
    finish_pct,
    minutes="episode_watch_minutes",
    runtime="episode_runtime_minutes",
    stored_flag="episode_watch_75pct_flag",
) -> Column:
    """Boolean: the viewer watched at least ``finish_pct`` percent of the episode.

    With a positive runtime the ratio decides (NULL or NaN minutes give false).
    Without one, the stored flag decides, and only when the run asks for the
    percentage that flag was computed at.
    """
    m, r = col(minutes), col(runtime)
    usable_runtime = r.isNotNull() & ~F.isnan(r) & (r > F.lit(0.0))
    ratio_ok = m.isNotNull() & ~F.isnan(m) & ((m / r) >= F.lit(finish_pct).cast("double") / F.lit(100.0))
    fallback = (F.lit(finish_pct) == F.lit(STORED_FLAG_PCT)) & (col(stored_flag) == F.lit(1))
    return F.coalesce(F.when(usable_runtime, ratio_ok).otherwise(fallback), F.lit(False))


def as_flag(c: Column) -> Column:
    """Boolean to 0/1 bigint, NULL to 0."""
    return F.when(F.coalesce(c, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def safe_ratio(num, den) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    d = col(den).cast("double")
    return F.when(d != F.lit(0.0), col(num).cast("double") / d)
