"""Declared schemas and readers for the viewing tables.

Every reader passes an explicit schema, so no file is sampled for inference and
a drifted file fails loudly instead of silently changing types.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonflow.params import RunParams

FACT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("season_display_title", T.StringType()),
    ("series_display_title", T.StringType()),
    ("season_number", T.StringType()),
    ("episode_number", T.StringType()),
    ("episode_display_title", T.StringType()),
    ("user_id", T.LongType()),
    ("platform_group", T.StringType()),
    ("plan_tier", T.StringType()),
    ("genre", T.StringType()),
    ("is_original", T.BooleanType()),
    ("release_model", T.StringType()),
    ("episodes_intended_total", T.StringType()),
    ("episodes_initial_drop", T.StringType()),
    ("series_premiere_dt", T.DateType()),
    ("episode_air_dt", T.DateType()),
    ("episode_available_dt", T.DateType()),
    ("days_since_premiere", T.LongType()),
    ("cohort_week", T.LongType()),
    ("cohort_window_end_dt", T.DateType()),
    ("episode_watch_minutes", T.DoubleType()),
    ("episode_runtime_minutes", T.DoubleType()),
    ("episode_watch_75pct_flag", T.LongType()),
    ("loaded_at", T.TimestampNTZType()),
]
FACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FACT_COLUMNS])
FACT_NAMES = [n for n, _ in FACT_COLUMNS]

# The 23 dimensions of the published rollup, in table order.
ROLLUP_DIMENSIONS: list[tuple[str, T.DataType]] = [
    ("season_label", T.StringType()),
    ("premiere_date", T.DateType()),
    ("series_name", T.StringType()),
    ("season_number", T.StringType()),
    ("genre", T.StringType()),
    ("release_model", T.StringType()),
    ("is_original_flag", T.BooleanType()),
    ("episodes_released_at_launch", T.StringType()),
    ("episodes_total_intended", T.StringType()),
    ("episodes_total_adjusted", T.LongType()),
    ("episodes_total_available", T.LongType()),
    ("episodes_available_raw", T.LongType()),
    ("cohort_days_since_premiere", T.LongType()),
    ("cohort_week_number", T.LongType()),
    ("platform_group", T.StringType()),
    ("plan_tier", T.StringType()),
    ("threshold_episode_n", T.LongType()),
    ("episode_number", T.StringType()),
    ("batch_first_episode_number", T.LongType()),
    ("batch_final_episode_number", T.LongType()),
    ("batch_penultimate_episode_number", T.LongType()),
    ("episode_title", T.StringType()),
    ("cohort_window_end_date", T.DateType()),
]
# The 16 user counts M1..M16 of the published rollup, in table order.
ROLLUP_COUNTS: list[str] = [
    "cnt_users_episode_pct_threshold",
    "cnt_users_any_ep_time_threshold",
    "cnt_users_ge_threshold_eps_time",
    "cnt_users_all_eps_1_to_n_time",
    "cnt_users_nminus1_of_ge_n_eps_time",
    "cnt_users_n_of_ge_n_eps_time",
    "cnt_users_nminus1_of_all_1_to_n_time",
    "cnt_users_n_of_all_1_to_n_time",
    "cnt_users_pct_threshold_penultimate_of_pct_x",
    "cnt_users_pct_threshold_final_of_pct_x",
    "cnt_users_nminus1_avail_of_ge_n_eps_time",
    "cnt_users_n_avail_of_ge_n_eps_time",
    "cnt_users_nminus1_avail_of_all_1_to_n_time",
    "cnt_users_n_avail_of_all_1_to_n_time",
    "cnt_users_pct_threshold_avail_penultimate_of_pct_x",
    "cnt_users_pct_threshold_avail_final_of_pct_x",
]
ROLLUP_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in ROLLUP_DIMENSIONS]
    + [T.StructField(n, T.LongType(), True) for n in ROLLUP_COUNTS]
)
ROLLUP_NAMES = [f.name for f in ROLLUP_SCHEMA.fields]
DIMENSION_NAMES = [n for n, _ in ROLLUP_DIMENSIONS]

TITLE_RULES_SCHEMA = T.StructType(
    [
        T.StructField("season_display_title", T.StringType(), True),
        T.StructField("rule", T.StringType(), True),
        T.StructField("added_on", T.DateType(), True),
        T.StructField("note", T.StringType(), True),
    ]
)
REFRESH_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("run_date", T.DateType(), True),
        T.StructField("lookback_days", T.LongType(), True),
        T.StructField("min_threshold_mins", T.LongType(), True),
        T.StructField("finish_pct_threshold", T.LongType(), True),
        T.StructField("platform_filter", T.StringType(), True),
        T.StructField("trigger", T.StringType(), True),
        T.StructField("requested_at", T.TimestampNTZType(), True),
    ]
)

# Rule names of the hand-kept title lists.
RULE_NO_BINGE_CAP = "no_binge_cap"
RULE_USE_AIR_DATE = "use_air_date"
# Title lists are hand-kept; a list longer than this is a data error, not a list.
MAX_RULE_TITLES = 100_000


#: Starts the name of a database, where a folder of tables is expected.
CATALOG = "catalog:"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A table with its declared columns, in order.

    ``data_dir`` is a folder or, as ``catalog:<database>``, a database of the
    session's catalog. In a folder the table is ``<name>.parquet``: one file, or
    a folder of files, which may be partitioned by any of the columns.
    """
    if data_dir.startswith(CATALOG):
        table = spark.table(f"{data_dir.removeprefix(CATALOG)}.{name}")
        return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(table_path(data_dir, name)).select(*schema.names)


def read_viewing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, data_dir, "viewing_facts", FACT_SCHEMA)


def read_rollup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, data_dir, "rollup_history", ROLLUP_SCHEMA)


def read_title_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, data_dir, "title_rules", TITLE_RULES_SCHEMA)


def read_refresh_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, data_dir, "refresh_runs", REFRESH_RUNS_SCHEMA)


def rule_title_lists(rules: DataFrame, names: tuple[str, ...]) -> dict[str, tuple[str, ...]]:
    """Distinct titles of each named rule, byte for byte, sorted by code point, in one job.

    The rule table is a small hand-kept control table; its distinct titles are
    brought to the driver to become literal lists in the plan. The size check
    refuses a table that is not a hand-kept list rather than truncating it.
    """
    rows = (
        rules.filter(F.col("rule").isin(list(names)) & F.col("season_display_title").isNotNull())
        .select("rule", "season_display_title")
        .distinct()
        .limit(MAX_RULE_TITLES * len(names) + 1)
        .collect()
    )
    out = {n: sorted(r[1] for r in rows if r[0] == n) for n in names}
    for n, titles in out.items():
        if len(titles) > MAX_RULE_TITLES:
            raise ValueError(f"title rule {n!r} lists more than {MAX_RULE_TITLES} titles")
    return {n: tuple(t) for n, t in out.items()}


def rule_titles(rules: DataFrame, rule: str) -> tuple[str, ...]:
    """Distinct titles of one rule, byte for byte, sorted by code point."""
    return rule_title_lists(rules, (rule,))[rule]


def params_from_run(run_row, rules: DataFrame) -> RunParams:
    """Turn one refresh_runs row plus the title rules into RunParams."""
    lists = rule_title_lists(rules, (RULE_NO_BINGE_CAP, RULE_USE_AIR_DATE))
    return RunParams(
        run_date=run_row["run_date"],
        lookback_days=int(run_row["lookback_days"]),
        min_threshold_mins=int(run_row["min_threshold_mins"]),
        finish_pct_threshold=int(run_row["finish_pct_threshold"]),
        platform_filter=run_row["platform_filter"],
        binge_cap_exempt_titles=lists[RULE_NO_BINGE_CAP],
        air_date_titles=lists[RULE_USE_AIR_DATE],
    )


def latest_scheduled_params(spark: SparkSession, data_dir: str) -> RunParams:
    """Parameters of the most recent scheduled refresh in refresh_runs.

    This is the run a regular refresh performs; ad-hoc runs are variants of it.
    Where none is scheduled, a run as of today with the default thresholds.
    """
    runs = read_refresh_runs(spark, data_dir)
    row = (
        runs.filter(F.col("trigger") == "scheduled")
        .orderBy(F.col("run_date").desc(), F.col("requested_at").desc(), F.col("run_id").desc())
        .first()
    )
    rules = read_title_rules(spark, data_dir)
    if row is None:
        lists = rule_title_lists(rules, (RULE_NO_BINGE_CAP, RULE_USE_AIR_DATE))
        return RunParams(binge_cap_exempt_titles=lists[RULE_NO_BINGE_CAP], air_date_titles=lists[RULE_USE_AIR_DATE])
    return params_from_run(row, rules)
