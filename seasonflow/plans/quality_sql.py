"""Reference SQL (DuckDB dialect) for the load and data-quality jobs, used as test oracles."""

from __future__ import annotations

from seasonflow.plans.sql_parts import FACT_COLUMNS, integer

_MISSING = """CASE WHEN season_display_title IS NULL THEN 'missing_season_display_title'
  WHEN series_display_title IS NULL THEN 'missing_series_display_title'
  WHEN series_premiere_dt IS NULL THEN 'missing_series_premiere_dt'
  WHEN days_since_premiere IS NULL THEN 'missing_days_since_premiere'
  WHEN user_id IS NULL THEN 'missing_user_id' END"""

LOAD_VIEWING_FACTS_SQL = f"SELECT {FACT_COLUMNS} FROM viewing_facts WHERE ({_MISSING}) IS NULL"

QUARANTINE_VIEWING_FACTS_SQL = f"""
SELECT * FROM (SELECT {FACT_COLUMNS}, {_MISSING} AS reason FROM viewing_facts) WHERE reason IS NOT NULL"""

DEDUP_FACT_DELIVERIES_SQL = f"""
SELECT {FACT_COLUMNS.replace(', loaded_at', '')}, MIN(loaded_at) AS loaded_at, CAST(COUNT(*) AS BIGINT) AS deliveries
FROM viewing_facts GROUP BY ALL"""

DUPLICATE_FACT_ROWS_SQL = f"""
SELECT {FACT_COLUMNS}, CAST(COUNT(*) AS BIGINT) AS copies FROM viewing_facts GROUP BY ALL HAVING COUNT(*) >= 2"""

_RULES = [
    ("missing_key", "season_display_title IS NULL OR series_display_title IS NULL OR series_premiere_dt IS NULL "
                    "OR days_since_premiere IS NULL"),
    ("missing_user", "user_id IS NULL"),
    ("bad_minutes", "episode_watch_minutes IS NULL OR isnan(episode_watch_minutes) OR episode_watch_minutes < 0"),
    ("no_runtime", "episode_runtime_minutes IS NULL OR episode_runtime_minutes <= 0"),
    ("bad_episode_number", f"episode_number IS NOT NULL AND {integer('episode_number')} IS NULL"),
    ("bad_intended_total", f"episodes_intended_total IS NULL OR ({integer('episodes_intended_total')} IS NULL "
                           "AND NOT regexp_full_match(episodes_intended_total, '\\s*'))"),
    ("week_mismatch", "days_since_premiere <> 7 * cohort_week"),
    ("window_end_mismatch",
     "cohort_window_end_dt <> series_premiere_dt + CAST(days_since_premiere - 1 AS INTEGER)"),
    ("available_before_premiere", "episode_available_dt < series_premiere_dt"),
]

DATA_QUALITY_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, CAST(COUNT_IF(COALESCE({cond}, false)) AS BIGINT) AS violating_rows FROM viewing_facts"
    for name, cond in _RULES
)

GRAIN_CONFLICTS_SQL = """
SELECT season_display_title, series_display_title, season_number, episode_number, user_id, days_since_premiere,
  platform_group, plan_tier, CAST(COUNT(*) AS BIGINT) AS row_count,
  CAST(COUNT(DISTINCT episode_watch_minutes) AS BIGINT) AS distinct_minutes,
  MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM viewing_facts GROUP BY ALL HAVING COUNT(*) >= 2"""

CONFLICTING_SEASON_METADATA_SQL = """
WITH v AS (
  SELECT DISTINCT season_display_title, series_display_title, season_number, days_since_premiere, genre,
    release_model, is_original, episodes_initial_drop, episodes_intended_total, cohort_week, series_premiere_dt
  FROM viewing_facts WHERE season_display_title IS NOT NULL
)
SELECT season_display_title, series_display_title, season_number, days_since_premiere,
  CAST(COUNT(*) AS BIGINT) AS variants
FROM v GROUP BY ALL HAVING COUNT(*) >= 2"""

EPISODE_TITLE_VARIANTS_SQL = """
SELECT season_display_title, series_display_title, season_number, episode_number,
  CAST(COUNT(DISTINCT episode_display_title) AS BIGINT) AS variants,
  list_sort(list(DISTINCT episode_display_title)) AS titles
FROM viewing_facts WHERE episode_display_title IS NOT NULL
GROUP BY ALL HAVING COUNT(DISTINCT episode_display_title) >= 2"""

UNPARSEABLE_EPISODE_NUMBERS_SQL = f"""
WITH r AS (
  SELECT season_display_title, episode_number,
    CASE WHEN episode_number IS NULL THEN 'missing'
         WHEN {integer('episode_number')} IS NULL THEN 'not_integer'
         WHEN NOT regexp_full_match(episode_number, '0|[1-9][0-9]*') THEN 'non_canonical' END AS issue
  FROM viewing_facts
)
SELECT season_display_title, episode_number, issue, CAST(COUNT(*) AS BIGINT) AS row_count
FROM r WHERE issue IS NOT NULL GROUP BY ALL"""

LATE_ARRIVING_FACTS_SQL = """
WITH r AS (SELECT *, CAST(loaded_at AS DATE) - cohort_window_end_dt AS days_late FROM viewing_facts)
SELECT season_display_title, days_since_premiere, CAST(COUNT_IF(days_late > 1) AS BIGINT) AS late_rows,
  CAST(MAX(days_late) AS BIGINT) AS max_days_late, CAST(COUNT(*) AS BIGINT) AS row_count
FROM r GROUP BY ALL HAVING COUNT_IF(days_late > 1) > 0"""

INVALID_WATCH_MINUTES_SQL = """
WITH r AS (
  SELECT season_display_title,
    CASE WHEN episode_watch_minutes IS NULL THEN 'null'
         WHEN isnan(episode_watch_minutes) THEN 'nan'
         WHEN episode_watch_minutes < 0 THEN 'negative'
         WHEN episode_watch_minutes > 1440 THEN 'over_day'
         WHEN episode_runtime_minutes > 0 AND episode_watch_minutes > 3 * episode_runtime_minutes
           THEN 'over_runtime' END AS issue
  FROM viewing_facts
)
SELECT season_display_title, issue, CAST(COUNT(*) AS BIGINT) AS row_count FROM r WHERE issue IS NOT NULL GROUP BY ALL"""

EPISODE_NUMBER_GAPS_SQL = f"""
WITH t AS (
  SELECT DISTINCT season_display_title, series_display_title, season_number, episode_number,
    {integer('episode_number')} AS v
  FROM viewing_facts WHERE season_display_title IS NOT NULL
), g AS (
  SELECT season_display_title, series_display_title, season_number, MIN(v) AS first_episode, MAX(v) AS last_episode,
    CAST(COUNT(DISTINCT v) AS BIGINT) AS distinct_values, CAST(COUNT(*) AS BIGINT) AS distinct_texts
  FROM t WHERE v IS NOT NULL GROUP BY ALL
)
SELECT * FROM g WHERE last_episode - first_episode + 1 > distinct_values OR distinct_texts > distinct_values"""

UNMATCHED_TITLE_RULES_SQL = """
SELECT DISTINCT r.season_display_title, r.rule,
  EXISTS (SELECT 1 FROM viewing_facts v
          WHERE lower(trim(v.season_display_title)) = lower(trim(r.season_display_title))) AS close_match
FROM title_rules r
WHERE NOT EXISTS (SELECT 1 FROM viewing_facts v WHERE v.season_display_title = r.season_display_title)"""

IMPLAUSIBLE_SEASON_TOTALS_SQL = f"""
SELECT season_display_title, episodes_intended_total, episodes_initial_drop, COUNT(*) AS row_count
FROM viewing_facts
WHERE {integer("episodes_intended_total")} > 100000 OR {integer("episodes_initial_drop")} > 100000
GROUP BY ALL"""
