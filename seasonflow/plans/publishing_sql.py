"""Reference SQL (DuckDB dialect) for the jobs over the published rollup.

Views: rollup_history, viewing_facts, refresh_runs, title_rules.
"""

from __future__ import annotations

_RUN = """
WITH run AS (
  SELECT run_date, run_date - CAST(lookback_days AS INTEGER) AS cutoff FROM refresh_runs
  WHERE "trigger" = 'scheduled' ORDER BY run_date DESC, requested_at DESC, run_id DESC LIMIT 1
)"""

_DIMS = """season_label, premiere_date, series_name, season_number, genre, release_model, is_original_flag,
  episodes_released_at_launch, episodes_total_intended, episodes_total_adjusted, episodes_total_available,
  episodes_available_raw, cohort_days_since_premiere, cohort_week_number, platform_group, plan_tier,
  threshold_episode_n, episode_number, batch_first_episode_number, batch_final_episode_number,
  batch_penultimate_episode_number, episode_title, cohort_window_end_date"""

_M = [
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
_PAIRS = [(1, 2), (3, 2), (4, 2), (5, 3), (6, 3), (7, 4), (8, 4), (9, 1), (10, 1), (11, 3), (12, 3), (13, 4),
          (14, 4), (15, 1), (16, 1)]


def _ratio(a: str, b: str) -> str:
    return f"CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0)"


COMPLETION_RATES_SQL = "SELECT " + _DIMS + ", " + ", ".join(
    f"{_ratio(_M[a - 1], _M[b - 1])} AS rate_m{a}_over_m{b}" for a, b in _PAIRS
) + " FROM rollup_history"

FUNNEL_REPORT_SQL = f"""
SELECT season_label, premiere_date, season_number, cohort_days_since_premiere, platform_group, plan_tier,
  threshold_episode_n, episode_number, cnt_users_any_ep_time_threshold AS starters,
  cnt_users_ge_threshold_eps_time AS survivors,
  {_ratio('cnt_users_ge_threshold_eps_time', 'cnt_users_any_ep_time_threshold')} AS survivorship_rate,
  {_ratio('cnt_users_episode_pct_threshold', 'cnt_users_any_ep_time_threshold')} AS episodic_completion_rate
FROM rollup_history
ORDER BY premiere_date DESC NULLS LAST, season_label ASC NULLS LAST, season_number ASC NULLS LAST,
  cohort_days_since_premiere ASC NULLS LAST, platform_group ASC NULLS LAST, plan_tier ASC NULLS LAST,
  threshold_episode_n ASC NULLS LAST"""

SURVIVORSHIP_CURVE_SQL = f"""
WITH latest AS (
  SELECT season_label, premiere_date, season_number, MAX(cohort_days_since_premiere) AS d
  FROM rollup_history GROUP BY ALL
), s AS (
  SELECT r.season_label, r.premiere_date, r.season_number, r.cohort_days_since_premiere, r.threshold_episode_n,
    CAST(SUM(cnt_users_any_ep_time_threshold) AS BIGINT) AS starters,
    CAST(SUM(cnt_users_ge_threshold_eps_time) AS BIGINT) AS survivors,
    CAST(SUM(cnt_users_episode_pct_threshold) AS BIGINT) AS episode_finishers
  FROM rollup_history r JOIN latest l
    ON r.season_label IS NOT DISTINCT FROM l.season_label AND r.premiere_date IS NOT DISTINCT FROM l.premiere_date
   AND r.season_number IS NOT DISTINCT FROM l.season_number AND r.cohort_days_since_premiere = l.d
  GROUP BY ALL
)
SELECT *, {_ratio('survivors', 'starters')} AS survivorship_rate,
  {_ratio('episode_finishers', 'starters')} AS episodic_completion_rate FROM s"""

THRESHOLD_DROPOFF_SQL = f"""
WITH s AS (
  SELECT season_label, premiere_date, season_number, cohort_days_since_premiere, platform_group, plan_tier,
    threshold_episode_n, CAST(SUM(cnt_users_ge_threshold_eps_time) AS BIGINT) AS survivors
  FROM rollup_history GROUP BY ALL
)
SELECT a.season_label, a.premiere_date, a.season_number, a.cohort_days_since_premiere, a.platform_group,
  a.plan_tier, a.threshold_episode_n, b.survivors AS survivors_prev, a.survivors,
  {_ratio('a.survivors', 'b.survivors')} AS step_retention
FROM s a JOIN s b
  ON a.season_label IS NOT DISTINCT FROM b.season_label AND a.premiere_date IS NOT DISTINCT FROM b.premiere_date
 AND a.season_number IS NOT DISTINCT FROM b.season_number
 AND a.cohort_days_since_premiere IS NOT DISTINCT FROM b.cohort_days_since_premiere
 AND a.platform_group IS NOT DISTINCT FROM b.platform_group AND a.plan_tier IS NOT DISTINCT FROM b.plan_tier
 AND b.threshold_episode_n = a.threshold_episode_n - 1
WHERE a.threshold_episode_n >= 2"""

COMPLETION_BY_GENRE_MODEL_SQL = f"""
WITH latest AS (
  SELECT season_label, premiere_date, season_number, MAX(cohort_days_since_premiere) AS d
  FROM rollup_history GROUP BY ALL
), f AS (
  SELECT r.* FROM rollup_history r JOIN latest l
    ON r.season_label IS NOT DISTINCT FROM l.season_label AND r.premiere_date IS NOT DISTINCT FROM l.premiere_date
   AND r.season_number IS NOT DISTINCT FROM l.season_number AND r.cohort_days_since_premiere = l.d
  WHERE r.threshold_episode_n = r.episodes_total_adjusted
), g AS (
  SELECT genre, release_model, is_original_flag,
    CAST(COUNT(DISTINCT (season_label, premiere_date, season_number)) AS BIGINT) AS seasons,
    CAST(SUM(cnt_users_any_ep_time_threshold) AS BIGINT) AS starters,
    CAST(SUM(cnt_users_n_of_ge_n_eps_time) AS BIGINT) AS finishers
  FROM f GROUP BY ALL
)
SELECT *, {_ratio('finishers', 'starters')} AS finish_rate FROM g"""

_LAWS = [("m3_le_m2", 3, 2), ("m4_le_m3", 4, 3), ("m5_le_m3", 5, 3), ("m6_le_m5", 6, 5), ("m7_le_m4", 7, 4),
         ("m8_le_m7", 8, 7), ("m9_le_m1", 9, 1), ("m10_le_m1", 10, 1), ("m15_le_m1", 15, 1), ("m16_le_m1", 16, 1)]

ROLLUP_CONSISTENCY_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        f"SELECT season_label, premiere_date, season_number, cohort_days_since_premiere, platform_group, plan_tier, "
        f"threshold_episode_n, '{name}' AS law FROM rollup_history WHERE {_M[a - 1]} > {_M[b - 1]}"
        for name, a, b in _LAWS
    ]
    + [
        "SELECT season_label, premiere_date, season_number, cohort_days_since_premiere, platform_group, plan_tier, "
        "threshold_episode_n, 'available_le_adjusted' AS law FROM rollup_history "
        "WHERE episodes_total_available > episodes_total_adjusted"
    ]
)

ROLLUP_RETAINED_HISTORY_SQL = _RUN + """
SELECT h.* FROM rollup_history h, run WHERE h.premiere_date < run.cutoff"""

STALE_ROLLUP_PREMIERES_SQL = _RUN + """
SELECT h.season_label, h.premiere_date, CAST(COUNT(*) AS BIGINT) AS rows_published
FROM rollup_history h, run
WHERE h.premiere_date >= run.cutoff
  AND NOT EXISTS (SELECT 1 FROM viewing_facts v
                  WHERE v.season_display_title = h.season_label AND v.series_premiere_dt = h.premiere_date)
GROUP BY h.season_label, h.premiere_date"""

RESOLVE_RUN_PARAMETERS_SQL = """
SELECT r.run_id, r.run_date, r.lookback_days, r.min_threshold_mins, r.finish_pct_threshold, r.platform_filter,
  r.run_date - CAST(r.lookback_days AS INTEGER) AS cutoff_date,
  COALESCE((SELECT list_sort(list(DISTINCT season_display_title)) FROM title_rules
            WHERE rule = 'no_binge_cap' AND season_display_title IS NOT NULL), []) AS binge_cap_exempt_titles,
  COALESCE((SELECT list_sort(list(DISTINCT season_display_title)) FROM title_rules
            WHERE rule = 'use_air_date' AND season_display_title IS NOT NULL), []) AS air_date_titles
FROM refresh_runs r"""
