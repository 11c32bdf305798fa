"""Reference SQL (DuckDB dialect) for the jobs on seasons, used as test oracles."""

from __future__ import annotations

from seasonflow.plans.audience_sql import VIEWER_SEASON_PROGRESS_SQL
from seasonflow.plans.sql_parts import integer

_ENG = "COALESCE(episode_watch_minutes >= 2 AND NOT isnan(episode_watch_minutes), false)"
_W = "season_display_title IS NOT NULL AND series_premiere_dt IS NOT NULL AND days_since_premiere IS NOT NULL"
_SEASON = "season_display_title, series_premiere_dt"
_WINDOW = f"{_SEASON}, days_since_premiere"

WEEKLY_ACTIVE_VIEWERS_SQL = f"""
WITH windows AS (
  SELECT *, lag(days_since_premiere) OVER (PARTITION BY {_SEASON} ORDER BY days_since_premiere) AS previous
  FROM (SELECT DISTINCT {_WINDOW} FROM viewing_facts WHERE {_W})
),
best AS (
  SELECT {_WINDOW}, user_id, episode_number, platform_group, plan_tier, MAX(episode_watch_minutes) AS m
  FROM viewing_facts
  WHERE {_W} AND NOT isnan(episode_watch_minutes) AND episode_watch_minutes BETWEEN 0 AND 1440
    AND NOT COALESCE(episode_runtime_minutes > 0 AND episode_watch_minutes > 3 * episode_runtime_minutes, false)
  GROUP BY ALL
),
gains AS (
  SELECT *, greatest(0, m - COALESCE(MAX(m) OVER (
    PARTITION BY {_SEASON}, user_id, episode_number, platform_group, plan_tier ORDER BY days_since_premiere
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS gain
  FROM best
),
active AS (SELECT DISTINCT {_WINDOW}, user_id FROM gains WHERE gain > 0 AND m >= 2),
seen AS (
  SELECT w.*, a.user_id,
    EXISTS (SELECT 1 FROM active e WHERE e.season_display_title = w.season_display_title AND e.user_id = a.user_id
            AND e.series_premiere_dt = w.series_premiere_dt AND e.days_since_premiere < w.days_since_premiere) AS before,
    EXISTS (SELECT 1 FROM active e WHERE e.season_display_title = w.season_display_title AND e.user_id = a.user_id
            AND e.series_premiere_dt = w.series_premiere_dt AND e.days_since_premiere = w.previous) AS lately
  FROM windows w JOIN active a USING ({_WINDOW})
),
lapsed AS (
  SELECT w.{_SEASON.replace(", ", ", w.")}, w.days_since_premiere, COUNT(*) AS n
  FROM windows w JOIN active e ON e.season_display_title = w.season_display_title
    AND e.series_premiere_dt = w.series_premiere_dt AND e.days_since_premiere = w.previous
  WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.season_display_title = w.season_display_title
    AND a.series_premiere_dt = w.series_premiere_dt AND a.days_since_premiere = w.days_since_premiere
    AND a.user_id = e.user_id)
  GROUP BY ALL
),
counts AS (
  SELECT {_WINDOW}, COUNT(*) AS active_viewers, COUNT(*) FILTER (NOT before) AS new_viewers,
         COUNT(*) FILTER (lately) AS continuing_viewers, COUNT(*) FILTER (before AND NOT lately) AS resumed_viewers
  FROM seen GROUP BY ALL
),
minutes AS (SELECT {_WINDOW}, SUM(gain) AS minutes_added FROM gains GROUP BY ALL)
SELECT {_WINDOW}, COALESCE(active_viewers, 0) AS active_viewers, COALESCE(new_viewers, 0) AS new_viewers,
       COALESCE(continuing_viewers, 0) AS continuing_viewers, COALESCE(resumed_viewers, 0) AS resumed_viewers,
       COALESCE(n, 0) AS lapsed_viewers, COALESCE(minutes_added, 0.0::DOUBLE) AS minutes_added
FROM windows LEFT JOIN counts USING ({_WINDOW}) LEFT JOIN lapsed USING ({_WINDOW}) LEFT JOIN minutes USING ({_WINDOW})"""

COMPLETION_TIME_CURVE_SQL = f"""
WITH rows AS (
  SELECT *, {integer("episodes_intended_total")} AS planned, {integer("episode_number")} AS episode, {_ENG} AS eng
  FROM viewing_facts WHERE {_W} AND {integer("episodes_intended_total")} > 1
),
seasons AS (
  SELECT {_SEASON}, MAX(planned) AS planned, MAX(days_since_premiere) AS last_days, MIN(release_model) AS release_model
  FROM rows GROUP BY ALL
),
windows AS (
  SELECT {_WINDOW}, user_id, COUNT(DISTINCT episode) AS episodes FROM rows WHERE eng GROUP BY ALL
),
viewers AS (
  SELECT {_SEASON}, user_id, release_model, last_days, MIN(days_since_premiere) AS started,
         MIN(days_since_premiere) FILTER (episodes >= planned) AS ended
  FROM windows JOIN seasons USING ({_SEASON}) GROUP BY ALL
),
counts AS (
  SELECT release_model, COALESCE(ended, last_days) - started AS duration_days,
         COUNT(ended) AS finished, COUNT(*) - COUNT(ended) AS censored
  FROM viewers GROUP BY ALL
),
risk AS (
  SELECT *, CAST(SUM(finished + censored) OVER (PARTITION BY release_model ORDER BY duration_days DESC) AS BIGINT) AS at_risk
  FROM counts
)
SELECT release_model, duration_days, at_risk, finished, censored,
       1 - list_product(list(1 - finished / at_risk) OVER (PARTITION BY release_model ORDER BY duration_days)) AS finished_share
FROM risk"""

EXECUTIVE_AUDIENCE_SUMMARY_SQL = f"""
WITH progress AS ({VIEWER_SEASON_PROGRESS_SQL}),
starts AS (
  SELECT f.is_original, f.genre, f.platform_group, f.plan_tier, f.user_id,
         (f.season_display_title, f.series_premiere_dt, f.user_id) AS one,
         CASE WHEN p.completed THEN (f.season_display_title, f.series_premiere_dt, f.user_id) END AS done
  FROM viewing_facts f LEFT JOIN progress p USING ({_SEASON}, user_id)
  WHERE {_W} AND {_ENG} AND {integer("episodes_intended_total")} > 1
)
SELECT concat_ws(',', CASE WHEN grouping(is_original) = 0 THEN 'is_original' END,
                 CASE WHEN grouping(genre) = 0 THEN 'genre' END,
                 CASE WHEN grouping(platform_group) = 0 THEN 'platform_group' END,
                 CASE WHEN grouping(plan_tier) = 0 THEN 'plan_tier' END) AS grouped_by,
       is_original, genre, platform_group, plan_tier, COUNT(DISTINCT user_id) AS viewers,
       COUNT(DISTINCT one) AS starts, COUNT(DISTINCT done) AS completions,
       COUNT(DISTINCT done) / COUNT(DISTINCT one) AS completion_rate
FROM starts GROUP BY CUBE (is_original, genre, platform_group, plan_tier)"""

_RECENT = "series_premiere_dt >= DATE '2026-06-18'"
_AVAILABLE_FROM = f"""CASE
  WHEN season_display_title IN (SELECT season_display_title FROM title_rules WHERE rule = 'use_air_date') THEN episode_air_dt
  WHEN release_model <> 'Weekly' THEN series_premiere_dt
  WHEN (episode_available_dt IS NULL OR episode_available_dt < series_premiere_dt) AND episode_air_dt IS NOT NULL
    THEN episode_air_dt
  WHEN episode_air_dt IS NULL
    THEN series_premiere_dt + CAST(7 * (episode - {integer("episodes_initial_drop")}) AS INTEGER)
  ELSE episode_available_dt END"""

CAUGHT_UP_VIEWERS_SQL = f"""
WITH rows AS (
  SELECT *, {integer("episode_number")} AS episode FROM viewing_facts
  WHERE {_RECENT} AND {_W} AND {integer("episodes_intended_total")} > 1 AND {integer("episode_number")} IS NOT NULL
),
offered AS (SELECT DISTINCT {_WINDOW}, episode FROM rows WHERE cohort_window_end_dt >= {_AVAILABLE_FROM}),
sizes AS (SELECT {_WINDOW}, COUNT(*) AS available_episodes FROM offered GROUP BY ALL),
viewers AS (
  SELECT {_WINDOW}, user_id, COUNT(DISTINCT episode) AS seen FROM rows JOIN offered USING ({_WINDOW}, episode)
  WHERE {_ENG} GROUP BY ALL
)
SELECT {_WINDOW}, available_episodes, COUNT(user_id) AS starters,
       COUNT(*) FILTER (seen = available_episodes) AS caught_up,
       COUNT(*) FILTER (seen = available_episodes - 1) AS one_behind,
       COUNT(*) FILTER (seen = available_episodes) / NULLIF(COUNT(user_id), 0) AS caught_up_rate
FROM sizes LEFT JOIN viewers USING ({_WINDOW}) GROUP BY ALL"""

_NAMED = "season_display_title IS NOT NULL AND series_display_title IS NOT NULL"
_KEY = ["season_display_title", "series_display_title", "season_number"]
_METADATA = [
    "series_premiere_dt", "genre", "is_original", "release_model", "episodes_intended_total", "episodes_initial_drop",
]


def _settled(rows: str, keys: list[str], columns: list[str]) -> str:
    """One row per key of ``rows`` with each column's value by most viewers, the smallest of equals."""
    names = ", ".join(keys)
    joins = "".join(
        f"""
  LEFT JOIN (SELECT {names}, {c} FROM {rows} WHERE {c} IS NOT NULL GROUP BY {names}, {c}
             QUALIFY row_number() OVER (PARTITION BY {names} ORDER BY COUNT(DISTINCT user_id) DESC, {c}) = 1) v_{c}
    ON {" AND ".join(f"k.{k} IS NOT DISTINCT FROM v_{c}.{k}" for k in keys)}"""
        for c in columns
    )
    chosen = ", ".join([f"k.{k}" for k in keys] + [f"v_{c}.{c}" for c in columns])
    return f"SELECT {chosen} FROM (SELECT DISTINCT {names} FROM {rows}) k{joins}"


_EPISODE = ["episode_display_title", "episode_air_dt", "episode_available_dt", "episode_runtime_minutes"]

SEASON_CATALOG_SQL = f"""
WITH named AS (SELECT * FROM viewing_facts WHERE {_NAMED}),
numbered AS (
  SELECT * REPLACE ({integer("episode_number")} AS episode_number,
                    CASE WHEN episode_runtime_minutes > 0 AND NOT isnan(episode_runtime_minutes)
                         THEN episode_runtime_minutes END AS episode_runtime_minutes)
  FROM named WHERE {integer("episode_number")} IS NOT NULL
),
episodes AS ({_settled("numbered", [*_KEY, "episode_number"], _EPISODE)}),
lists AS (
  SELECT {", ".join(_KEY)}, list(struct_pack({", ".join(f"{c} := {c}" for c in ["episode_number", *_EPISODE])})
                                 ORDER BY episode_number) AS episodes
  FROM episodes GROUP BY ALL
),
seasons AS ({_settled("named", _KEY, _METADATA)})
SELECT s.*, COALESCE(l.episodes, []) AS episodes
FROM seasons s LEFT JOIN lists l ON {" AND ".join(f"s.{k} IS NOT DISTINCT FROM l.{k}" for k in _KEY)}"""

_BY_SEASON = f"PARTITION BY {', '.join(_KEY)} ORDER BY landed_on"

METADATA_HISTORY_SQL = f"""
WITH named AS (SELECT *, CAST(loaded_at AS DATE) AS landed_on FROM viewing_facts WHERE {_NAMED}),
days AS ({_settled("named", [*_KEY, "landed_on"], _METADATA)}),
filled AS (
  SELECT {", ".join(_KEY)}, landed_on,
         {", ".join(f"last_value({c} IGNORE NULLS) OVER ({_BY_SEASON}) AS {c}" for c in _METADATA)}
  FROM days
),
marked AS (
  SELECT *, CASE WHEN row_number() OVER ({_BY_SEASON}) = 1
                   OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER ({_BY_SEASON})" for c in _METADATA)}
                 THEN 1 ELSE 0 END AS changed
  FROM filled
),
numbered AS (SELECT *, CAST(SUM(changed) OVER ({_BY_SEASON}) AS BIGINT) AS version FROM marked),
counted AS (
  SELECT n.*, (SELECT COUNT(*) FROM named f WHERE f.landed_on = n.landed_on
               AND {" AND ".join(f"f.{k} IS NOT DISTINCT FROM n.{k}" for k in _KEY)}) AS fact_rows
  FROM numbered n
),
versions AS (
  SELECT {", ".join(_KEY)}, version, MIN(landed_on) AS valid_from, {", ".join(_METADATA)},
         CAST(SUM(fact_rows) AS BIGINT) AS fact_rows
  FROM counted GROUP BY ALL
)
SELECT {", ".join(_KEY)}, version, valid_from,
       lead(valid_from) OVER (PARTITION BY {", ".join(_KEY)} ORDER BY version) - 1 AS valid_to,
       {", ".join(_METADATA)}, fact_rows
FROM versions"""

# The summaries are exact as long as a season has fewer than 2**14 viewers.
AUDIENCE_SKETCHES_SQL = f"""
WITH viewers AS (
  SELECT DISTINCT season_display_title, platform_group, user_id FROM viewing_facts
  WHERE season_display_title IS NOT NULL AND {_ENG}
),
spread AS (
  SELECT *, COUNT(*) OVER (PARTITION BY season_display_title, user_id) AS platforms FROM viewers
),
totals AS (SELECT season_display_title, COUNT(DISTINCT user_id) AS season_viewers FROM viewers GROUP BY ALL)
SELECT season_display_title, platform_group, season_viewers, COUNT(*) AS platform_viewers,
       COUNT(*) FILTER (platforms > 1) AS also_elsewhere, COUNT(*) FILTER (platforms = 1) AS only_here
FROM spread JOIN totals USING (season_display_title) GROUP BY ALL"""

STARTERS_FORECAST_BACKTEST_SQL = f"""
WITH runs AS (
  SELECT DISTINCT run_id, requested_at FROM refresh_runs WHERE trigger = 'scheduled'
  UNION ALL SELECT NULL, TIMESTAMP '9999-01-01'
),
known AS (
  SELECT run_id, {_WINDOW}, COUNT(DISTINCT user_id) FILTER ({_ENG}) AS starters
  FROM viewing_facts JOIN runs ON loaded_at <= requested_at WHERE {_W} GROUP BY ALL
),
final AS (SELECT run_id, {_SEASON}, starters AS came FROM known WHERE days_since_premiere = 91),
growth AS (
  SELECT run_id, days_since_premiere, SUM(came) / NULLIF(SUM(starters), 0) AS factor
  FROM known JOIN final USING (run_id, {_SEASON}) GROUP BY ALL
),
latest AS (
  SELECT * FROM known WHERE run_id IS NOT NULL
  QUALIFY days_since_premiere = MAX(days_since_premiere) OVER (PARTITION BY run_id, {_SEASON})
)
SELECT l.run_id, l.season_display_title, l.series_premiere_dt, l.days_since_premiere // 7 AS weeks_observed,
       l.starters * g.factor AS starters_forecast, f.came AS starters_actual,
       l.starters * g.factor / NULLIF(f.came, 0) - 1 AS relative_error
FROM latest l
JOIN final f ON f.run_id IS NULL AND f.season_display_title = l.season_display_title
  AND f.series_premiere_dt = l.series_premiere_dt
LEFT JOIN growth g ON g.run_id = l.run_id AND g.days_since_premiere = l.days_since_premiere
WHERE l.days_since_premiere < 91
"""
