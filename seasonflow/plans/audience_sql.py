"""Reference SQL (DuckDB dialect) for the audience jobs, used as test oracles."""

from __future__ import annotations

from seasonflow.plans.sql_parts import integer

_ENG = "COALESCE(episode_watch_minutes >= 2 AND NOT isnan(episode_watch_minutes), false)"
_FIN = (
    "(CASE WHEN episode_runtime_minutes > 0 AND NOT isnan(episode_runtime_minutes) "
    "THEN COALESCE(episode_watch_minutes / episode_runtime_minutes >= 0.75::DOUBLE "
    "AND NOT isnan(episode_watch_minutes), false) ELSE COALESCE(episode_watch_75pct_flag = 1, false) END)"
)
_W = "season_display_title IS NOT NULL AND series_premiere_dt IS NOT NULL AND days_since_premiere IS NOT NULL"

_STARTERS = f"""
starters AS (
  SELECT season_display_title, series_premiere_dt, days_since_premiere,
         CAST(COUNT(DISTINCT CASE WHEN {_ENG} THEN user_id END) AS BIGINT) AS starters
  FROM viewing_facts WHERE {_W} GROUP BY ALL
),
latest AS (
  SELECT season_display_title, series_premiere_dt, MAX(days_since_premiere) AS days_since_premiere
  FROM viewing_facts WHERE {_W} GROUP BY ALL
)"""

WINDOW_OVER_WINDOW_STARTERS_SQL = f"""
WITH {_STARTERS}
SELECT *, starters - lag(starters) OVER (PARTITION BY season_display_title, series_premiere_dt
                                         ORDER BY days_since_premiere) AS new_starters
FROM starters"""

SEASON_LEADERBOARD_SQL = f"""
WITH {_STARTERS},
top AS (SELECT s.* FROM starters s JOIN latest l USING (season_display_title, series_premiere_dt, days_since_premiere))
SELECT CAST(row_number() OVER (ORDER BY starters DESC, season_display_title, series_premiere_dt) AS BIGINT)
         AS leaderboard_rank, season_display_title, series_premiere_dt, days_since_premiere, starters
FROM top ORDER BY leaderboard_rank LIMIT 10"""

SEGMENT_SHARE_SQL = f"""
WITH latest AS (
  SELECT season_display_title, series_premiere_dt, MAX(days_since_premiere) AS days_since_premiere
  FROM viewing_facts WHERE {_W} GROUP BY ALL
), r AS (
  SELECT v.* FROM viewing_facts v JOIN latest l USING (season_display_title, series_premiere_dt, days_since_premiere)
  WHERE {_ENG}
), seg AS (
  SELECT season_display_title, series_premiere_dt, platform_group, plan_tier, days_since_premiere,
         CAST(COUNT(DISTINCT user_id) AS BIGINT) AS starters FROM r GROUP BY ALL
), tot AS (
  SELECT season_display_title, series_premiere_dt, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS season_starters
  FROM r GROUP BY ALL
)
SELECT seg.*, tot.season_starters, CAST(seg.starters AS DOUBLE) / tot.season_starters AS share
FROM seg JOIN tot USING (season_display_title, series_premiere_dt)"""

CROSS_SEGMENT_STARTERS_SQL = f"""
WITH seg AS (
  SELECT season_display_title, series_premiere_dt, days_since_premiere, platform_group, plan_tier,
         COUNT(DISTINCT CASE WHEN {_ENG} THEN user_id END) AS n
  FROM viewing_facts WHERE {_W} GROUP BY ALL
), d AS (
  SELECT season_display_title, series_premiere_dt, days_since_premiere,
         COUNT(DISTINCT CASE WHEN {_ENG} THEN user_id END) AS distinct_starters
  FROM viewing_facts WHERE {_W} GROUP BY ALL
)
SELECT d.season_display_title, d.series_premiere_dt, d.days_since_premiere,
       CAST(d.distinct_starters AS BIGINT) AS distinct_starters, CAST(SUM(seg.n) AS BIGINT) AS segment_starter_sum
FROM d JOIN seg USING (season_display_title, series_premiere_dt, days_since_premiere)
GROUP BY d.season_display_title, d.series_premiere_dt, d.days_since_premiere, d.distinct_starters"""

PER_EPISODE_ENGAGEMENT_SQL = f"""
WITH r AS (SELECT * FROM viewing_facts WHERE season_display_title IS NOT NULL AND days_since_premiere IS NOT NULL),
seg AS (
  SELECT season_display_title, episode_number, days_since_premiere, user_id, platform_group, plan_tier,
         MAX(CASE WHEN NOT isnan(episode_watch_minutes) AND NOT isinf(episode_watch_minutes)
                  THEN greatest(episode_watch_minutes, 0.0) END) AS m
  FROM r GROUP BY ALL
), mins AS (
  SELECT season_display_title, episode_number, days_since_premiere, SUM(m) AS minutes_watched FROM seg GROUP BY ALL
), cnt AS (
  SELECT season_display_title, episode_number, days_since_premiere,
         CAST(COUNT(DISTINCT user_id) AS BIGINT) AS viewers,
         CAST(COUNT(DISTINCT CASE WHEN {_ENG} THEN user_id END) AS BIGINT) AS engaged_viewers,
         CAST(COUNT(DISTINCT CASE WHEN {_FIN} THEN user_id END) AS BIGINT) AS finished_viewers
  FROM r GROUP BY ALL
)
SELECT cnt.*, mins.minutes_watched FROM cnt JOIN mins
  ON cnt.season_display_title = mins.season_display_title
 AND cnt.episode_number IS NOT DISTINCT FROM mins.episode_number
 AND cnt.days_since_premiere = mins.days_since_premiere"""


def _survival_sql(k_expr: str) -> str:
    return f"""
WITH run AS (
  SELECT run_date - CAST(lookback_days AS INTEGER) AS cutoff FROM refresh_runs WHERE "trigger" = 'scheduled'
  ORDER BY run_date DESC, requested_at DESC, run_id DESC LIMIT 1
), exempt AS (SELECT DISTINCT season_display_title AS t FROM title_rules WHERE rule = 'no_binge_cap'),
r AS (
  SELECT v.*, {integer('v.episodes_intended_total')} AS i, {integer('v.episodes_initial_drop')} AS d,
         {integer('v.episode_number')} AS ep_i
  FROM viewing_facts v, run
  WHERE v.series_premiere_dt >= run.cutoff AND v.season_display_title IS NOT NULL
    AND v.series_display_title IS NOT NULL AND v.season_number IS NOT NULL AND v.days_since_premiere IS NOT NULL
), r2 AS (
  SELECT *, CASE WHEN release_model = 'Binge' AND d IS NOT NULL AND d <> i
                      AND season_display_title NOT IN (SELECT t FROM exempt) THEN d ELSE i END AS n
  FROM r WHERE i > 1
), g AS (
  SELECT season_display_title, series_display_title, season_number, series_premiere_dt, days_since_premiere,
         platform_group, plan_tier, MAX(n) AS n
  FROM r2 GROUP BY ALL
), k AS (
  SELECT season_display_title, series_display_title, season_number, series_premiere_dt, days_since_premiere,
         platform_group, plan_tier, user_id, {k_expr} AS k
  FROM r2 GROUP BY ALL
), x AS (
  SELECT g.*, CAST(s.x AS BIGINT) AS threshold_x FROM g CROSS JOIN LATERAL (SELECT unnest(generate_series(1, g.n)) AS x) s
)
SELECT x.season_display_title, x.series_display_title, x.season_number, x.series_premiere_dt,
       x.days_since_premiere, x.platform_group, x.plan_tier, x.threshold_x,
       CAST(COUNT(DISTINCT CASE WHEN k.k >= 1 THEN k.user_id END) AS BIGINT) AS starters,
       CAST(COUNT(DISTINCT CASE WHEN k.k >= x.threshold_x THEN k.user_id END) AS BIGINT) AS reached_x
FROM x JOIN k
  ON x.season_display_title = k.season_display_title AND x.series_display_title = k.series_display_title
 AND x.season_number = k.season_number AND x.series_premiere_dt = k.series_premiere_dt
 AND x.days_since_premiere = k.days_since_premiere
 AND x.platform_group IS NOT DISTINCT FROM k.platform_group AND x.plan_tier IS NOT DISTINCT FROM k.plan_tier
GROUP BY ALL"""


SURVIVORSHIP_COUNTS_SQL = _survival_sql(f"SUM(CASE WHEN {_ENG} THEN 1 ELSE 0 END)")
DISTINCT_EPISODE_SURVIVORSHIP_SQL = _survival_sql(f"COUNT(DISTINCT CASE WHEN {_ENG} THEN ep_i END)")

FINISHERS_BY_WINDOW_SQL = f"""
WITH r AS (
  SELECT *, {integer('episodes_intended_total')} AS i, {integer('episode_number')} AS ep_i
  FROM viewing_facts WHERE {_W}
), r2 AS (SELECT * FROM r WHERE i > 1),
si AS (SELECT season_display_title, series_premiere_dt, MAX(i) AS i FROM r2 GROUP BY ALL),
u AS (
  SELECT r2.season_display_title, r2.series_premiere_dt, r2.days_since_premiere, r2.user_id,
         COUNT(DISTINCT CASE WHEN {_ENG.replace('episode_watch_minutes', 'r2.episode_watch_minutes')}
                             THEN r2.ep_i END) >= MAX(si.i) AS done
  FROM r2 JOIN si USING (season_display_title, series_premiere_dt) GROUP BY ALL
), firsts AS (
  SELECT season_display_title, series_premiere_dt, user_id, MIN(days_since_premiere) AS d FROM u WHERE done GROUP BY ALL
)
SELECT u.season_display_title, u.series_premiere_dt, u.days_since_premiere,
       CAST(COUNT_IF(u.done) AS BIGINT) AS finishers,
       CAST(COUNT_IF(u.done AND f.d = u.days_since_premiere) AS BIGINT) AS new_finishers
FROM u LEFT JOIN firsts f USING (season_display_title, series_premiere_dt, user_id)
GROUP BY ALL"""

VIEWER_SEASON_PROGRESS_SQL = f"""
WITH r AS (
  SELECT *, {integer('episodes_intended_total')} AS i, {integer('episode_number')} AS ep_i FROM viewing_facts WHERE {_W}
), si AS (SELECT season_display_title, series_premiere_dt, MAX(i) AS i, MAX(days_since_premiere) AS d FROM r GROUP BY ALL)
SELECT r.season_display_title, r.series_premiere_dt, r.user_id,
  CAST(COUNT(DISTINCT CASE WHEN {_ENG.replace('episode_watch_minutes', 'r.episode_watch_minutes')} THEN r.ep_i END) AS BIGINT)
    AS engaged_episodes,
  CAST(COUNT(DISTINCT CASE WHEN {_FIN.replace('episode_', 'r.episode_')} THEN r.ep_i END) AS BIGINT) AS finished_episodes,
  COUNT(DISTINCT CASE WHEN {_ENG.replace('episode_watch_minutes', 'r.episode_watch_minutes')} THEN r.ep_i END) >= MAX(si.i)
    AS completed
FROM r JOIN si ON r.season_display_title = si.season_display_title AND r.series_premiere_dt = si.series_premiere_dt
 AND r.days_since_premiere = si.d
GROUP BY r.season_display_title, r.series_premiere_dt, r.user_id"""

NEXT_SEASON_RETENTION_SQL = f"""
WITH r AS (
  SELECT *, {integer('season_number')} AS s FROM viewing_facts WHERE series_display_title IS NOT NULL
), r2 AS (SELECT * FROM r WHERE s IS NOT NULL),
present AS (SELECT DISTINCT series_display_title, s FROM r2),
e AS (SELECT DISTINCT series_display_title, s, user_id FROM r2 WHERE {_ENG}),
c AS (
  SELECT p.series_display_title, p.s AS season_number, p.s + 1 AS next_season_number,
    CAST((SELECT COUNT(*) FROM e WHERE e.series_display_title = p.series_display_title AND e.s = p.s) AS BIGINT)
      AS viewers,
    CAST((SELECT COUNT(*) FROM e JOIN e e2 ON e.series_display_title = e2.series_display_title AND e2.s = e.s + 1
          AND e.user_id = e2.user_id WHERE e.series_display_title = p.series_display_title AND e.s = p.s) AS BIGINT)
      AS returned
  FROM present p JOIN present q ON p.series_display_title = q.series_display_title AND q.s = p.s + 1
)
SELECT *, CAST(returned AS DOUBLE) / NULLIF(viewers, 0) AS retention_rate FROM c"""

VIEWER_SEASON_COUNTS_SQL = f"""
WITH u AS (
  SELECT user_id, COUNT(DISTINCT season_display_title) AS n FROM viewing_facts
  WHERE season_display_title IS NOT NULL AND {_ENG} GROUP BY user_id
)
SELECT CAST(n AS BIGINT) AS seasons_started, CAST(COUNT(*) AS BIGINT) AS users FROM u GROUP BY n"""

WATCH_DEPTH_HISTOGRAM_SQL = """
WITH r AS (
  SELECT * FROM viewing_facts
  WHERE season_display_title IS NOT NULL AND NOT isnan(episode_watch_minutes) AND NOT isinf(episode_watch_minutes)
    AND episode_watch_minutes >= 0 AND episode_runtime_minutes > 0 AND NOT isnan(episode_runtime_minutes)
    AND NOT isinf(episode_runtime_minutes)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY season_display_title, episode_number, user_id, platform_group, plan_tier
                               ORDER BY days_since_premiere DESC NULLS LAST, episode_watch_minutes DESC,
                                        episode_runtime_minutes DESC) AS rn
  FROM r
)
SELECT season_display_title, CAST(least(floor(10.0 * episode_watch_minutes / episode_runtime_minutes), 10) AS BIGINT)
  AS bucket, CAST(COUNT(*) AS BIGINT) AS views
FROM ranked WHERE rn = 1 GROUP BY ALL"""

_ENGAGED_TITLES = f"""
ev AS (SELECT DISTINCT season_display_title, user_id FROM viewing_facts
       WHERE season_display_title IS NOT NULL AND {_ENG}),
pairs AS (
  SELECT a.season_display_title AS season_a, b.season_display_title AS season_b,
         CAST(COUNT(*) AS BIGINT) AS shared_users
  FROM ev a JOIN ev b ON a.user_id = b.user_id AND a.season_display_title < b.season_display_title
  GROUP BY ALL
),
n AS (SELECT season_display_title, CAST(COUNT(*) AS BIGINT) AS n FROM ev GROUP BY ALL)"""

SEASON_CO_VIEWING_SQL = f"""
WITH {_ENGAGED_TITLES}
SELECT p.season_a, p.season_b, p.shared_users, na.n AS users_a, nb.n AS users_b,
       CAST(p.shared_users AS DOUBLE) / (na.n + nb.n - p.shared_users) AS jaccard
FROM pairs p JOIN n na ON na.season_display_title = p.season_a JOIN n nb ON nb.season_display_title = p.season_b"""

AUDIENCE_OVERLAP_COMPONENTS_SQL = f"""
WITH RECURSIVE {_ENGAGED_TITLES},
e AS (
  SELECT season_a AS src, season_b AS dst FROM pairs WHERE shared_users >= 25
  UNION ALL SELECT season_b, season_a FROM pairs WHERE shared_users >= 25
),
reach(node, r) AS (
  SELECT season_display_title, season_display_title FROM n
  UNION
  SELECT reach.node, e.dst FROM reach JOIN e ON reach.r = e.src
),
comp AS (SELECT node, MIN(r) AS component FROM reach GROUP BY node)
SELECT node AS season_display_title, component,
       CAST(COUNT(*) OVER (PARTITION BY component) AS BIGINT) AS component_size
FROM comp"""

EPISODE_DROPOFF_POINTS_SQL = f"""
WITH latest AS (
  SELECT season_display_title, series_premiere_dt, MAX(days_since_premiere) AS d FROM viewing_facts WHERE {_W} GROUP BY ALL
), u AS (
  SELECT v.season_display_title, v.series_premiere_dt, v.user_id,
         MAX(CASE WHEN {_ENG.replace('episode_watch_minutes', 'v.episode_watch_minutes')}
                  THEN {integer('v.episode_number')} END) AS last_episode
  FROM viewing_facts v JOIN latest l ON v.season_display_title = l.season_display_title
   AND v.series_premiere_dt = l.series_premiere_dt AND v.days_since_premiere = l.d
  GROUP BY ALL
), c AS (
  SELECT season_display_title, series_premiere_dt, last_episode, CAST(COUNT(*) AS BIGINT) AS viewers
  FROM u WHERE last_episode IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(viewers AS DOUBLE) / SUM(viewers) OVER (PARTITION BY season_display_title, series_premiere_dt) AS share
FROM c"""

BINGE_VELOCITY_SQL = f"""
WITH u AS (
  SELECT season_display_title, series_premiere_dt, user_id,
         COUNT(DISTINCT CASE WHEN {_ENG} THEN {integer('episode_number')} END) AS n
  FROM viewing_facts WHERE {_W} AND release_model = 'Binge' AND days_since_premiere = 7 GROUP BY ALL
)
SELECT season_display_title, series_premiere_dt, CAST(n AS BIGINT) AS episodes_engaged, CAST(COUNT(*) AS BIGINT) AS viewers
FROM u WHERE n >= 1 GROUP BY ALL"""
