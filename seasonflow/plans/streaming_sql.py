"""Reference SQL (DuckDB) for the final results of the streaming queries."""

from seasonflow.plans.sql_parts import FACT_COLUMNS
from seasonflow.plans.quality_sql import QUARANTINE_VIEWING_FACTS_SQL

STREAMING_WINDOW_STARTERS_SQL = """
SELECT season_display_title, series_premiere_dt, days_since_premiere,
  CAST(COUNT(DISTINCT CASE WHEN episode_watch_minutes >= 2 AND NOT isnan(episode_watch_minutes) THEN user_id END)
       AS BIGINT) AS starters,
  CAST(COUNT(*) AS BIGINT) AS rows_seen
FROM viewing_facts
WHERE season_display_title IS NOT NULL AND series_premiere_dt IS NOT NULL AND days_since_premiere IS NOT NULL
GROUP BY ALL"""

STREAMING_QUARANTINE_SQL = QUARANTINE_VIEWING_FACTS_SQL

STREAMING_FACT_DEDUP_SQL = f"""
SELECT {FACT_COLUMNS.replace(', loaded_at', '')}, MIN(loaded_at) AS loaded_at FROM viewing_facts GROUP BY ALL"""

