"""Pieces shared by the reference SQL (DuckDB dialect) of the jobs."""

from __future__ import annotations

FACT_COLUMNS = (
    "season_display_title, series_display_title, season_number, episode_number, episode_display_title, "
    "user_id, platform_group, plan_tier, genre, is_original, release_model, episodes_intended_total, "
    "episodes_initial_drop, series_premiere_dt, episode_air_dt, episode_available_dt, days_since_premiere, "
    "cohort_week, cohort_window_end_dt, episode_watch_minutes, episode_runtime_minutes, "
    "episode_watch_75pct_flag, loaded_at"
)


def integer(text: str) -> str:
    """An expression that reads text as an integer after trimming spaces, else NULL."""
    return f"(CASE WHEN regexp_full_match(trim({text}), '[+-]?[0-9]+') THEN TRY_CAST(trim({text}) AS BIGINT) END)"
