"""The completion definitions in plain Python, row by row, for small tables."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

from seasonflow.sources.tables import ROLLUP_COUNTS


def integer(text):
    text = (text or "").strip(" ")
    value = int(text) if re.fullmatch("[+-]?[0-9]+", text, re.ASCII) else None
    return value if value is not None and -(2**63) <= value < 2**63 else None


def usable(number):
    return number is not None and not math.isnan(number)


def engaged(row, p):
    return usable(row["episode_watch_minutes"]) and row["episode_watch_minutes"] >= p.min_threshold_mins


def finished(row, p):
    minutes, runtime = row["episode_watch_minutes"], row["episode_runtime_minutes"]
    if usable(runtime) and runtime > 0:
        return usable(minutes) and minutes / runtime >= p.finish_pct_threshold / 100
    return p.finish_pct_threshold == 75 and row["episode_watch_75pct_flag"] == 1


def watchable_from(row, p):
    """The date from which an episode counts as available."""
    premiere, aired, offered = row["series_premiere_dt"], row["episode_air_dt"], row["episode_available_dt"]
    if row["season_display_title"] in p.air_date_titles:
        return aired
    if row["release_model"] not in (None, "Weekly"):
        return premiere
    if aired and (offered is None or offered < premiere):
        return aired
    if aired is None:
        episode, dropped = integer(row["episode_number"]), integer(row["episodes_initial_drop"])
        weeks = None if None in (episode, dropped) else episode - dropped
        try:
            return None if weeks is None else premiere + dt.timedelta(weeks=weeks)
        except OverflowError:
            return None
    return offered


def season_length(row, p):
    planned, dropped, title = integer(row["episodes_intended_total"]), integer(row["episodes_initial_drop"]), row["season_display_title"]
    capped = row["release_model"] == "Binge" and None not in (planned, dropped, title)
    return dropped if capped and title not in p.binge_cap_exempt_titles else planned


def recent(rows, p):
    return [r for r in rows if r["series_premiere_dt"] and r["series_premiere_dt"] >= p.cutoff]


def _of(row, *names):
    return tuple(row[n] for n in names)


def positions(rows, p):
    """(title, series, season or '0', position) -> the episodes there as (text, title) pairs."""
    viewers = defaultdict(lambda: defaultdict(set))
    for r in rows:
        if r["platform_group"] == p.platform_filter:
            season = _of(r, "season_display_title", "series_display_title", "season_number")
            viewers[season][r["episode_number"], r["episode_display_title"]].add(r["user_id"])
    found = defaultdict(list)
    for (title, series, number), seen in viewers.items():
        rank = lambda text: (integer(text) is not None, integer(text) or 0)
        order = sorted({rank(text) for text, _ in seen})
        for text in {text for text, _ in seen}:
            names = [(-len(users), name is None, name or "", name) for (t, name), users in seen.items() if t == text]
            found[title, series, number or "0", 1 + order.index(rank(text))].append((text, min(names)[-1]))
    return found


VARIANT = ("season_display_title", "series_display_title", "season_number", "genre", "release_model", "is_original")
VARIANT += ("episodes_initial_drop", "episodes_intended_total", "days_since_premiere", "cohort_week")


def windows(rows, p):
    """What a season offers by a window's end: (capped, raw, length, first, last, second-highest available)."""
    groups = defaultdict(list)
    for r in rows:
        groups[_of(r, *VARIANT[:3], *VARIANT[4:5], *VARIANT[6:])].append(r)
    offers = {}
    for key, members in groups.items():
        out = [r for r in members if (day := watchable_from(r, p)) and r["cohort_window_end_dt"] >= day]
        raw = len({r["episode_number"] for r in out} - {None})
        seen = sorted({integer(r["episode_number"]) for r in members} - {None})
        there = sorted({integer(r["episode_number"]) for r in out} - {None})
        length = season_length(members[0], p)
        capped = None if length is None else min(raw, length)
        offers[key] = (capped, raw, length, *((seen[0], seen[-1]) if seen else (None, None)), there[-2] if len(there) > 1 else None)
    return offers


def thresholds(rows, p):
    """Counter of (variant without week, offer, x, episode text, episode title)."""
    by_season, found = defaultdict(set), set()
    for key, offer in windows(rows, p).items():
        by_season[key[:3] + key[6:7]].add(offer)
    for r in rows:
        planned, variant = r["episodes_intended_total"], _of(r, *VARIANT)
        if (integer(planned) or 0) > 1 and None not in variant[:3] + variant[8:9]:
            for offer in by_season[variant[:3] + variant[8:9]]:
                found |= {(variant, offer, x) for x in range(1, (offer[2] or 0) + 1)}
        elif planned is not None and (not planned.strip() or integer(planned) == 0):
            found.add((variant, (0, 0, 0, 1, 0, 0), 1))
    labels, labelled = positions(rows, p), Counter()
    for variant, offer, x in found:
        for text, name in labels.get((*variant[:2], variant[2] or "0", x), [(None, None)]):
            labelled[variant[:9], offer, x, text, name] += 1
    return labelled


def flags(spine_row, times, watched, p):
    """The twelve completion flags of one viewer's rows in one window, in the order of their columns."""
    _, (capped, _, length, first, last, second), x, text, _ = spine_row
    started = [integer(r["episode_number"]) for r in watched if engaged(r, p)]
    done = {integer(r["episode_number"]) for r in watched if finished(r, p)} - {None}
    count = times * len(started)
    early = times * sum(first is not None and e is not None and e <= first + x - 1 for e in started)
    end = None if None in (first, length) else first + length - 1
    return (
        integer(text) in done,
        count >= 1,
        count >= x,
        first is not None and early == x,
        length is not None and count >= length - 1,
        capped is not None and count >= capped - 1,
        count == length,
        count == capped,
        end is not None and end - 1 in done,
        second in done,
        end is not None and end in done,
        last in done,
    )


#: The flags that a viewer needs to be in each of the sixteen counts.
NEEDED = [(0,), (1,), (2,), (3,), (2, 4), (2, 6), (3, 4), (3, 6), (8, 0), (10, 0), (2, 5), (2, 7), (3, 5), (3, 7), (9, 0), (11, 0)]


def viewers(rows):
    """Season and window -> the viewers there -> their rows."""
    found = defaultdict(lambda: defaultdict(list))
    for r in rows:
        place = (r["season_display_title"], r["series_display_title"], r["season_number"] or "0", r["days_since_premiere"])
        who = _of(r, "series_premiere_dt", "cohort_week", "platform_group", "plan_tier", "cohort_window_end_dt", "user_id")
        found[place][who].append(r)
    return found


def completion_rollup(rows, p):
    """Rows of the published rollup as dicts."""
    rows = recent(rows, p)
    audience, counts, ends = viewers(rows), defaultdict(Counter), {}
    for spine_row, times in thresholds(rows, p).items():
        variant = spine_row[0]
        place = (*variant[:2], variant[2] or "0", variant[8])
        if None in place:
            continue
        for who, watched in audience[place].items():
            key = (spine_row, who[:4])
            met = flags(spine_row, times, watched, p)
            counts[key].update({name: int(all(met[i] for i in need)) for name, need in zip(ROLLUP_COUNTS, NEEDED, strict=True)})
            ends[key] = max(ends.get(key, who[4]), who[4])
    result = []
    for (spine_row, (premiere, week, platform, tier)), counted in counts.items():
        (title, series, number, genre, model, original, dropped, planned, days), offer, x, text, name = spine_row
        capped, raw, length, first, last, second = offer
        result.append(
            {
                "season_label": title, "premiere_date": premiere, "series_name": series, "season_number": number or "0",
                "genre": genre, "release_model": model, "is_original_flag": original,
                "episodes_released_at_launch": dropped, "episodes_total_intended": planned,
                "episodes_total_adjusted": length, "episodes_total_available": capped, "episodes_available_raw": raw,
                "cohort_days_since_premiere": days, "cohort_week_number": week, "platform_group": platform,
                "plan_tier": tier, "threshold_episode_n": x, "episode_number": text,
                "batch_first_episode_number": first, "batch_final_episode_number": last,
                "batch_penultimate_episode_number": second, "episode_title": name,
                "cohort_window_end_date": ends[spine_row, (premiere, week, platform, tier)],
            }
            | {c: counted[c] for c in ROLLUP_COUNTS}
        )
    return result
