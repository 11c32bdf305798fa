"""Which seasons and platforms reach which viewers: bundles, paths and stored audience summaries."""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonflow.functions.expressions import engaged
from seasonflow.params import RunParams
from seasonflow.sources.scratch import materialise


def _watched(facts: DataFrame, p: RunParams) -> DataFrame:
    return facts.filter(F.col("season_display_title").isNotNull() & engaged(p.min_threshold_mins))


# ---------------------------------------------------------------- bundles

#: A bundle is complete once it reaches so many percent of all viewers.
BUNDLE_PERCENT = 90


#: So many of the best seasons are compared at a time, if the sets of seasons that they share are not more than this.
CANDIDATES, SHARED_SETS = 1024, 200_000


def _next_picks(best: list[tuple[str, int]], shared: list[tuple[list[str], int]], other: tuple[str, int] | None) -> list[tuple[str, int]]:
    """The next picks with their new viewers, as far as they are certain.

    ``best`` holds seasons with their new viewers, ``shared`` the viewers of several
    of them. The best of all ``other`` seasons can only lose viewers, so a pick that
    is ahead of it is ahead of them all.
    """
    fresh, sets_of = dict(best), defaultdict(list)
    for members, viewers in shared:
        one = [viewers, members]
        for title in members:
            sets_of[title].append(one)
    queue, picks = [(-n, title) for title, n in best], []
    heapq.heapify(queue)
    while queue:
        n, title = heapq.heappop(queue)
        if -n != fresh[title]:  # it lost viewers since it was queued
            heapq.heappush(queue, (-fresh[title], title))
            continue
        if other and (n, title) > (-other[1], other[0]):
            break
        picks.append((title, -n))
        for one in sets_of[title]:
            for member in one[1]:
                fresh[member] -= one[0]
            one[0] = 0
    return picks


def smallest_season_bundle(facts: DataFrame, p: RunParams, percent: int = BUNDLE_PERCENT) -> DataFrame:
    """Seasons picked one after another, each for the most viewers not reached yet, until ``percent`` % are reached.

    Viewers are first reduced to how many of them watched exactly the same set
    of seasons. Each round counts the new viewers of every season over these sets
    and takes as many picks as the best seasons and the viewers they share decide.
    Only these bounded tables come back, so nothing here grows with the viewers.
    """
    spark = facts.sparkSession
    viewers = _watched(facts, p).groupBy("user_id").agg(F.sort_array(F.collect_set("season_display_title")).alias("titles"))
    sets = materialise(viewers.groupBy("titles").agg(F.count("user_id").alias("viewers")), "sets-of-seasons")
    everyone = sets.agg(F.sum("viewers")).first()[0] or 0
    picks, reached, open_sets, width = [], 0, sets, CANDIDATES
    while 100 * reached < percent * everyone:
        fresh = open_sets.select(F.explode("titles").alias("title"), "viewers").groupBy("title").agg(F.sum("viewers").alias("n"))
        best = [(r.title, r.n) for r in fresh.orderBy(F.desc("n"), "title").limit(width + 1).collect()]
        while True:
            among = [title for title, _ in best[:width]]
            members = F.filter("titles", lambda title: title.isin(among))
            shared = open_sets.select(members.alias("members"), "viewers").filter(F.size("members") > 1)
            shared = shared.groupBy("members").agg(F.sum("viewers").alias("n")).limit(SHARED_SETS + 1).collect()
            if len(shared) <= SHARED_SETS or width == 1:
                break
            width //= 2
        found = _next_picks(best[:width], [(r.members, r.n) for r in shared], best[width] if len(best) > width else None)
        for title, n in found:
            if 100 * reached < percent * everyone:
                reached += n
                picks.append((len(picks) + 1, title, n, reached))
        if 100 * reached < percent * everyone:
            seen = [title for title, _ in found]
            open_sets = materialise(open_sets.filter(~F.exists("titles", lambda title: title.isin(seen))), "open-sets")
    chosen = spark.createDataFrame(picks, "pick long, season_display_title string, new_viewers long, reached_viewers long")
    audiences = sets.select(F.explode("titles").alias("season_display_title"), "viewers")
    audiences = audiences.groupBy("season_display_title").agg(F.sum("viewers").alias("audience"))
    return chosen.join(audiences, "season_display_title").select(
        "pick",
        "season_display_title",
        "audience",
        "new_viewers",
        "reached_viewers",
        (F.col("reached_viewers") / everyone).alias("reached_share"),
    )


# ---------------------------------------------------------------- paths

#: Paths that fewer viewers took are left out.
PATH_VIEWERS = 25


def season_paths(facts: DataFrame, p: RunParams, least: int = PATH_VIEWERS) -> DataFrame:
    """The orders in which at least ``least`` viewers took up seasons, and how many go on to each path's last one.

    A viewer takes up a season on the last day of the first window in which they
    engaged with it. Paths grow by one season at a time. A path can only be
    common if it is so without its first and without its last season, so all
    others are dropped before they grow, and a long history costs no more than
    the common paths in it.
    """
    first = F.min("cohort_window_end_dt").alias("on")
    taken = _watched(facts, p).groupBy("user_id", F.col("season_display_title").alias("title")).agg(first).dropna()
    taken = materialise(taken, "seasons-taken-up")
    paths = taken.groupBy(F.array("title").alias("path")).agg(F.count(F.lit(1)).alias("viewers"))
    paths = materialise(paths.filter(F.col("viewers") >= least), "season-paths")
    single = taken.select("user_id", F.array("title").alias("path"), "on")
    held = steps = materialise(single.join(paths, "path", "left_semi"), "viewers-on-paths")
    steps = steps.select("user_id", F.col("path")[0].alias("title"), F.col("on").alias("next_on"))
    found = []
    while not paths.isEmpty():
        grown = held.join(steps, "user_id").filter("next_on > on")
        grown = grown.select("user_id", F.concat("path", F.array("title")).alias("path"), F.col("next_on").alias("on"))
        rest = F.slice("path", 2, F.size("path") - 1)
        likely = grown.withColumn("rest", rest).join(paths.select(F.col("path").alias("rest")), "rest", "left_semi").drop("rest")
        counted = likely.groupBy("path").agg(F.count(F.lit(1)).alias("viewers")).filter(F.col("viewers") >= least)
        before = paths.select(F.col("path").alias("start"), F.col("viewers").alias("started"))
        shares = counted.withColumn("start", F.slice("path", 1, F.size("path") - 1)).join(before, "start")
        paths = shares.select("path", "viewers", (F.col("viewers") / F.col("started")).alias("continued_share"))
        paths = materialise(paths, "season-paths")
        held = materialise(likely.join(paths.select("path"), "path", "left_semi"), "viewers-on-paths")
        found.append(paths)
    if not found:
        return facts.sparkSession.createDataFrame([], "path array<string>, viewers long, continued_share double")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


# ---------------------------------------------------------------- stored summaries

#: A summary keeps up to 2**14 hashes: exact below that, and within 0.8 % of the whole audience (one deviation) above.
SUMMARY_BITS = 14
AUDIENCE_SUMMARY = "season_display_title string, platform_group string, landed_on date, viewers binary"


def audience_summaries(facts: DataFrame, p: RunParams) -> DataFrame:
    """A mergeable summary of the viewers of each season, platform and landing date, a few bytes for each viewer at most."""
    return (
        _watched(facts, p)
        .groupBy("season_display_title", "platform_group", F.to_date("loaded_at").alias("landed_on"))
        .agg(F.theta_sketch_agg("user_id", SUMMARY_BITS).alias("viewers"))
    )


def platform_reach(summaries: DataFrame) -> DataFrame:
    """Estimated viewers of each season and platform: all, on this platform, and those whom no other platform reaches."""
    platform = summaries.groupBy("season_display_title", "platform_group").agg(
        F.theta_union_agg("viewers", SUMMARY_BITS).alias("here")
    )
    one = F.struct("platform_group", "here")
    # A season has few platforms, so their summaries fit in one row.
    seasons = platform.groupBy("season_display_title").agg(F.collect_list(one).alias("platforms"))
    empty = F.theta_difference("here", "here")
    union = lambda held, more: F.theta_union(held, more.here, F.lit(SUMMARY_BITS))
    others = F.filter("platforms", lambda x: ~x.platform_group.eqNullSafe(F.col("platform_group")))
    reach = (
        seasons.select("season_display_title", "platforms", F.inline("platforms"))
        .withColumn("elsewhere", F.aggregate(others, empty, union))
        .withColumn("all", F.theta_union("here", "elsewhere", SUMMARY_BITS))
    )
    viewers = F.theta_sketch_estimate("here")
    only = F.theta_sketch_estimate(F.theta_difference("here", "elsewhere"))
    return reach.select(
        "season_display_title",
        "platform_group",
        F.theta_sketch_estimate("all").alias("season_viewers"),
        viewers.alias("platform_viewers"),
        F.greatest(viewers - only, F.lit(0)).alias("also_elsewhere"),
        only.alias("only_here"),
    )
