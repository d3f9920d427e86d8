"""One organisation-wide row per listed team with the headline rates of all tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadmetrics.functions import pct
from squadmetrics.sources.schemas import BACKLOG_REVIEWS, DELIVERABLES, IMPROVEMENTS, MEETINGS


def _tagged(bundle: Mapping[str, DataFrame]) -> DataFrame:
    """One narrow row per activity row: team, table number and the counted parts."""
    zero = F.lit(0).cast("bigint")
    no = F.lit(False)
    specs = {
        IMPROVEMENTS: (0, F.coalesce(F.col("applied"), no), zero, zero),
        MEETINGS: (1, F.coalesce(F.col("attended"), no), zero, zero),
        DELIVERABLES: (2, F.coalesce(F.col("has_criteria"), no), zero, zero),
        BACKLOG_REVIEWS: (3, no, F.col("stories"), F.col("prioritized")),
    }
    parts = []
    for name, (code, hit, stories, prioritized) in specs.items():
        if name in bundle:
            parts.append(
                bundle[name].select(
                    "team_id",
                    F.lit(code).alias("_ds"),
                    hit.alias("_hit"),
                    stories.alias("_stories"),
                    prioritized.alias("_prioritized"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def org_team_scorecard(teams: DataFrame, bundle: Mapping[str, DataFrame]) -> DataFrame:
    """Every team of the directory with its activity rows and four headline rates.

    All tables are aggregated per team in a single pass (one shuffle of
    partial aggregates); the directory is then joined on ``team_id``. Rates
    are null where a team has no counted rows (or no stories). Activity of
    teams missing from the directory is left out.
    """
    tagged = _tagged(bundle)

    def in_ds(code: int):
        return F.col("_ds") == F.lit(code)

    per_team = tagged.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("activity_rows"),
        F.count_if(in_ds(0)).alias("imp_total"),
        F.count_if(in_ds(0) & F.col("_hit")).alias("imp_applied"),
        F.count_if(in_ds(1)).alias("mtg_total"),
        F.count_if(in_ds(1) & F.col("_hit")).alias("mtg_attended"),
        F.count_if(in_ds(2)).alias("dlv_total"),
        F.count_if(in_ds(2) & F.col("_hit")).alias("dlv_criteria"),
        F.sum(F.when(in_ds(3), F.col("_stories"))).alias("stories"),
        F.sum(F.when(in_ds(3), F.col("_prioritized"))).alias("prioritized"),
    )
    rates = per_team.select(
        "team_id",
        "activity_rows",
        pct("imp_applied", "imp_total").alias("applied_pct"),
        pct("mtg_attended", "mtg_total").alias("attended_pct"),
        pct("dlv_criteria", "dlv_total").alias("criteria_pct"),
        pct(F.coalesce(F.col("prioritized"), F.lit(0)), F.coalesce(F.col("stories"), F.lit(0))).alias(
            "prioritized_pct"
        ),
    )
    # The directory and the per-team rates both hold one row per team; adaptive
    # execution broadcasts whichever side its measured size allows.
    joined = teams.select("team_id", "nome_equipe", "area").join(rates, on="team_id", how="left")
    return joined.select(
        "team_id",
        "nome_equipe",
        "area",
        F.coalesce(F.col("activity_rows"), F.lit(0)).cast("bigint").alias("activity_rows"),
        "applied_pct",
        "attended_pct",
        "criteria_pct",
        "prioritized_pct",
    )
