"""Group accounts by what they spend their money on."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import store_table

UNIT = 10**9
"""Shares are whole billionths, so their sums don't depend on the order of rows."""


def _distance(centre: list[float]) -> Column:
    """Euclidean distance from the row's mix to a centre, in billionths."""
    squares = F.zip_with("mix", F.lit(centre), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _nearest(centres: list[list[float]]) -> Column:
    """Distance to the nearest centre and that centre's number; the first of equally near ones."""
    return F.array_min(F.array(*(F.struct(_distance(c).alias("far"), F.lit(i).alias("centre")) for i, c in enumerate(centres))))


def _first_centres(mixes: DataFrame, groups: int) -> list[list[float]]:
    """Distinct mixes far from each other, drawn in proportion to squared distance from those drawn before.

    Each account's draw follows from its id, so the order of rows doesn't matter.
    """
    centres: list[list[float]] = []
    for turn in range(groups):
        chance = (F.pmod(F.xxhash64("user_id", F.lit(turn)), F.lit(1 << 30)) + 0.5) / (1 << 30)
        weight = F.pow(_nearest(centres)["far"], 2) if centres else F.lit(1.0)
        drawn = mixes.where(weight > 0).agg(F.max(F.struct(weight / -F.log(chance), "mix"))["mix"]).first()[0]
        if drawn is None:  # every mix is a centre
            break
        centres.append([float(x) for x in drawn])
    return centres


def spending_groups(df: DataFrame, accounts: DataFrame, groups: int = 5) -> DataFrame:
    """Groups of registered accounts with a similar mix of categories, whatever they spend in total.

    A mix is each category's share of the account's spend. Centres move to the
    mean of their accounts until no account changes its group; a group that runs
    empty starts again at the mix farthest from its centre. With fewer distinct
    mixes than ``groups``, each mix is a group. Groups are numbered from the
    largest; ``top_category`` is where a group's mean exceeds the overall mean most.

    The driver holds the category names and one mean per group. Mixes are written
    once to the shared folder, and every pass over them is one aggregation.
    """
    spark = df.sparkSession
    spend = (
        df.where((F.col("amount") < 0) & F.col("category").isNotNull())
        .groupBy("user_id", "category")
        .agg(F.sum(-F.col("amount")).cast("double").alias("spend"))
        .join(accounts.select("user_id"), "user_id", "left_semi")
    )
    categories = sorted(r[0] for r in spend.select("category").distinct().collect())
    if not categories:
        return spark.createDataFrame([], "user_id string, group_id int, group_size long, distance double, top_category string")
    by_name = F.map_from_entries(F.collect_list(F.struct("category", "spend")))
    totals = spend.groupBy("user_id").agg(by_name.alias("spends"))
    total = F.aggregate(F.array_sort(F.map_values("spends")), F.lit(0.0), lambda a, b: a + b)
    share = F.transform(
        F.lit(categories), lambda c: F.round(F.coalesce(F.try_element_at("spends", c), F.lit(0.0)) / F.col("total") * UNIT)
    )
    mixes = store_table(totals.withColumn("total", total).select("user_id", share.alias("mix")), "spending_mixes")

    sums = [F.sum(F.col("mix")[i].cast("decimal(38,0)")) for i in range(len(categories))]
    centres, settled = _first_centres(mixes, groups), False
    while not settled:
        placed = mixes.withColumn("near", _nearest(centres)).groupBy("near.centre")
        found = placed.agg(F.count(F.lit(1)), F.max(F.struct("near.far", "mix"))["mix"], F.max("near.far"), *sums).collect()
        sizes = {r[0]: r[1] for r in found}
        means = {r[0]: [float(x) / r[1] for x in r[4:]] for r in found}
        farthest = iter(sorted(((r[3], r[2]) for r in found), reverse=True))
        moved = [means[i] if i in means else list(next(farthest)[1]) for i in range(len(centres))]
        settled, centres = moved == centres, moved

    count = sum(sizes.values())
    overall = [math.fsum(means[i][c] * sizes[i] for i in sizes) / count for c in range(len(categories))]
    ranked = sorted(sizes, key=lambda i: (-sizes[i], centres[i]))
    above = [max(range(len(categories)), key=lambda c: centres[i][c] - overall[c]) for i in ranked]
    rows = [(i, n + 1, sizes[i], categories[top]) for n, (i, top) in enumerate(zip(ranked, above, strict=True))]
    named = spark.createDataFrame(rows, "centre int, group_id int, group_size long, top_category string")
    near = mixes.select("user_id", _nearest(centres).alias("near")).select("user_id", "near.*")
    return near.join(F.broadcast(named), "centre").select(
        "user_id", "group_id", "group_size", (F.col("far") / UNIT).alias("distance"), "top_category"
    )
