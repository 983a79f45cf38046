"""Rates and reject shares that leave their usual range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Deviations, in spreads, beyond which a window is unusual.
UNUSUAL_SPREADS = 5
# Strength of a shift that chance exceeds in about 1% of cases (the limit of a Brownian bridge's greatest height).
CHANCE_STRENGTH = 1.63


def unusual_rates(counts: DataFrame, minutes: int = 5) -> DataFrame:
    """Every country's windows, judged by its windows in the same hour of the week.

    ``counts`` holds ``country``, ``window_start`` and ``events``. Windows without events count too, from the first to the last
    of any country. ``expected`` is the median and ``spread`` the median distance from it, neither of which a few
    unusual windows move. All of this is one row per country and window, however many events they hold.
    """
    span = counts.agg(F.min("window_start").alias("first"), F.max("window_start").alias("last"))
    starts = F.explode(F.sequence("first", "last", F.expr(f"INTERVAL {int(minutes)} MINUTES"))).alias("window_start")
    windows = counts.select("country").distinct().join(F.broadcast(span)).where("first is not null").select("country", starts)
    events = windows.join(counts, ["country", "window_start"], "left").select(
        "country", "window_start", F.coalesce("events", F.lit(0)).cast("long").alias("events")
    )
    alike = Window.partitionBy("country", F.weekday("window_start"), F.hour("window_start"))
    expected = events.withColumn("expected", F.median("events").over(alike))
    distance = F.abs(F.col("events") - F.col("expected"))
    judged = expected.withColumn("spread", F.median(distance).over(alike))
    return judged.withColumn("unusual", distance > UNUSUAL_SPREADS * F.greatest("spread", F.lit(1.0)))


def share_shifts(days: DataFrame) -> DataFrame:
    """For each source partition, the day from which its share of rejects differs most from before.

    ``days`` holds ``src_partition``, ``day``, ``messages`` and ``rejects``. The day is where the running count of rejects is
    furthest from an even share of the running count of messages; that distance, scaled by what chance
    would give, is the shift's ``strength``. Partitions with a single day give no row.
    """
    own = Window.partitionBy("src_partition")
    earlier = own.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    m, r = F.col("m").cast("decimal(19,0)"), F.col("r").cast("decimal(19,0)")
    all_m, all_r = F.col("all_m").cast("decimal(19,0)"), F.col("all_r").cast("decimal(19,0)")
    sums = days.select(
        "src_partition", "day",
        F.sum("messages").over(earlier).alias("m"), F.sum("rejects").over(earlier).alias("r"),
        F.sum("messages").over(own).alias("all_m"), F.sum("rejects").over(own).alias("all_r"),
    )
    distance = F.abs(all_m * r - all_r * m)
    furthest = sums.where("m is not null").groupBy("src_partition", "all_m", "all_r").agg(
        F.max(F.struct(distance.alias("distance"), (-F.unix_date("day")).alias("earliest"), "day", "m", "r")).alias("at")
    )
    chance = F.sqrt(F.col("all_m").cast("double") * F.col("all_r") * (F.col("all_m") - F.col("all_r")))
    strength = F.when(chance > 0, F.col("at.distance").cast("double") / chance).otherwise(0.0)
    return furthest.select(
        "src_partition",
        F.col("at.day").alias("change_date"),
        (F.col("at.r") / F.col("at.m")).alias("share_before"),
        ((F.col("all_r") - F.col("at.r")) / (F.col("all_m") - F.col("at.m"))).alias("share_after"),
        strength.alias("strength"),
        (strength > CHANCE_STRENGTH).alias("shifted"),
    )
