"""What else the same address clicked shortly before or after a click.

A shared gateway address can hold a tenth of all clicks. Clicks are therefore first collapsed to one
row for each address and time, and these rows are dealt to ranges of time, so that no task holds the
whole history of an address. What crosses the edge of a range is carried over in rows of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksift.functions.time import wall_micros

#: Seconds of an address's history that are sorted in one task.
RANGE_SECONDS = 86_400
#: Longest pause between two clicks of a burst.
BURST_PAUSE = 600


def _range(at: str, seconds: int):
    return F.floor(F.col(at) / (seconds * 1_000_000)).cast("long")


def click_gaps(clicks: DataFrame, keys: Sequence[str] = ("ip", "device"), range_seconds: int = RANGE_SECONDS) -> DataFrame:
    """Add the seconds since the previous and until the next click with the same keys.

    Both are 0 where another click has the same time, and null where there is no such click. Clicks
    need a click time and keys; repeated rows count as separate clicks.
    """
    keys = list(keys)
    timed = clicks.withColumn("_at", wall_micros("click_time"))
    times = timed.groupBy(*keys, "_at").agg(F.count("*").alias("_n")).withColumn("_range", _range("_at", range_seconds))
    # The last time of the range before, and the first of the one behind, whichever hold clicks.
    along = Window.partitionBy(*keys).orderBy("_range")
    edges = (times.groupBy(*keys, "_range").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
             .select(*keys, "_range", F.lag("_last").over(along).alias("_before"), F.lead("_first").over(along).alias("_behind")))
    within = Window.partitionBy(*keys, "_range").orderBy("_at")
    near = (times.withColumns({"_previous": F.lag("_at").over(within), "_next": F.lead("_at").over(within)})
            .join(edges, [*keys, "_range"]))
    again = F.col("_n") > 1
    seconds = lambda micros: F.when(again, 0.0).otherwise(micros / 1_000_000)
    near = near.select(*keys, "_at", seconds(F.col("_at") - F.coalesce("_previous", "_before")).alias("seconds_since_previous"),
                       seconds(F.coalesce("_next", "_behind") - F.col("_at")).alias("seconds_to_next"))
    return timed.join(near, [*keys, "_at"]).select(*clicks.columns, "seconds_since_previous", "seconds_to_next")


def rolling_click_counts(clicks: DataFrame, key: str = "ip", seconds: int = 3600, out_col: str = "clicks_before") -> DataFrame:
    """Add how many clicks with the same key lie up to `seconds` before each click.

    Clicks at the same time don't count, one exactly `seconds` earlier does. Time is cut into ranges
    as long as the span looked back on. The clicks of one range enter the next one together, at its
    start, and leave it one after another, so a running total gives every count.
    """
    span = seconds * 1_000_000
    # One number orders the clicks that enter a range (0), those of the range (1) and those that leave (2) at the same time.
    place = lambda at, order: (at * 3 + order).alias("_place")
    timed = (clicks.where(F.col(key).isNotNull() & F.col("click_time").isNotNull())
             .withColumn("_at", wall_micros("click_time")).withColumn("_range", _range("_at", seconds)))
    following = (F.col("_range") + 1).alias("_range")
    own = timed.select(*clicks.columns, "_range", place(F.col("_at"), 1), F.lit(1).cast("long").alias("_n"), F.lit(True).alias("_own"))
    entering = (timed.groupBy(key, following).agg(F.count("*").alias("_n"))
                .select(key, "_range", place(F.col("_range") * span, 0), "_n", F.lit(False).alias("_own")))
    leaving = timed.select(key, following, place(F.col("_at") + span, 2), F.lit(-1).cast("long").alias("_n"), F.lit(False).alias("_own"))
    # Clicks pass through the window themselves, so that they are shuffled once and need no join.
    earlier = Window.partitionBy(key, "_range").orderBy("_place").rangeBetween(Window.unboundedPreceding, -1)
    return (own.unionByName(entering, allowMissingColumns=True).unionByName(leaving, allowMissingColumns=True)
            .withColumn(out_col, F.coalesce(F.sum("_n").over(earlier), F.lit(0))).where("_own").select(*clicks.columns, out_col))


def click_runs(clicks: DataFrame, pause: int = BURST_PAUSE, key: str = "ip", range_seconds: int = RANGE_SECONDS) -> DataFrame:
    """Runs of clicks with the same key in which no pause is longer than `pause` seconds.

    Returns the key, `first_click_time`, `last_click_time` and `n_clicks`; a single click is a run.
    """
    times = clicks.groupBy(key, F.col("click_time").alias("first_click_time")).agg(F.count("*").alias("n_clicks"))
    ranged = times.withColumn("_at", wall_micros("first_click_time")).select(
        key, _range("_at", range_seconds).alias("_range"), "first_click_time", F.col("first_click_time").alias("last_click_time"), "n_clicks")
    return merge_runs(_merged(ranged, pause, [key, "_range"]), pause, key)


def merge_runs(runs: DataFrame, pause: int = BURST_PAUSE, key: str = "ip") -> DataFrame:
    """Join runs that overlap or follow each other within `pause` seconds.

    Runs of disjoint sets of clicks give the runs of all these clicks, so late clicks only have to
    be added as runs of their own.
    """
    return _merged(runs, pause, [key]).select(key, "first_click_time", "last_click_time", "n_clicks")


def _merged(runs: DataFrame, pause: int, keys: list[str]) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("first_click_time", "last_click_time")
    reached = F.max("last_click_time").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(wall_micros("first_click_time") - wall_micros(reached) > pause * 1_000_000, F.lit(True))
    return (runs.withColumn("_apart", apart.cast("long"))
            .withColumn("_run", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_run").agg(F.min("first_click_time").alias("first_click_time"), F.max("last_click_time").alias("last_click_time"),
                                        F.sum("n_clicks").alias("n_clicks")).drop("_run"))
