"""Jobs that look at clicks together: their order in time, frequent values and rates by value.

Every job takes the session and the data folder and returns a DataFrame.
Clicks without a click time are left out unless the job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicksift.config import CODE_COLUMNS, LABEL
from clicksift.operators import history
from clicksift.plans import feature_jobs
from clicksift.plans.catalog import ClickTables
from clicksift.session import checkpoint_root, scratch_path
from clicksift.sources import landing
from clicksift.sources.clicks import SCORING_COLUMNS


def all_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled clicks and clicks to score as one log; `click_id` or the label is null."""
    tables = ClickTables(spark, data_dir)
    labelled = tables.training_clicks("drop").frame.withColumn("click_id", F.lit(None).cast("bigint"))
    unlabelled = tables.scoring_clicks("drop", keep_click_id=True).frame.withColumn(LABEL, F.lit(None).cast("int"))
    return labelled.unionByName(unlabelled).select("click_id", *CODE_COLUMNS, "click_time", LABEL)


def click_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click with the seconds since the previous and until the next one of its address and device."""
    return history.click_gaps(all_clicks(spark, data_dir))


def rolling_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click with the number of clicks of its address in the hour before it."""
    return history.rolling_click_counts(all_clicks(spark, data_dir), out_col="clicks_hour_before")


def landed_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of two or more clicks of one address in the uploads, with no pause of more than ten minutes.

    A click sent in several uploads counts once.
    """
    lines = ClickTables(spark, data_dir).table("landed_lines")
    clicks = landing.parsed_clicks(landing.classified_lines(lines)).select(*SCORING_COLUMNS).distinct()
    return history.click_runs(clicks).where(F.col("n_clicks") > 1)


def heavy_hitters(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The `k` addresses, and the `k` click sources, with the most clicks, and their downloads.

    A click source is a combination of address, app, device, system and channel. Clicks without a
    click time count too. Ties go to the lower codes.
    """
    clicks = ClickTables(spark, data_dir).table("train_clicks")
    sources = clicks.groupBy(*CODE_COLUMNS).agg(F.count("*").alias("n_clicks"), F.count(F.when(F.col(LABEL) == 1, 1)).alias("n_attributed"))
    addresses = sources.groupBy("ip").agg(F.sum("n_clicks").alias("n_clicks"), F.sum("n_attributed").alias("n_attributed"))
    for code in CODE_COLUMNS[1:]:
        addresses = addresses.withColumn(code, F.lit(None).cast("int"))
    order = [F.desc("n_clicks"), *CODE_COLUMNS]
    lists = []
    for kind, counts in (("ip", addresses), ("source", sources)):
        first = counts.orderBy(*order).limit(k)  # each task keeps its first k; only those meet
        lists.append(first.select(F.lit(kind).alias("kind"), F.row_number().over(Window.orderBy(*order)).alias("rank"), *CODE_COLUMNS, "n_clicks", "n_attributed"))
    return lists[0].unionByName(lists[1])


def frequent_click_patterns(spark: SparkSession, data_dir: str, least_share: float = 0.001) -> DataFrame:
    """Values of two to four of app, device, system and channel that at least `least_share` of all clicks hold.

    `lift` tells how much more often they occur together than their single shares suggest. Codes
    that a pattern leaves open are null. Clicks without a click time count too.
    """
    codes = list(CODE_COLUMNS[1:])
    clicks = ClickTables(spark, data_dir).table("train_clicks")
    together = clicks.groupBy(*codes).agg(F.count("*").alias("n"), F.count(F.when(F.col(LABEL) == 1, 1)).alias("positive"))
    counts = together.cube(*codes).agg(F.sum("n").alias("n_clicks"), F.sum("positive").alias("n_attributed"), F.grouping_id().alias("open"))
    total = clicks.count()
    checkpoint_root(spark)
    # At most 1 / least_share patterns of each kind are left, so these tables stay small.
    frequent = counts.where((F.col("open") < 15) & (F.col("n_clicks") >= F.lit(least_share) * total)).checkpoint()
    found = frequent.where(F.bit_count("open") <= 2)
    chance = F.lit(1.0)
    for i, code in enumerate(codes):
        single = frequent.where(F.col("open") == 15 - (8 >> i)).select(F.col(code).alias(f"_{code}"), (F.col("n_clicks") / total).alias(f"_share_{code}"))
        found = found.join(F.broadcast(single), F.col(code) == F.col(f"_{code}"), "left")
        chance = chance * F.coalesce(f"_share_{code}", F.lit(1.0))
    return found.select(*codes, "n_clicks", "n_attributed", (F.col("n_clicks") / total / chance).alias("lift"))


def out_of_fold_rates(spark: SparkSession, data_dir: str, rates_path: str | None = None) -> DataFrame:
    """Training rows with the attribution rates of their app and channel in the other folds.

    A row's own fold never enters its rates, so no label leaks into a feature; a value that only one
    fold holds has no rate. The rates over all folds, for clicks to score, are written to
    `rates_path` (a new folder; by default one under the checkpoint folder) as `feature`, `value`
    and `rate`.
    """
    rows = feature_jobs.fold_assignment(spark, data_dir)
    result, overall = rows, []
    for code in ("app", "channel"):
        parts = rows.groupBy(code, "fold").agg(F.count("*").alias("n"), F.sum(LABEL).alias("positive"))
        of_code = Window.partitionBy(code)  # five rows at most
        others = lambda name: F.sum(name).over(of_code) - F.col(name)
        rates = parts.select(code, "fold", F.when(others("n") > 0, others("positive") / others("n")).alias(f"{code}_rate"))
        result = result.join(rates, [code, "fold"])
        overall.append(parts.groupBy(F.lit(code).alias("feature"), F.col(code).alias("value")).agg((F.sum("positive") / F.sum("n")).alias("rate")))
    overall[0].union(overall[1]).write.parquet(rates_path or scratch_path(spark, "rates"))
    return result.select(*rows.columns, "app_rate", "channel_rate")
