"""Bursts of rapid clicks from one address, kept up to date while uploads land.

The stream reads the clicks that the ingestion stream writes. Spark's state store remembers every
click seen, so that lines sent again change nothing, however late they come. Each micro-batch adds
the runs of its new clicks to the output. Runs of different clicks can be joined at any time, so a
late click that extends a burst, or joins two, corrects the result without a rewrite.

State grows with the number of different clicks; sessions on a cluster should set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider, which keeps it on disk.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicksift.config import CLICK_TYPES
from clicksift.operators.history import BURST_PAUSE, click_runs, merge_runs
from clicksift.sources.clicks import SCORING_COLUMNS


def start_click_bursts(spark: SparkSession, ingested_root: str, output_root: str, checkpoint_dir: str,
                       pause: int = BURST_PAUSE, available_now: bool = True) -> StreamingQuery:
    """Start finding bursts in the clicks that ``start_ingest`` writes under ``ingested_root``.

    A burst has no pause longer than ``pause`` seconds. Stopped and started again with the same
    folders, the stream goes on where it stopped.
    """
    schema = ", ".join(f"{name} {CLICK_TYPES[name]}" for name in SCORING_COLUMNS)
    clicks = spark.readStream.schema(schema).parquet(os.path.join(ingested_root, "clicks", "*"))

    def add_runs(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again replaces what its failed attempt wrote.
        click_runs(batch, pause).write.mode("overwrite").parquet(os.path.join(output_root, f"batch={batch_id}"))

    writer = clicks.dropDuplicates(list(SCORING_COLUMNS)).writeStream.foreachBatch(add_runs).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_click_bursts(spark: SparkSession, output_root: str, pause: int = BURST_PAUSE) -> DataFrame:
    """Bursts of two or more clicks in everything that has landed so far, one row each."""
    return merge_runs(spark.read.parquet(output_root).drop("batch"), pause).where(F.col("n_clicks") > 1)
