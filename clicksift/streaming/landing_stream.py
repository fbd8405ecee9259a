"""Processing uploads continuously as they land.

The landing folder receives either parquet files of upload lines
(``file_name``, ``line_no``, ``line``, ``arrived_at``), every line of an
upload in the same file, or the uploaded text files themselves
(``start_folder_scoring``, ``start_folder_ingest``), whose lines are
numbered inside each micro-batch. A file stream source picks up new files only; its progress lives in
the checkpoint folder, so a stopped job resumes where it stopped and never
reads a file twice.

Each micro-batch is handled by ``foreachBatch``. All lines of an upload
arrive together, so every batch holds whole uploads: headers, parsing and
per-file deduplication need no state across batches, and a late upload is
handled like any other. Outputs are written so that replaying a batch after
a failure replaces what that batch wrote instead of adding to it:

* ingestion writes ``clicks/batch=<id>`` and ``quarantine/batch=<id>``;
* scoring writes one folder per output name with dynamic partition
  overwrite.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicksift.ml.model import ClickModel
from clicksift.plans.landing_jobs import score_folder_with
from clicksift.sources import landing
from clicksift.sources.landing_folder import landing_folder_stream, number_split_lines


def landed_line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of upload lines from the parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(landing.LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _start(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_batch(batch: DataFrame, batch_id: int, output_root: str) -> None:
    """Parse one micro-batch of whole uploads into clicks and quarantined lines."""
    classified = landing.classified_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
    # A replayed batch replaces what its failed attempt wrote: the batch folders belong to this job.
    try:
        landing.parsed_clicks(classified).write.mode("overwrite") \
            .parquet(os.path.join(output_root, "clicks", f"batch={batch_id}"))
        landing.quarantined_lines(classified).write.mode("overwrite") \
            .parquet(os.path.join(output_root, "quarantine", f"batch={batch_id}"))
    finally:
        classified.unpersist()


def start_ingest(spark: SparkSession, source_dir: str, output_root: str, checkpoint_dir: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start parsing uploads as they land; parsed clicks and quarantine go under ``output_root``."""
    stream = landed_line_stream(spark, source_dir, max_files_per_trigger)
    return _start(stream, lambda df, batch_id: ingest_batch(df, batch_id, output_root),
                  checkpoint_dir, available_now)


def read_ingested(spark: SparkSession, output_root: str) -> tuple[DataFrame, DataFrame]:
    """(parsed clicks, quarantined lines) written so far by the ingestion stream."""
    clicks = spark.read.parquet(os.path.join(output_root, "clicks")).drop("batch")
    quarantine = spark.read.parquet(os.path.join(output_root, "quarantine")).drop("batch")
    return clicks, quarantine


def score_batch(batch: DataFrame, batch_id: int, model: ClickModel, output_root: str) -> None:
    """Score the whole uploads of one micro-batch, one output folder per upload."""
    # A replayed batch replaces what its failed attempt wrote, upload by upload.
    score_folder_with([model], batch, os.path.join(output_root, "predictions"),
                      os.path.join(output_root, "quarantine"))


def start_scoring(spark: SparkSession, source_dir: str, model: ClickModel, output_root: str,
                  checkpoint_dir: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start scoring uploads as they land, one predictions output per upload."""
    stream = landed_line_stream(spark, source_dir, max_files_per_trigger)
    return _start(stream, lambda df, batch_id: score_batch(df, batch_id, model, output_root),
                  checkpoint_dir, available_now)


def start_folder_scoring(spark: SparkSession, folder: str, model: ClickModel, output_root: str,
                         checkpoint_dir: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score uploaded text files as they land in ``folder``, one predictions output per file.

    Each micro-batch numbers the lines of its files (whole files, read in
    splits) and is then scored like a batch of upload lines.
    """
    stream = landing_folder_stream(spark, folder, max_files_per_trigger)
    return _start(stream, lambda df, batch_id: score_batch(number_split_lines(df), batch_id, model, output_root),
                  checkpoint_dir, available_now)


def start_folder_ingest(spark: SparkSession, folder: str, output_root: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse uploaded text files as they land into clicks and quarantined lines."""
    stream = landing_folder_stream(spark, folder, max_files_per_trigger)
    return _start(stream, lambda df, batch_id: ingest_batch(number_split_lines(df), batch_id, output_root),
                  checkpoint_dir, available_now)
