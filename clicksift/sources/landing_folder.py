"""Reading an upload folder of text files into the table of upload lines.

Each line of each file becomes one row: ``file_name``, ``line_no`` (1-based),
``line`` (as sent, a trailing carriage return kept) and ``arrived_at`` (the
file's modification time). Large files are read in many splits at once; line
numbers are rebuilt without gathering a file into one task: every split
counts its lines, a small table of splits (one row per split, so bounded by
the number of scan tasks) gives each split the number of lines before it in
its file, and each row adds its position within the split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _plain_name(name: Column) -> Column:
    """A file name as it is on disk; Spark gives it percent-encoded, with plus signs left alone."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _text_lines(text: DataFrame) -> DataFrame:
    return text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        _plain_name(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"))


def number_split_lines(raw: DataFrame) -> DataFrame:
    """Line numbers for rows read from text files (with the columns of ``_text_lines``)."""
    # Rows of one split are read in file order by one task, so the id rises by
    # one per line within a split.
    raw = raw.withColumn("_id", F.monotonically_increasing_id())
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = raw.join(splits, ["_path", "_block"])
    line_no = (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int")
    return joined.select("file_name", line_no.alias("line_no"), "line", "arrived_at")


def read_landing_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Every line of every file under ``folder`` as (file_name, line_no, line, arrived_at)."""
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", recursive)
    return number_split_lines(_text_lines(reader.format("text").load(folder)))


def landing_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw lines from text files as they land in ``folder``, with the split
    columns ``number_split_lines`` needs; number them inside each micro-batch.

    Files must appear whole (written elsewhere, then moved in), as for any
    file stream source.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return _text_lines(reader.load(folder))
