"""The landing-folder streams resume from their checkpoint without loss or repeats."""

import datetime
import os

from pyspark.sql import functions as F
from clicksift.sources import landing
from clicksift.streaming import landing_stream

# Made-up uploads for the test.
UPLOADS = [
    ("first.csv", ["ip,app,device,os,channel,click_time", "1,2,1,13,245,2026-02-09 00:00:54",
                   "1,2,1,13,245,2026-02-09 00:10:00", "2,3,1,13,245,2026-02-09 bad"]),
    ("second.CSV", ["click_id,channel,ip,app,device,os,click_time", "7,245,3,2,1,13,2026-02-10 05:00:00"]),
    ("third.txt", ["ip,app,device,os,channel,click_time", "4,2,1,13,245,2026-02-10 06:00:00"]),
    ("late.csv", ["ip,app,device,os,channel,click_time", "5,2,1,13,245,2026-02-02 06:00:00", ""]),
]


def land(spark, folder, index, name, texts):
    arrived = datetime.datetime(2026, 2, 11, 0, 0, index)
    rows = [(name, i + 1, t, arrived) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, landing.LINE_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, f"upload-{index:04d}"))


def test_ingest_resumes_and_adds_only_new_uploads(spark, scratch):
    source, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    for i, (name, texts) in enumerate(UPLOADS[:2]):
        land(spark, source, i, name, texts)
    landing_stream.start_ingest(spark, os.path.join(source, "*"), out, ckpt, max_files_per_trigger=1).awaitTermination()
    clicks, quarantine = landing_stream.read_ingested(spark, out)
    assert clicks.count() == 3 and quarantine.count() == 1
    for i, (name, texts) in enumerate(UPLOADS[2:], start=2):
        land(spark, source, i, name, texts)
    landing_stream.start_ingest(spark, os.path.join(source, "*"), out, ckpt).awaitTermination()
    clicks, quarantine = landing_stream.read_ingested(spark, out)
    got = sorted((r["file_name"], r["line_no"]) for r in clicks.collect())
    assert got == [("first.csv", 2), ("first.csv", 3), ("late.csv", 2), ("second.CSV", 2)]
    assert quarantine.count() == 1
