"""Reading an upload folder of text files keeps every line and its number."""

import os

from clicksift.sources import landing
from clicksift.sources.landing_folder import read_landing_folder

# Made-up upload files for the test.
FILES = {
    "a.csv": "ip,app,device,os,channel,click_time\r\n" + "".join(
        f"{i},2,1,13,245,2026-02-09 {i % 24}:00:00\r\n" for i in range(1, 60)),
    "B.CSV": 'ip,app,device,os,channel,click_time,note\n1,2,1,13,245,2026-02-10 01:00:00,"a, b"\n\n'
             "2,2,1,13,245,2026-02-10 02:00:00,x\n",
    "c.txt": "ip,app\n1,2\n",
    "my clicks+50%.txt": "ip\n3\n",
}


def test_folder_lines_match_the_files(spark, scratch):
    folder = os.path.join(scratch, "uploads")
    os.makedirs(folder)
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")  # force several splits per file
    try:
        rows = read_landing_folder(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {}
    for r in rows:
        got.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    for name, text in FILES.items():
        want = text.split("\n")
        if want[-1] == "":
            want = want[:-1]
        assert got[name] == {i + 1: line for i, line in enumerate(want)}


def test_folder_lines_feed_the_parser(spark, scratch):
    folder = os.path.join(scratch, "uploads")
    os.makedirs(folder)
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    lines = read_landing_folder(spark, folder)
    parsed = landing.parsed_clicks(landing.classified_lines(lines))
    counts = {r[0]: r[1] for r in parsed.groupBy("file_name").count().collect()}
    assert counts == {"a.csv": 59, "B.CSV": 2}
