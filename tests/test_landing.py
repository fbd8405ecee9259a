"""Upload lines built here: headers, quoting, bad values, blank lines, labelled files."""

import datetime

import pytest

from clicksift.sources import landing

ARRIVED = datetime.datetime(2026, 2, 9, 1, 0, 0)

# Made-up uploads for the test; the note texts and values are invented.
UPLOADS = {
    "a.csv": ["click_id,ip,app,device,os,channel,click_time",
              "1,10,2,1,13,245,2026-02-09 00:00:54",
              "2, 11 ,3,1,13,245,2026-02-09 7:05:03",
              "3,12a,3,1,13,245,2026-02-09 07:05:03",
              "",
              "4,13,3,1,13,245",
              "5,14,3,1,13,245,2026-02-30 07:05:03",
              "6,99999999999999999999,3,1,13,245,2026-02-09 07:05:03",
              "1,10,2,1,13,245,2026-02-09 00:00:54"],
    "B.CSV": [" IP ,App,DEVICE,OS,Channel, click_time ,note\r",
              '20,2,1,13,245,2026-02-10 01:00:00,"a, ""quoted"" note é"\r',
              "21,2,1,13,245,2026-02-10 02:00:00,plain\r",
              "\r"],
    "c.txt": ["ip,app,device,os,channel,click_time", "30,2,1,13,245,2026-02-10 01:00:00"],
    "d.csv": ["click_id,ip,app,device,os,click_time", "1,40,2,1,13,2026-02-10 01:00:00", ""],
    "e.csv": ["ip,app,device,os,channel,click_time,attributed_time,is_attributed",
              "50,2,1,13,245,2026-02-10 01:00:00,,0",
              "51,2,1,13,245,2026-02-10 01:00:00,2026-02-10 01:10:00,1",
              "52,2,1,13,245,2026-02-10 01:00:00,,2",
              "52,2,1,13,245,2026-02-10 01:00:00,, 1 "],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(name, i + 1, text, ARRIVED) for name, texts in UPLOADS.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, landing.LINE_SCHEMA)


def test_headers(lines):
    got = {r["file_name"]: r for r in landing.header_report(lines).collect()}
    assert set(got) == {"a.csv", "B.CSV", "d.csv", "e.csv"}
    assert got["B.CSV"]["columns"] == ["ip", "app", "device", "os", "channel", "click_time", "note"]
    assert got["B.CSV"]["valid"] and not got["B.CSV"]["has_click_id"]
    assert got["d.csv"]["missing"] == ["channel"] and not got["d.csv"]["valid"]
    assert got["e.csv"]["is_training"]


def test_parsed_and_quarantined_lines_split_every_nonblank_line(lines):
    classified = landing.classified_lines(lines)
    parsed = {(r["file_name"], r["line_no"]): r for r in landing.parsed_clicks(classified).collect()}
    quarantined = {(r["file_name"], r["line_no"]): r for r in landing.quarantined_lines(classified).collect()}
    assert not set(parsed) & set(quarantined)
    for name in ("a.csv", "B.CSV", "d.csv", "e.csv"):
        nonblank = {(name, i + 1) for i, t in enumerate(UPLOADS[name])
                    if i > 0 and t.rstrip("\r") != ""}
        assert {k for k in set(parsed) | set(quarantined) if k[0] == name} == nonblank
    assert set(k for k in parsed if k[0] == "a.csv") == {("a.csv", 2), ("a.csv", 3), ("a.csv", 9)}
    assert parsed[("a.csv", 3)]["ip"] == 11
    assert parsed[("a.csv", 3)]["click_time"] == datetime.datetime(2026, 2, 9, 7, 5, 3)
    assert parsed[("B.CSV", 2)]["click_id"] is None and parsed[("B.CSV", 2)]["ip"] == 20
    assert all(k[0] != "c.txt" for k in set(parsed) | set(quarantined))
    assert {k for k in quarantined if k[0] == "d.csv"} == {("d.csv", 2)}
    assert all(r["reason"] for r in quarantined.values())


def test_labelled_lines_need_a_zero_or_one_label(lines):
    headers = landing.landed_headers(lines)
    labelled = landing.labelled_clicks(landing.classified_lines(lines, headers), headers).collect()
    assert sorted((r["ip"], r["is_attributed"]) for r in labelled) == [(50, 0), (51, 1), (52, 1)]


def test_file_report(lines):
    got = {r["file_name"]: r.asDict() for r in landing.file_report(lines).collect()}
    assert got["c.txt"]["accepted"] is False and got["c.txt"]["n_valid"] is None
    assert got["a.csv"] == {"file_name": "a.csv", "accepted": True, "header_ok": True, "n_valid": 3,
                            "n_quarantined": 4, "n_blank": 1, "n_distinct": 2}
    assert got["d.csv"]["n_quarantined"] == 1 and got["d.csv"]["n_blank"] == 0
    assert got["B.CSV"]["n_blank"] == 1


def test_text_after_a_closing_quote_spoils_the_value(spark):
    # Made-up damaged upload lines.
    rows = [("q.csv", 1, "ip,app,device,os,channel,click_time", ARRIVED),
            ("q.csv", 2, '"10"5,2,1,13,245,2026-02-09 00:00:54', ARRIVED),
            ("q.csv", 3, '"10",2,1,13,245,2026-02-09 00:00:54', ARRIVED)]
    classified = landing.classified_lines(spark.createDataFrame(rows, landing.LINE_SCHEMA))
    assert [(r["line_no"], r["ip"]) for r in landing.parsed_clicks(classified).collect()] == [(3, 10)]
    assert [r["line_no"] for r in landing.quarantined_lines(classified).collect()] == [2]


def test_clicks_by_hour(lines):
    got = landing.clicks_by_hour(lines, landing.parsed_clicks(landing.classified_lines(lines)))
    rows = {(r["weekday"], r["hour"]): r for r in got.filter("file_name = 'a.csv'").collect()}
    assert {k: r["n_clicks"] for k, r in rows.items()} == {(0, 0): 2, (0, 7): 1}
    assert rows[(0, 7)]["first_click_time"] == rows[(0, 7)]["last_click_time"] == datetime.datetime(2026, 2, 9, 7, 5, 3)
    assert rows[(0, 0)]["arrived_at"] == ARRIVED


def test_labelled_files_missing_a_required_column_are_refused(spark):
    # Made-up labelled upload whose header lacks click_time.
    rows = [("bad.csv", 1, "ip,app,device,os,channel,is_attributed", ARRIVED),
            ("bad.csv", 2, "1,2,1,13,245,0", ARRIVED)]
    lines = spark.createDataFrame(rows, landing.LINE_SCHEMA)
    headers = landing.landed_headers(lines)
    with pytest.raises(ValueError, match="bad.csv"):
        landing.labelled_clicks(landing.classified_lines(lines, headers), headers)


def test_lines_do_not_pass_through_the_driver(spark, scratch):
    texts = ["ip,app,device,os,channel,click_time", "1,2,1,13,245,2026-02-09 00:00:54"]
    lines = spark.createDataFrame([("a.csv", i + 1, t, None) for i, t in enumerate(texts)], landing.LINE_SCHEMA)
    lines.write.parquet(f"{scratch}/lines")
    classified = landing.classified_lines(spark.read.parquet(f"{scratch}/lines"))
    assert "Broadcast" not in classified._jdf.queryExecution().executedPlan().toString()
    assert [r.status for r in classified.collect()] == ["valid"]
