"""The small training and scoring files, read as CSV text, with a fixed model."""

import os

import pytest
from clicksift.operators.features import scoring_rows, training_rows
from clicksift.operators.segments import Centre
from clicksift.sources.clicks import InvalidClicksError, read_scoring_clicks, read_training_clicks

TRAINING = """ip,app,device,os,channel,click_time,attributed_time,is_attributed
101,3,1,13,280,2017-11-06 00:00:00,,0
101,3,1,13,280,2017-11-06 00:59:59,,0
101,3,1,13,280,2017-11-06 00:30:00,2017-11-06 00:45:00,1
202,9,2,19,145,2017-11-12 23:59:59,2017-11-13 00:05:00,1
303,12,1,17,477,2017-11-08 9:30:38,,0
"""

# Columns in another order and with other spelling; the same clicks.
SCORING = """Channel, click_time ,ip,app,device,OS,click_id
280,2017-11-06 00:00:00,101,3,1,13,0
280,2017-11-06 00:59:59,101,3,1,13,1
280,2017-11-13 00:10:00,101,3,1,13,2
280,2017-11-06 01:00:00,101,3,1,13,3
145,2017-11-12 23:59:59,202,9,2,19,4
477,2017-11-08 9:30:38,303,12,1,17,5
"""

CENTRES = [Centre(0, 0, 2), Centre(1, 1, 7), Centre(2, 3, 12), Centre(3, 5, 17), Centre(4, 6, 22)]
WEIGHTS = [0, -1, 0, 0, 0, 0, 1, 3]

EXPECTED = {
    (101, 3, 1, 13, 280, 0, 0, 0, 0),
    (101, 3, 1, 13, 280, 0, 1, 0, 0),
    (202, 9, 2, 19, 145, 6, 23, 4, 1),
    (303, 12, 1, 17, 477, 2, 9, 1, 0),  # margin exactly 0: class 0
}


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_training_file_keeps_label_conflicts(spark, scratch):
    clicks = read_training_clicks(spark, write(scratch, "train.csv", TRAINING), fmt="csv").frame
    rows = training_rows(clicks).collect()
    assert len(rows) == 4
    assert sorted(r["is_attributed"] for r in rows if r["ip"] == 101) == [0, 1]


def test_scoring_file_binds_by_name_and_collapses_weeks(spark, scratch):
    clicks = read_scoring_clicks(spark, write(scratch, "test.csv", SCORING), fmt="csv").frame
    assert scoring_rows(clicks).count() == 4


def test_missing_click_time_fails_unless_dropped(spark, scratch):
    text = TRAINING + "404,1,1,1,1,,,0\n505,1,1,1,1,not a time,,0\n"
    path = write(scratch, "bad.csv", text)
    with pytest.raises(InvalidClicksError, match="2 clicks"):
        read_training_clicks(spark, path, fmt="csv")
    dropped = read_training_clicks(spark, path, fmt="csv", on_invalid="drop")
    assert dropped.frame.count() == 5 and dropped.n_dropped == 2


def test_several_training_files_are_read_together(spark, scratch):
    first = write(scratch, "part1.csv", TRAINING)
    # The same clicks again, columns in another order, plus one more click.
    lines = TRAINING.strip().splitlines()
    header = lines[0].split(",")
    order = [7, 0, 5, 1, 2, 3, 4, 6]
    moved = [",".join(header[i] for i in order)]
    for line in lines[1:]:
        values = line.split(",")
        moved.append(",".join(values[i] for i in order))
    moved.append("1,404,2026-02-09 10:00:00,1,1,1,1,")
    second = write(scratch, "part2.csv", "\n".join(moved) + "\n")
    clicks = read_training_clicks(spark, [first, second], fmt="csv").frame
    assert clicks.count() == 11
    assert training_rows(clicks).count() == 5
