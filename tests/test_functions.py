"""Column functions on small rows built here, including malformed ones."""

import datetime

from pyspark.sql import functions as F

from clicksift.functions import (csv_fields, hour_of, is_csv_name, parse_click_time, parse_int32,
                                 parse_int64, prediction_output_name, strip_carriage_return, weekday_of)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_weekday_and_hour_use_wall_clock(spark):
    ts = [datetime.datetime(2026, 2, 8, 23, 59, 59), datetime.datetime(2026, 2, 9, 0, 0, 0),
          datetime.datetime(2026, 2, 2, 12, 30, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    rows = df.select(weekday_of("t"), hour_of("t")).collect()
    assert [tuple(r) for r in rows] == [(6, 23), (0, 0), (0, 12)]


def test_parse_click_time_is_strict(spark):
    values = ["2026-02-09 7:05:03", " 2026-02-09 07:05:03 ", "2026-02-30 07:05:03", "2026-02-09 24:00:00",
              "2026-02-09 07:60:00", "2026-02-09 07:05:60", "NaT", "", None, "2026-2-09 07:05:03",
              "2026-02-09T07:05:03", "2024-02-29 00:00:00", "2026-02-09 07:5:03"]
    got = one_column(spark, values, parse_click_time)
    assert got == [datetime.datetime(2026, 2, 9, 7, 5, 3), datetime.datetime(2026, 2, 9, 7, 5, 3),
                   None, None, None, None, None, None, None, None, None,
                   datetime.datetime(2024, 2, 29, 0, 0, 0), None]


def test_parse_integers(spark):
    values = ["12", " 12 ", "+5", "-3", "12a", "", None, "1.0", "99999999999", "99999999999999999999"]
    assert one_column(spark, values, parse_int32) == [12, 12, 5, -3, None, None, None, None, None, None]
    assert one_column(spark, values, parse_int64) == [12, 12, 5, -3, None, None, None, None,
                                                      99999999999, None]


def test_csv_fields_handle_quotes_and_empty_fields(spark):
    values = ['a,"b, c",d', '"say ""hi""",x', ",a", "a,", "", 'x,"é, ü",y']
    got = one_column(spark, values, csv_fields)
    assert got == [["a", "b, c", "d"], ['say "hi"', "x"], ["", "a"], ["a", ""], [""], ["x", "é, ü", "y"]]


def test_strip_one_carriage_return(spark):
    got = one_column(spark, ["a,b\r", "a,b\r\r", "a\rb", "\r"], strip_carriage_return)
    assert got == ["a,b", "a,b\r", "a\rb", ""]


def test_csv_name_rule_and_output_name(spark):
    names = ["a.csv", "B.CSV", "x.tar.csv", "c.txt", "d.csv.bak", "noext", "e.Csv", "csv"]
    assert one_column(spark, names, is_csv_name) == [True, True, True, False, False, False, True, False]
    got = one_column(spark, ["upload.CSV"], lambda c: prediction_output_name(c, "LRlbfgs"))
    assert got == ["upload.CSV_LRlbfgs_predicted.csv"]


def test_a_trailing_line_break_is_not_part_of_a_value(spark):
    from clicksift.functions.parsing import parse_click_time, parse_int64

    rows = spark.createDataFrame([("12\r", "2026-02-09 7:05:03\r"), ("12\n", "2026-02-09 7:05:03\n")], "n string, t string")
    assert {tuple(r) for r in rows.select(parse_int64("n"), parse_click_time("t")).collect()} == {(None, None)}
